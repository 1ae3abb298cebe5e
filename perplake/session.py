"""Spark session defaults and helpers for running independent jobs concurrently."""

import sys
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Without its native library, Hadoop spawns a process for every local file and directory it creates.
# This JVM option reduces the cost of spawning each one.
CHEAP_PROCESSES = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> None:
    """Apply tuning defaults without overriding options already set on the session."""
    # Optimize joins on skewed symbols even when the next step groups by the same key.
    defaults = {"spark.sql.adaptive.forceOptimizeSkewedJoin": True}
    cores = spark.sparkContext.defaultParallelism
    # By default Spark launches one task per directory, which costs more than the listing itself.
    # On a cluster, some executors may not have registered yet.
    listing_tasks = cores if is_local(spark) else max(2 * cores, 32)
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = listing_tasks
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        # Avoid relisting each directory on table creation for stats that only a metastore uses.
        defaults["spark.sql.hive.gatherFastStats"] = False
    if is_local(spark):
        # Streaming opens a state store per shuffle partition; the default 200 overload one machine.
        defaults["spark.sql.shuffle.partitions"] = cores
    for option, value in defaults.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Pack about 500 small files per scan task instead of 32, unless the open cost is already set.

    Each task sends metrics for the entire plan to the driver, regardless of how much it reads.
    """
    option = "spark.sql.files.openCostInBytes"
    if spark.conf.get(option, None) is not None:
        yield
        return
    spark.conf.set(option, "256k")
    try:
        yield
    finally:
        spark.conf.unset(option)


def task_count(spark: SparkSession) -> int:
    """Return the task count for stages where AQE must not coalesce small partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def file_task_count(spark: SparkSession) -> int:
    """Return the task count for per-file processing, where more tasks would not save memory."""
    # On a cluster, some executors may not have registered yet.
    return min(task_count(spark), max(2 * spark.sparkContext.defaultParallelism, 16))


def map_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run one job per item concurrently, so that straggler tasks overlap with other jobs.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently."""
    map_in_parallel(spark, lambda job: job(), jobs)
