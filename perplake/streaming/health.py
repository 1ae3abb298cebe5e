"""Maintain per-series health metrics from API responses that may arrive out of order.

Counts and latest pages are ordinary streaming aggregates. The failure streak is not, because a
late-arriving successful page can split it at any point. Failures since the last success are stored
and counted in a table, which avoids a list in streaming state that grows while a series is failing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from perplake.feeds import SERIES_KEYS
from perplake.folders import ScratchSpace
from perplake.operators.frames import join_null_safe
from perplake.session import run_in_parallel
from perplake.sources.replies import PAGE_SCHEMA, record_count
from perplake.sources.table import KeyedTable
from perplake.streaming.runtime import Inbox

_SERIES_SCHEMA = "endpoint string, symbol string, period string"
HEALTH_SCHEMA = (
    f"{_SERIES_SCHEMA}, page_count bigint, bad_pages bigint, rate_limited bigint, "
    "last_good_at bigint, failure_streak bigint, last_status int"
)
_FAILURE_SCHEMA = (
    f"{_SERIES_SCHEMA}, failure struct<fetched_at: bigint, page_id: bigint>"
)


class SeriesHealth:
    """The health table under ``path``, and the table of unresolved failures used to count streaks.

    Both are hash-partitioned by symbol into ``num_shards`` shards, a number that must not change
    once the tables exist. Each trigger reads and rewrites only the shards containing its symbols.
    """

    def __init__(self, spark: SparkSession, path: str, num_shards: int = 64):
        partition_cols = {
            "shard": pmod(xxhash64("symbol"), lit(num_shards)).cast("string")
        }
        self._table = KeyedTable(
            spark, f"{path}/series", HEALTH_SCHEMA, SERIES_KEYS, partition_cols
        )
        self._failures = KeyedTable(
            spark,
            f"{path}/failures",
            _FAILURE_SCHEMA,
            [*SERIES_KEYS, "failure"],
            partition_cols,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def start(self, source: Inbox) -> StreamingQuery:
        return source.start(
            _aggregate_page_stats(source.read(PAGE_SCHEMA)), self._update
        )

    def _update(self, stats_df: DataFrame, scratch: ScratchSpace) -> None:
        stats_df = scratch.save(stats_df)
        series_df = stats_df.filter(col("failure").isNull()).drop("failure")
        new_failures_df = stats_df.filter(col("failure").isNotNull()).select(
            *self._failures.columns
        )

        # Failures before a successful page can never count toward the streak again. The distinct
        # removes duplicates introduced by a replayed micro-batch.
        self._failures.recover()
        shards_df = series_df.withColumns(self._failures.groups).select("shard")
        failures_df = (
            self._failures.read_groups(shards_df).union(new_failures_df).distinct()
        )
        unresolved_df = scratch.save(
            join_null_safe(
                failures_df,
                series_df.select(*SERIES_KEYS, "last_good"),
                SERIES_KEYS,
                "left",
            )
            .filter("last_good IS NULL OR failure > last_good")
            .drop("last_good")
        )
        streaks_df = unresolved_df.groupBy(*SERIES_KEYS).agg(
            count("*").alias("failure_streak")
        )
        health_df = (
            join_null_safe(series_df, streaks_df, SERIES_KEYS, "left")
            .withColumn("last_good_at", col("last_good.fetched_at"))
            .select(*self._table.columns)
            .fillna({"failure_streak": 0})
        )
        run_in_parallel(
            scratch.spark,
            lambda: self._failures.replace(unresolved_df),
            lambda: self._table.upsert(scratch.save(health_df)),
        )


def _aggregate_page_stats(pages_df: DataFrame) -> DataFrame:
    """Return one row of totals per series (with null ``failure``), plus one per failed page."""
    outcomes_df = pages_df.select(
        *SERIES_KEYS,
        "fetched_at",
        "page_id",
        "status",
        record_count().isNotNull().alias("good"),
    ).dropDuplicates([*SERIES_KEYS, "page_id"])
    is_success = col("good")
    arrival_key = struct("fetched_at", "page_id")
    grouping_keys = when(is_success, array(lit(None))).otherwise(
        array(lit(None), arrival_key)
    )
    return (
        outcomes_df.withColumn("failure", explode(grouping_keys))
        .groupBy(*SERIES_KEYS, "failure")
        .agg(
            count("*").alias("page_count"),
            count_if(~is_success).alias("bad_pages"),
            count_if(col("status") == 429).alias("rate_limited"),
            F.max(when(is_success, arrival_key)).alias("last_good"),
            max_by("status", arrival_key).alias("last_status"),
        )
    )
