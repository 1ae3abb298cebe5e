"""Lake jobs that run against a data folder. Output lakes are written to scratch space."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from perplake.feeds import (
    KLINES,
    OPEN_INTEREST,
    PERIODIC_FEEDS,
    SERIES_KEYS,
    SNAPSHOT_FEEDS,
)
from perplake.folders import materialize, scratch_path
from perplake.functions.times import DAY_MS, HOURLY, epoch_ms, floor_time
from perplake.operators.frames import join_null_safe, main_values
from perplake.plans.features.alignment import filter_periods
from perplake.plans.ingest.planning import explode_collector_symbols, with_cursor
from perplake.plans.lake.export import (
    register_exported_tables,
    export_with_source_names,
)
from perplake.session import file_task_count, packing_small_files
from perplake.sources.catalog import temporary_database
from perplake.sources.data_folder import DataFolder
from perplake.sources.objects import write_objects

CATCH_UP_START_MS = epoch_ms("2024-02-03")
DAILY_LOADS_FROM_MS = epoch_ms("2024-03-01")


def symbol_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store candles partitioned by symbol and read only the symbols of hourly collectors."""
    folder = DataFolder(spark, data_dir)
    hourly_symbols = explode_collector_symbols(folder.configs()).filter(
        col("period") == HOURLY
    )
    store = folder.working_store([KLINES], cursors=False)
    return store.read(KLINES, symbols=hourly_symbols).select(*KLINES.columns)


def _unpack_objects(folder: DataFolder) -> str:
    root = scratch_path(folder.spark, "objects")
    objects = folder.lake_objects().repartition(
        file_task_count(folder.spark), "object_key"
    )
    write_objects(objects, root)
    return root
