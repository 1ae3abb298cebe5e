"""Read a folder of named Parquet tables using explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from perplake.feeds import FEEDS, Feed, Tables
from perplake.folders import scratch_path
from perplake.session import apply_defaults, run_in_parallel
from perplake.sources.objects import OBJECT_SCHEMA
from perplake.sources.recorded import RECORD_SCHEMA
from perplake.sources.replies import read_pages
from perplake.sources.store import CURSOR_SCHEMA, MarketStore, is_store, landing_path
from perplake.sources.trades import TRADE_SCHEMA

CONFIG_SCHEMA = "collector_id bigint, symbols string, period string"


class DataFolder:
    """Reader for the tables under ``path``, each a file or directory named ``<name>.parquet``.

    ``path`` may also be a store root, which provides feed tables, cursors and landed pages.
    """

    def __init__(self, spark: SparkSession, path: str):
        apply_defaults(spark)
        self.spark = spark
        self.path = path
        self._store = MarketStore(spark, path) if is_store(spark, path) else None

    def table(self, feed: Feed) -> DataFrame:
        if self._store:
            return self._store.read(feed).select(*feed.columns)
        return self.read(feed.table, feed.schema)

    def tables(self, feeds: Sequence[Feed] = FEEDS) -> Tables:
        return {feed: self.table(feed) for feed in feeds}

    def pages(self) -> DataFrame:
        path = (
            landing_path(self.path) if self._store else f"{self.path}/api_pages.parquet"
        )
        return read_pages(self.spark, path)

    def cursors(self) -> DataFrame:
        if self._store:
            return self._store.cursors()
        return self.read("series_cursors", CURSOR_SCHEMA)

    def configs(self) -> DataFrame:
        return self.read("collector_configs", CONFIG_SCHEMA)

    def trades(self) -> DataFrame:
        return self.read("trades", TRADE_SCHEMA)

    def lake_objects(self) -> DataFrame:
        return self.read("lake_objects", OBJECT_SCHEMA)

    def exchange_records(self) -> DataFrame:
        return self.read("exchange_records", RECORD_SCHEMA)

    def empty_store(self, feeds: Sequence[Feed] = FEEDS) -> MarketStore:
        """Create an empty scratch store so that jobs can write without modifying this folder."""
        return MarketStore(self.spark, scratch_path(self.spark, "store"), feeds)

    def working_store(
        self, feeds: Sequence[Feed] = FEEDS, *, cursors: bool = True
    ) -> MarketStore:
        """Create a scratch store seeded with this folder's tables and, optionally, its cursors."""
        store = self.empty_store(feeds)
        copy_jobs = [lambda: store.replace(self.tables(feeds))]
        if cursors:
            copy_jobs.append(lambda: store.put_cursors(self.cursors()))
        run_in_parallel(self.spark, *copy_jobs)
        return store

    def read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{table_name}.parquet"
        )
