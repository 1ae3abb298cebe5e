"""The market store: one Parquet table per feed, one cursor per series, and past run reports.

::

    <root>/endpoint=<endpoint>/symbol=<symbol>/period=<period>/year=<year>/*.parquet
    <root>/_meta/cursors/feed=<endpoint>/*.json
    <root>/_meta/landing/run-<id>/*.parquet
    <root>/_meta/matrix/symbol=<symbol>/year=<year>/*.parquet
    <root>/_meta/repairs/run-<id>/*.parquet
    <root>/_meta/reports/<name>/run=<id>/*.parquet

A partition holds one year of one series, at most about 105,000 rows at the shortest period; funding
is not partitioned by period. Incremental loads append files, which ``compact`` periodically merges.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, size

from perplake.feeds import FEEDS, SERIES_KEYS, Feed, Tables
from perplake.folders import Folder
from perplake.functions.times import iso_utc, now_ms
from perplake.operators.frames import (
    create_empty_df,
    main_values,
    union_all,
    with_series_keys,
)
from perplake.session import map_in_parallel
from perplake.sources.catalog import create_database
from perplake.sources.table import KeyedTable

# Schema of the JSON cursor records. DataFrames use the same column names in lowercase.
CURSOR_RECORD_SCHEMA = (
    "symbol string, period string, endpoint string, "
    "last_startTime bigint, update_time bigint, update_time_UTC string"
)
CURSOR_SCHEMA = CURSOR_RECORD_SCHEMA.lower()

# Identify the API response a stored row came from; null for imported rows. A row from an older
# response never overwrites one from a newer response, so responses can be loaded in any order.
LINEAGE_COLUMNS = ("fetched_at", "page_id")

CORRUPT_SERIES_SCHEMA = "endpoint string, symbol string, period string, problem string"


def _series_partition_columns(feed: Feed) -> dict[str, Column]:
    if feed.period == "optional":
        # Partition paths cannot distinguish null from an empty string, so period stays a data column.
        return {
            "symbol": col("symbol"),
            "period_label": coalesce("period", lit("none")),
        }
    return {name: col(name) for name in feed.series_columns}


def endpoint_path(root: str, feed: Feed) -> str:
    return f"{root}/endpoint={feed.endpoint}"


def landing_path(root: str) -> str:
    return f"{root}/_meta/landing"


def matrix_path(root: str) -> str:
    return f"{root}/_meta/matrix"


def is_store(spark: SparkSession, path: str) -> bool:
    return any(
        name.startswith("endpoint=") for name in Folder(spark, path).subfolders()
    )


class MarketStore:
    """The tables for ``feeds`` under ``root``. Directories are created on first write."""

    def __init__(self, spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS):
        self.spark = spark
        self.root = root
        self.feeds = tuple(feeds)
        self._tables = {
            feed: KeyedTable(
                spark,
                endpoint_path(root, feed),
                ", ".join(
                    [feed.schema, *[f"{column} bigint" for column in LINEAGE_COLUMNS]]
                ),
                feed.key,
                _series_partition_columns(feed),
                time=feed.time,
                yearly=True,
                version=LINEAGE_COLUMNS,
            )
            for feed in feeds
        }
        self._cursors = KeyedTable(
            spark,
            f"{root}/_meta/cursors",
            CURSOR_RECORD_SCHEMA,
            SERIES_KEYS,
            {"feed": col("endpoint")},
            version=["last_startTime"],
            file_format="json",
        )

    def read(self, feed: Feed, symbols: DataFrame | None = None) -> DataFrame:
        """Read a feed with its lineage columns. If ``symbols`` is given, read only their files."""
        table = self._tables[feed]
        return (
            table.read()
            if symbols is None
            else table.read_groups(symbols.select("symbol"))
        )

    def tables(self, period: str | None = None) -> Tables:
        """Read every feed for a full scan across all symbols.

        If ``period`` is given, feeds that require a period are pruned to that one.
        """

        def read_feed(feed: Feed) -> DataFrame:
            should_prune = period is not None and feed.period == "required"
            return self._tables[feed].read_through(
                **({"period": period} if should_prune else {})
            )

        return map_in_parallel(self.spark, read_feed, self.feeds)

    def main_values(self, *shared_columns: str) -> DataFrame:
        """Read only the series keys, ``time_ms``, ``main_value`` and ``shared_columns`` of all rows."""

        def read_feed(feed: Feed) -> DataFrame:
            return self._tables[feed].read_through(
                *feed.key, feed.main_value, *shared_columns
            )

        return main_values(
            map_in_parallel(self.spark, read_feed, self.feeds), *shared_columns
        )

    def tables_since(self, requested_df: DataFrame) -> tuple[Tables, DataFrame]:
        """Read each feed's files covering ``since`` onward for each ``symbol`` and ``period``.

        Also return the requested series that are corrupt, whose rows are therefore incomplete.
        """

        def read_feed(feed: Feed) -> tuple[DataFrame, DataFrame]:
            series_df = requested_df.withColumns(_series_partition_columns(feed))
            return self._tables[feed].read_since(series_df, with_previous=False)

        results = map_in_parallel(self.spark, read_feed, self.feeds)
        tables = {feed: df for feed, (df, _) in results.items()}
        return tables, self._damage_report(
            {feed: corrupt_df for feed, (_, corrupt_df) in results.items()}
        )

    def measure(self, series_df: DataFrame) -> DataFrame:
        """Add each series' file count as ``files`` and its ``total_rows`` (null if corrupt).

        Both are computed from the Parquet footers of that series' files.
        """
        total_rows = expr("aggregate(files.rows, 0L, (total, rows) -> total + rows)")
        listing_df = union_all(
            table.with_files(
                series_df.filter(col("endpoint") == feed.endpoint).withColumns(
                    table.groups
                )
            )
            for feed, table in self._tables.items()
        )
        counts = {"total_rows": total_rows, "files": size("files").cast("bigint")}
        return listing_df.withColumns(counts).select(*series_df.columns, *counts)

    def replace(self, tables: Tables) -> None:
        """Overwrite the series present in ``tables``, leaving all other series untouched."""
        map_in_parallel(
            self.spark, lambda feed: self._tables[feed].replace(tables[feed]), tables
        )

    def upsert(self, tables: Tables) -> DataFrame:
        """Upsert rows by series and time. This is idempotent and never deletes rows.

        A series with an unreadable file is skipped and returned with its ``problem``.
        """

        def upsert_feed(feed: Feed) -> DataFrame:
            return self._tables[feed].upsert_where_sound(tables[feed])

        return self._damage_report(map_in_parallel(self.spark, upsert_feed, tables))

    def compact(self) -> None:
        """Compact each series and year into a single file, without changing rows or cursors."""
        map_in_parallel(self.spark, KeyedTable.compact, self._tables.values())

    def declare(self, database: str) -> None:
        """Register each feed as a catalog table in ``database``. Later writes keep them in sync."""
        create_database(self.spark, database, f"{self.root}/_meta/catalog")
        names = {feed: f"{database}.{feed.table}" for feed in self.feeds}
        map_in_parallel(
            self.spark, lambda feed: self._tables[feed].declare(names[feed]), names
        )

    def cursors(self) -> DataFrame:
        """Return each series' resume cursor; ``last_starttime`` is the latest timestamp loaded."""
        records_df = self._cursors.read()
        return records_df.toDF(*[name.lower() for name in records_df.columns])

    def put_cursors(self, cursors_df: DataFrame) -> None:
        """Upsert cursor records, ignoring any that would move a cursor backward."""
        columns = self._cursors.columns
        records_df = cursors_df.select(*map(str.lower, columns)).toDF(*columns)
        self._cursors.upsert(records_df)

    def advance_cursors(
        self, loaded_df: DataFrame, update_time_ms: int | None = None
    ) -> None:
        """Advance each series' cursor to its maximum ``time_ms`` in ``loaded_df``."""
        update_time_ms = now_ms() if update_time_ms is None else update_time_ms
        self.put_cursors(
            loaded_df.groupBy(*SERIES_KEYS).agg(
                F.max("time_ms").alias("last_starttime"),
                lit(update_time_ms).cast("bigint").alias("update_time"),
                lit(iso_utc(update_time_ms)).alias("update_time_utc"),
            )
        )

    def recover(self) -> None:
        """Complete the writes of an interrupted run. Writers call this before reading."""
        for table in (*self._tables.values(), self._cursors):
            table.recover()

    def add_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Write a report to a new ``run`` partition under ``name`` and return the saved copy."""
        path = f"{self.root}/_meta/reports/{name}/run={now_ms()}-{uuid.uuid4().hex[:8]}"
        report_df.write.parquet(path)
        return self.spark.read.schema(report_df.schema).parquet(path)

    def reports(self, name: str) -> DataFrame:
        """Read all reports saved under ``name``. Each ``run`` starts with its write timestamp."""
        return self.spark.read.parquet(f"{self.root}/_meta/reports/{name}")

    def _damage_report(self, corrupt_by_feed: Tables) -> DataFrame:
        reports = [create_empty_df(self.spark, CORRUPT_SERIES_SCHEMA)]
        for feed, groups_df in corrupt_by_feed.items():
            if feed.period == "optional":
                groups_df = groups_df.withColumn(
                    "period", nullif("period_label", lit("none"))
                )
            reports.append(with_series_keys(groups_df, feed))
        return (
            union_all(reports)
            .groupBy(*SERIES_KEYS)
            .agg(F.min("problem").alias("problem"))
        )
