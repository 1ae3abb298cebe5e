"""Feature serving: an incrementally refreshed matrix table and the latest row per symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from perplake.feeds import FUNDING, Tables
from perplake.folders import ScratchSpace, materialize
from perplake.functions.times import HOURLY, floor_time, count_intervals
from perplake.operators.frames import create_empty_df
from perplake.operators.latest import upsert
from perplake.plans.features.matrix import FEATURES, hourly_matrix, latest_matrix_rows
from perplake.sources.store import MarketStore
from perplake.sources.table import KeyedTable

MATRIX_KEY = ("symbol", "ts")
MATRIX_SCHEMA = "symbol string, ts bigint, " + ", ".join(
    f"{name} {'bigint' if name == 'num_trades' else 'double'}" for name in FEATURES
)


def get_latest_rows(tables: Tables) -> DataFrame:
    """Return each symbol's latest matrix row and its lag in hours behind the latest row overall."""
    latest_df = materialize(latest_matrix_rows(tables))
    max_ts = latest_df.agg(F.max("ts")).scalar()
    return latest_df.withColumn("hours_behind", count_intervals(max_ts - col("ts")))


def find_refresh_start(loaded_df: DataFrame) -> DataFrame:
    """Return the earliest matrix hour (``since``) per symbol that newly loaded records may affect."""
    affects_matrix = (col("period") == HOURLY) | (col("endpoint") == FUNDING.endpoint)
    since = floor_time(F.min("time_ms")).alias("since")
    return loaded_df.filter(affects_matrix).groupBy("symbol").agg(since)


def filter_rows_to_refresh(tables: Tables, starts_df: DataFrame) -> Tables:
    """Filter each table to the rows a refresh needs: those at or after their symbol's ``since``."""
    bounds = starts_df.select(col("symbol").alias("stale_symbol"), "since")
    same_symbol = col("symbol") == col("stale_symbol")
    return {
        feed: df.join(
            bounds, same_symbol & (col(feed.time) >= col("since")), "left_semi"
        )
        for feed, df in tables.items()
    }


class ServedMatrix:
    """The materialized hourly matrix, partitioned by symbol and year."""

    def __init__(self, spark: SparkSession, path: str):
        partition_cols = {"symbol": col("symbol")}
        self._table = KeyedTable(
            spark,
            path,
            MATRIX_SCHEMA,
            MATRIX_KEY,
            partition_cols,
            time="ts",
            yearly=True,
        )

    def exists(self) -> bool:
        return self._table.folder.exists()

    def declare(self, name: str) -> None:
        self._table.declare(name)

    def read(self) -> DataFrame:
        return self._table.read()

    def build(self, tables: Tables) -> None:
        """Build the full matrix from ``tables`` and overwrite the stored table."""
        with ScratchSpace(self._table.spark) as scratch:
            self._table.replace(scratch.save(hourly_matrix(tables)))

    def follow(self, store_root: str, loaded_df: DataFrame) -> None:
        """Refresh the matrix after ``loaded_df`` is written to a store, reading only affected files.

        A symbol with a corrupt file keeps its existing rows and is listed in a report.
        """
        store = MarketStore(self._table.spark, store_root)
        with ScratchSpace(store.spark) as scratch:
            starts_df = scratch.save(find_refresh_start(loaded_df))
            tables, corrupt_df = store.tables_since(
                starts_df.withColumn("period", lit(HOURLY))
            )
            if not corrupt_df.isEmpty():
                store.add_report("stale_matrix", corrupt_df)
            self.refresh(
                tables, starts_df.join(corrupt_df, "symbol", "left_anti"), scratch
            )

    def refresh(
        self, tables: Tables, starts_df: DataFrame, scratch: ScratchSpace | None = None
    ) -> DataFrame:
        """Recompute rows from each symbol's refresh start, then upsert and return the changed rows.

        A row depends on earlier rows only through its forward-filled funding rate. The last stored
        row before the refresh start already holds that rate, so no older input is needed.
        ``starts_df``, from ``find_refresh_start``, is read repeatedly and should be materialized.
        """
        self._table.recover()
        scratch = scratch or ScratchSpace(self._table.spark)
        # A literal lower bound is pushed down, so scans can skip old files using their statistics.
        min_since = starts_df.agg(F.min("since")).first()[0]
        if min_since is None:
            return create_empty_df(self._table.spark, f"{MATRIX_SCHEMA}, change string")
        bounded_tables = {
            feed: df.filter(col(feed.time) >= min_since) for feed, df in tables.items()
        }
        refresh_tables = filter_rows_to_refresh(bounded_tables, starts_df)
        stored_df, corrupt_df = self._table.read_since(starts_df)
        if first_error := corrupt_df.first():
            raise OSError(f"the matrix must be built anew: {first_error.problem}")
        stored_df = stored_df.join(starts_df, "symbol")
        is_stale = col("ts") >= col("since")
        prior_rates_df = (
            stored_df.filter(~is_stale)
            .groupBy("symbol")
            .agg(max_by("funding_rate", "ts").alias("inherited_rate"))
        )
        recomputed_df = (
            hourly_matrix(refresh_tables)
            .join(prior_rates_df, "symbol", "left")
            .withColumn("funding_rate", coalesce("funding_rate", "inherited_rate"))
            .drop("inherited_rate")
        )
        merged_df = upsert(
            stored_df.filter(is_stale).drop("since"),
            recomputed_df,
            MATRIX_KEY,
            change="change",
        )
        changes_df = scratch.save(merged_df.filter(col("change").isNotNull()))
        self._table.upsert(changes_df.drop("change"))
        return changes_df
