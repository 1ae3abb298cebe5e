"""Entry points that run the feature jobs on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from perplake.feeds import (
    CANDLE_FEEDS,
    FEEDS,
    FUNDING,
    INDEX_KLINES,
    KLINES,
    SNAPSHOT_FEEDS,
)
from perplake.folders import materialize, scratch_path
from perplake.functions.times import DAY_MS, epoch_ms
from perplake.plans.features import history, matrix, periods, serving
from perplake.plans.ingest.loader import decode_batch
from perplake.session import packing_small_files
from perplake.sources.catalog import temporary_database
from perplake.sources.data_folder import DataFolder

VIEW_START_MS = epoch_ms("2024-03-01T03:00")
VIEW_END_MS = epoch_ms("2024-03-03")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly feature matrix for all symbols, with funding forward-filled."""
    return matrix.hourly_matrix(DataFolder(spark, data_dir).tables())


def feature_matrix_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly matrix with as-of funding, including settlements from incomplete hours."""
    return matrix.matrix_with_last_settlement(DataFolder(spark, data_dir).tables())


def feature_matrix_fine_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly matrix for symbols collected every 5 or 15 minutes."""
    return matrix.fine_matrix(DataFolder(spark, data_dir).tables())


def feature_matrix_coarse_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix for symbols collected every four hours or daily, with one row per bar."""
    return matrix.coarse_matrix(DataFolder(spark, data_dir).tables())


def feature_matrix_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start_ms: int = VIEW_START_MS,
    end_ms: int = VIEW_END_MS
) -> DataFrame:
    """Return the matrix rows in a time range without reading later data."""
    return matrix.matrix_between(DataFolder(spark, data_dir).tables(), start_ms, end_ms)


def feature_matrix_refresh(
    spark: SparkSession, data_dir: str, *, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Materialize the matrix, refresh it with new and late-arriving data, and return changed rows."""
    folder = DataFolder(spark, data_dir)
    tables = folder.tables()
    served_matrix = serving.ServedMatrix(spark, scratch_path(spark, "feature_matrix"))
    served_matrix.build(tables)
    batch = decode_batch(
        folder.pages(), FEEDS, folder.cursors(), lookback_ms=lookback_ms
    )
    starts_df = materialize(serving.find_refresh_start(batch.records))
    return served_matrix.refresh(
        batch.applied_to(serving.filter_rows_to_refresh(tables, starts_df)), starts_df
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest matrix row for scoring, with its lag in hours."""
    return serving.get_latest_rows(DataFolder(spark, data_dir).tables())


def basis_and_taker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basis rate and taker ratio for each candle, across all periods."""
    folder = DataFolder(spark, data_dir)
    return history.candle_ratios(folder.table(KLINES), folder.table(INDEX_KLINES))


def funding_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known funding rate for each candle, across all periods."""
    folder = DataFolder(spark, data_dir)
    return history.candle_funding(folder.table(KLINES), folder.table(FUNDING))


def forward_fill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill open interest and long/short ratios for each hourly candle."""
    return history.forward_fill_snapshot_features(
        DataFolder(spark, data_dir).tables([KLINES, *SNAPSHOT_FEEDS])
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into candles at all five periods."""
    return periods.bars_at_all_periods(DataFolder(spark, data_dir).trades())


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traded and index candles to every coarser period."""
    return periods.downsample_bars(DataFolder(spark, data_dir).tables(CANDLE_FEEDS))


def resample_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample open interest and long/short ratios to every coarser period."""
    return periods.downsample_snapshots(
        DataFolder(spark, data_dir).tables(SNAPSHOT_FEEDS)
    )
