"""Data quality queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from perplake.feeds import CANDLE_FEEDS, FUNDING, KLINES, PERIODIC_FEEDS, SNAPSHOT_FEEDS
from perplake.folders import scratch_path
from perplake.functions.times import epoch_ms
from perplake.plans.quality import series, validation
from perplake.sources.data_folder import DataFolder

GAP_CLOCK_MS = epoch_ms("2024-03-04")
RETENTION_CLOCK_MS = epoch_ms("2024-03-07T02:00")


def series_gaps(
    spark: SparkSession, data_dir: str, *, clock_ms: int = GAP_CLOCK_MS
) -> DataFrame:
    """Find gaps in each stored series and flag those that can still be backfilled."""
    return series.find_gaps(
        DataFolder(spark, data_dir).tables(PERIODIC_FEEDS), clock_ms
    )


def retention_risk(
    spark: SparkSession, data_dir: str, *, clock_ms: int = RETENTION_CLOCK_MS
) -> DataFrame:
    """Report the backlog of each snapshot series against the exchange's retention window."""
    return series.compute_retention_backlog(
        DataFolder(spark, data_dir).tables(SNAPSHOT_FEEDS), clock_ms
    )


def cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cursor with the rows stored for its series."""
    folder = DataFolder(spark, data_dir)
    return series.audit_cursors(folder.tables(), folder.cursors())


def funding_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the observed funding intervals for each symbol."""
    return series.summarize_funding_intervals(
        DataFolder(spark, data_dir).table(FUNDING)
    )


def period_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol's finer candles aggregate to its coarser candles."""
    return series.compare_periods(DataFolder(spark, data_dir).table(KLINES))


def matrix_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each symbol's history the feature matrix excludes, and why."""
    return series.explain_coverage(DataFolder(spark, data_dir).tables())


def candle_validation(
    spark: SparkSession, data_dir: str, *, quarantine_path: str | None = None
) -> DataFrame:
    """Write candles to ``quarantine_path``, partitioned by validity, and return rule violations."""
    checked_rows = validation.check_candles(
        DataFolder(spark, data_dir).tables(CANDLE_FEEDS)
    )
    invalid_rows = validation.quarantine(
        checked_rows, quarantine_path or scratch_path(spark, "candles")
    )
    return validation.explode_violations(invalid_rows, "open_time")


def snapshot_validation(
    spark: SparkSession, data_dir: str, *, quarantine_path: str | None = None
) -> DataFrame:
    """Write snapshots to ``quarantine_path``, partitioned by validity, and return rule violations."""
    checked_rows = validation.check_snapshots(
        DataFolder(spark, data_dir).tables(SNAPSHOT_FEEDS)
    )
    invalid_rows = validation.quarantine(
        checked_rows, quarantine_path or scratch_path(spark, "snapshots")
    )
    return validation.explode_violations(invalid_rows, "timestamp")
