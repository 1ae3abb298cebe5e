"""Ingestion jobs that run against a data folder. Jobs that write use a working copy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perplake.feeds import (
    FEEDS,
    FUNDING,
    INDEX_KLINES,
    KLINES,
    OPEN_INTEREST,
    PERIODIC_FEEDS,
    RATIO_FEEDS,
    Feed,
    Field,
    Tables,
)
from perplake.folders import materialize, scratch_path
from perplake.functions.times import DAY_MS, epoch_ms
from perplake.operators.frames import join_null_safe, union_feed_tables
from perplake.plans.ingest import drill, history, loader, planning, repair
from perplake.session import task_count
from perplake.sources import replies
from perplake.sources.data_folder import DataFolder
from perplake.sources.recorded import RecordedSource

RUN_CLOCK_MS = epoch_ms("2024-03-07T02:00:00.123")
REPAIR_CLOCK_MS = epoch_ms("2024-03-04")
SECOND_RUN_MS = epoch_ms("2024-03-06")

# A custom feed, not one of the seven built-in feeds. Loading it only requires this definition.
LIQUIDATIONS = Feed(
    endpoint="liquidationTotals",
    table="liquidation_totals",
    fields=(
        Field("bucketTime", "bigint"),
        Field("longQty"),
        Field("shortQty"),
        Field("orderCount", "bigint"),
    ),
    main_value="longqty",
    period="optional",
)


def series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request plan: each configured series with its start time and page limits."""
    folder = DataFolder(spark, data_dir)
    return planning.plan_requests(folder.configs(), folder.cursors())


def failed_fetch_gate(
    spark: SparkSession, data_dir: str, *, report_path: str | None = None
) -> DataFrame:
    """Return each fetch's validation result, writing bad pages and errors to ``report_path``."""
    classified_pages = materialize(
        replies.classify_pages(DataFolder(spark, data_dir).pages())
    )
    replies.bad_pages(classified_pages).write.parquet(
        report_path or scratch_path(spark, "bad_pages")
    )
    return replies.classify_fetches(classified_pages).drop("error")


def bad_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bad page with its status and the exchange or transport error message."""
    return replies.bad_pages(
        replies.classify_pages(DataFolder(spark, data_dir).pages())
    )


def load_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load and return the traded-price candles."""
    return _run_incremental_load(spark, data_dir, [KLINES])[KLINES]


def load_index_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load and return the index-price candles."""
    return _run_incremental_load(spark, data_dir, [INDEX_KLINES])[INDEX_KLINES]


def load_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load and return the funding settlements."""
    return _run_incremental_load(spark, data_dir, [FUNDING])[FUNDING]


def load_open_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load and return the open-interest snapshots."""
    return _run_incremental_load(spark, data_dir, [OPEN_INTEREST])[OPEN_INTEREST]


def load_ls_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load and return the union of the three long/short ratio tables."""
    ratios = union_feed_tables(_run_incremental_load(spark, data_dir, RATIO_FEEDS))
    return ratios.select("endpoint", *RATIO_FEEDS[0].columns)


def cold_start_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store from the responses and return its rows with their cursors."""
    folder = DataFolder(spark, data_dir)
    store = folder.empty_store()
    loader.load(store, folder.pages())
    return planning.with_cursor(store.main_values(), store.cursors())


def cursor_advance(
    spark: SparkSession, data_dir: str, *, clock_ms: int = RUN_CLOCK_MS
) -> DataFrame:
    """Advance the cursors as a load would, write them as JSON and read them back."""
    folder = DataFolder(spark, data_dir)
    store = folder.working_store(feeds=())
    pages = folder.pages().filter(replies.is_storable(FEEDS))
    fetches = materialize(loader.validate_fetches(pages, FEEDS, store.cursors()))
    store.advance_cursors(
        loader.extract_eligible_records(pages, FEEDS, fetches), clock_ms
    )
    return store.cursors()


def custom_feed_load(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: Feed = LIQUIDATIONS,
    second_run_ms: int = SECOND_RUN_MS,
) -> DataFrame:
    """Load a custom feed in two runs, the second resuming from the first, and return its table."""
    folder = DataFolder(spark, data_dir)
    store = folder.empty_store([feed])
    pages = folder.pages().filter(replies.matches_feed_endpoints([feed]))
    early_pages = pages.filter(col("fetched_at") < second_run_ms)
    first_run_keys = materialize(early_pages.select(*replies.FETCH_KEY).distinct())
    loader.load(
        store, join_null_safe(pages, first_run_keys, replies.FETCH_KEY, "left_semi")
    )
    loader.load(
        store, join_null_safe(pages, first_run_keys, replies.FETCH_KEY, "left_anti")
    )
    return store.read(feed).select(*feed.columns)


def scheduled_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the runs in order and return a log of the outcome per run and series."""
    folder = DataFolder(spark, data_dir)
    return history.apply_runs(folder.working_store(), folder.pages())


def resume_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each series after a load with two simulated crashes and restarts."""
    folder = DataFolder(spark, data_dir)
    store = folder.working_store()
    drill.load_with_simulated_crashes(store, folder.pages())
    return drill.summarize_series_state(store)


def gap_refetch_requests(
    spark: SparkSession, data_dir: str, *, clock_ms: int = REPAIR_CLOCK_MS
) -> DataFrame:
    """Backfill recoverable gaps from the recorded exchange and return the repair report."""
    folder = DataFolder(spark, data_dir)
    source = RecordedSource.write(
        folder.exchange_records(), scratch_path(spark, "records")
    )
    store = folder.working_store(PERIODIC_FEEDS)
    return repair.repair_gaps(
        store, source, clock_ms=clock_ms, max_concurrent=task_count(spark)
    )


def _run_incremental_load(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> Tables:
    folder = DataFolder(spark, data_dir)
    store = folder.working_store(feeds)
    loader.load(store, folder.pages())
    return {feed: df.select(*feed.columns) for feed, df in store.tables().items()}
