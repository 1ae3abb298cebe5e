"""Incremental load: decode landed API responses, upsert the rows and advance the cursors.

Data is written before cursors. If a run fails in between, the cursors only lag behind the data,
so the next run reprocesses the same records, which is safe because the upsert is idempotent.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from perplake.feeds import SERIES_KEYS, Feed, Tables
from perplake.folders import ScratchSpace
from perplake.operators.frames import join_null_safe, main_values, with_series_keys
from perplake.operators.latest import keep_latest_per_key, upsert
from perplake.plans.features.serving import ServedMatrix
from perplake.plans.ingest.planning import resume_time, with_cursor
from perplake.session import task_count, run_in_parallel
from perplake.sources.replies import (
    ARRIVAL_ORDER,
    FETCH_KEY,
    explode_records,
    classify_fetches,
    is_storable,
    classify_pages,
    to_typed_rows,
    with_numeric_columns,
)
from perplake.sources.store import LINEAGE_COLUMNS, MarketStore, matrix_path

RECORD_KEY = (*SERIES_KEYS, "time_ms")


@dataclass(frozen=True)
class Batch:
    """A batch of decoded responses, materialized in scratch space to avoid repeated decoding.

    Attributes:
        fetches: The validation result of each fetch.
        records: The records to store, deduplicated by series and timestamp.
        damaged: After a commit, the damaged series that were skipped, with their ``problem``.
    """

    feeds: Sequence[Feed]
    fetches: DataFrame
    records: DataFrame
    damaged: DataFrame | None = None

    def discarded(self) -> DataFrame:
        """Return the discarded fetches with their failure reasons."""
        failed = self.fetches.filter(col("bad_pages") > 0)
        return failed.select(
            *FETCH_KEY, "verdict", "bad_pages", "records_withheld", "error"
        )

    def tables(self) -> Tables:
        """Return the records as one typed DataFrame per feed."""
        return {
            feed: to_typed_rows(self.records, feed, *LINEAGE_COLUMNS)
            for feed in self.feeds
        }

    def applied_to(self, tables: Tables) -> Tables:
        """Return ``tables`` with this batch upserted, without writing anything."""
        return {
            feed: upsert(tables[feed], df, feed.key)
            for feed, df in self.tables().items()
        }


def validate_fetches(
    pages: DataFrame,
    feeds: Sequence[Feed],
    cursors: DataFrame | None,
    lookback_ms: int = 0,
) -> DataFrame:
    """Return each fetch's ``verdict`` and ``resume_from``, the earliest timestamp to load, if any.

    Args:
        cursors: The resume position of each series. If None, no lower bound is applied.
        lookback_ms: How far before the cursor to reprocess, to pick up late and revised records.
    """
    if lookback_ms < 0:
        raise ValueError("a negative lookback would skip records for good")
    fetches = classify_fetches(classify_pages(pages))
    if cursors is None:
        return fetches.withColumn("resume_from", lit(None).cast("bigint"))
    return with_cursor(fetches, cursors).withColumn(
        "resume_from", resume_time(feeds, lookback_ms)
    )


def extract_valid_fetch_records(
    pages: DataFrame, feeds: Sequence[Feed], fetches: DataFrame
) -> DataFrame:
    """Return all records from valid fetches, with their ``resume_from``.

    Pages are repartitioned and sorted by series before decoding. This balances the decoding, which
    costs far more than file sizes suggest, and avoids shuffling the far more numerous records by
    series and timestamp.
    """
    fetch_key = struct(*FETCH_KEY).alias("fetch")
    valid_fetches = fetches.filter(col("verdict") == "ok").select(
        fetch_key, "resume_from"
    )
    valid_pages = (
        pages.select("*", fetch_key).join(valid_fetches, "fetch").drop("fetch")
    )
    by_series = valid_pages.repartition(task_count(pages.sparkSession), *SERIES_KEYS)
    return explode_records(
        by_series.sortWithinPartitions(*SERIES_KEYS, "fetched_at"), feeds
    )


def is_in_range() -> Column:
    """Return whether ``time_ms`` is at or after ``resume_from``; null if ``time_ms`` is null."""
    return col("time_ms") >= coalesce("resume_from", lit(-(2**63)))


def extract_eligible_records(
    pages: DataFrame, feeds: Sequence[Feed], fetches: DataFrame
) -> DataFrame:
    """Return the finished, in-range records from valid fetches, including duplicates."""
    eligible = extract_valid_fetch_records(pages, feeds, fetches).filter(
        is_in_range() & col("finished")
    )
    return eligible.select(*FETCH_KEY, "time_ms", *ARRIVAL_ORDER, "texts")


def decode_batch(
    pages: DataFrame,
    feeds: Sequence[Feed],
    cursors: DataFrame | None,
    *,
    series: DataFrame | None = None,
    lookback_ms: int = 0,
    scratch: ScratchSpace | None = None,
) -> Batch:
    """Decode pages into a batch, keeping the last record to arrive per series and timestamp.

    Failed fetches, unfinished candles and records before the resume time are dropped. If ``series``
    is given, responses for all other series are ignored.
    """
    scratch = scratch or ScratchSpace(pages.sparkSession)
    pages = pages.filter(is_storable(feeds))
    fetches = validate_fetches(pages, feeds, cursors, lookback_ms)
    if series is not None:
        fetches = join_null_safe(fetches, series, SERIES_KEYS, "left_semi")
    fetches = scratch.save(fetches)
    records = keep_latest_per_key(
        extract_eligible_records(pages, feeds, fetches), RECORD_KEY, ARRIVAL_ORDER
    )
    parsed = scratch.save(
        with_numeric_columns(records, feeds), partition_by=["endpoint"]
    )
    return Batch(feeds, fetches, parsed)


def upsert_rows(store: MarketStore, tables: Tables) -> DataFrame:
    """Upsert rows and refresh the store's feature matrix if one has been published.

    Returns the damaged series that were skipped, and writes them to a report.
    """
    damaged = store.upsert(tables)
    if not damaged.isEmpty():
        store.add_report("damaged_series", damaged)
    matrix = ServedMatrix(store.spark, matrix_path(store.root))
    if matrix.exists():
        matrix.follow(store.root, main_values(tables))
    return damaged


def commit(store: MarketStore, batch: Batch, clock_ms: int | None = None) -> Batch:
    """Write a batch's rows first, then advance the cursors and report the discarded fetches.

    Returns the batch as stored, without the records of damaged series, whose cursors do not advance.
    """
    damaged = upsert_rows(store, batch.tables())
    stored_records = join_null_safe(batch.records, damaged, SERIES_KEYS, "left_anti")
    run_in_parallel(
        store.spark,
        lambda: store.advance_cursors(stored_records, clock_ms),
        lambda: store.add_report("discarded_fetches", batch.discarded()),
    )
    return replace(batch, records=stored_records, damaged=damaged)


@contextmanager
def loaded(
    store: MarketStore,
    pages: DataFrame,
    *,
    series: DataFrame | None = None,
    lookback_ms: int = 0,
    clock_ms: int | None = None,
) -> Iterator[Batch]:
    """Load responses for the store's feeds, resuming from the cursors, and yield the batch.

    If ``series`` is given, only those series are loaded. The batch is readable until the ``with``
    block exits, when its scratch tables are removed.
    """
    store.recover()
    with ScratchSpace(store.spark) as scratch:
        options = {"series": series, "lookback_ms": lookback_ms, "scratch": scratch}
        yield commit(
            store,
            decode_batch(pages, store.feeds, store.cursors(), **options),
            clock_ms,
        )


def load(
    store: MarketStore,
    pages: DataFrame,
    *,
    lookback_ms: int = 0,
    clock_ms: int | None = None,
) -> None:
    """Load responses for the store's feeds, resuming from the cursors."""
    with loaded(store, pages, lookback_ms=lookback_ms, clock_ms=clock_ms):
        pass


def load_rows(
    store: MarketStore, feed: Feed, df: DataFrame, arrival: Sequence[str]
) -> None:
    """Load a feed from already decoded rows, for sources that do not return JSON.

    ``df`` must have the feed's columns. Rows are deduplicated by series and timestamp, keeping the
    latest by ``arrival``.
    """
    store.recover()
    with ScratchSpace(store.spark) as scratch:
        candidates = with_cursor(
            with_series_keys(df, feed), store.cursors()
        ).withColumns({"time_ms": col(feed.time), "resume_from": resume_time([feed])})
        new_records = scratch.save(
            keep_latest_per_key(candidates.filter(is_in_range()), RECORD_KEY, arrival)
        )
        typed_cols = [col(field.name).cast(field.sql_type) for field in feed.fields]
        damaged = upsert_rows(
            store, {feed: new_records.select(*feed.series_columns, *typed_cols)}
        )
        store.advance_cursors(
            join_null_safe(new_records, damaged, SERIES_KEYS, "left_anti")
        )
