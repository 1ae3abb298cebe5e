"""Apply multiple scheduled runs in one batch, with the same result as applying them sequentially.

Each fetch's starting cursor is the running maximum timestamp of earlier successful fetches for its
series. This avoids looping over runs, and the store is written only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from perplake.feeds import SERIES_KEYS
from perplake.folders import ScratchSpace
from perplake.operators.frames import join_null_safe, main_values
from perplake.operators.latest import keep_latest_per_key
from perplake.operators.scans import running_max, running_sum, scan_by_range
from perplake.plans.ingest.loader import (
    RECORD_KEY,
    Batch,
    commit,
    extract_eligible_records,
    validate_fetches,
)
from perplake.plans.ingest.planning import is_after_cursor, with_cursor
from perplake.sources.replies import ARRIVAL_ORDER, FETCH_KEY, is_storable
from perplake.sources.store import MarketStore


def apply_runs(
    store: MarketStore, pages: DataFrame, clock_ms: int | None = None
) -> DataFrame:
    """Load each series' fetches in ``run_id`` order, then save and return the run log."""
    store.recover()
    cursors = store.cursors()
    pages = pages.filter(is_storable(store.feeds))
    with ScratchSpace(store.spark) as scratch:
        validated_fetches = scratch.save(validate_fetches(pages, store.feeds, cursors))
        eligible_records = scratch.save(
            extract_eligible_records(pages, store.feeds, validated_fetches)
        )
        fetches = scratch.save(_with_cursor_before(validated_fetches, eligible_records))
        new_records = scratch.save(
            _select_new_records(eligible_records, fetches), partition_by=["endpoint"]
        )
        stored_keys = scratch.save(main_values(store.tables()).select(*RECORD_KEY))
        run_log = scratch.save(
            _build_run_log(fetches, new_records, stored_keys, cursors)
        )
        commit(store, Batch(store.feeds, validated_fetches, new_records), clock_ms)
        return store.add_report("run_history", run_log)


def _with_cursor_before(fetches: DataFrame, eligible_records: DataFrame) -> DataFrame:
    max_times = eligible_records.groupBy(*FETCH_KEY).agg(
        F.max("time_ms").alias("reach")
    )
    fetches = scan_by_range(
        join_null_safe(fetches, max_times, FETCH_KEY, "left"),
        SERIES_KEYS,
        ["run_id"],
        {"earlier_reach": running_max("reach")},
        inclusive=False,
    )
    return fetches.withColumn(
        "cursor_before", greatest("last_starttime", "earlier_reach")
    )


def _select_new_records(eligible_records: DataFrame, fetches: DataFrame) -> DataFrame:
    joined_df = join_null_safe(
        eligible_records, fetches.select(*FETCH_KEY, "cursor_before"), FETCH_KEY
    )
    new_records = joined_df.filter(is_after_cursor("cursor_before")).drop(
        "cursor_before"
    )
    return keep_latest_per_key(new_records, RECORD_KEY, ARRIVAL_ORDER)


def _build_run_log(
    fetches: DataFrame,
    new_records: DataFrame,
    stored_keys: DataFrame,
    cursors: DataFrame,
) -> DataFrame:
    stored_counts = stored_keys.groupBy(*SERIES_KEYS).agg(
        count("*").alias("rows_before")
    )
    keys_after_cursor = (
        with_cursor(stored_keys, cursors)
        .filter(is_after_cursor())
        .select(*RECORD_KEY, lit(True).alias("was_stored"))
    )
    load_counts = (
        join_null_safe(new_records, keys_after_cursor, RECORD_KEY, "left")
        .groupBy(*FETCH_KEY)
        .agg(count("*").alias("new_rows"), count("was_stored").alias("replaced"))
    )
    stats = join_null_safe(
        join_null_safe(fetches, load_counts, FETCH_KEY, "left"),
        stored_counts,
        SERIES_KEYS,
        "left",
    )
    cumulative_stats = scan_by_range(
        stats.fillna(0, subset=["new_rows", "replaced", "rows_before"]),
        SERIES_KEYS,
        ["run_id"],
        {"rows_added": running_sum(col("new_rows") - col("replaced"))},
    )
    status = (
        when(col("bad_pages") > 0, col("verdict"))
        .when(col("new_rows") > 0, "ok")
        .otherwise("no_new_data")
    )
    return cumulative_stats.select(
        *FETCH_KEY,
        when(col("cursor_before").isNull(), "backfill")
        .otherwise("increment")
        .alias("mode"),
        status.alias("status"),
        "new_rows",
        (col("rows_before") + col("rows_added")).alias("total_rows"),
        greatest("cursor_before", "reach").alias("last_starttime"),
    )
