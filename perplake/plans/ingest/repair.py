"""Gap repair: refetch the time ranges missing from a store's series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from perplake.feeds import SERIES_KEYS, Tables
from perplake.folders import ScratchSpace
from perplake.functions.times import floor_time, now_ms, period_width, count_intervals
from perplake.operators.frames import join_null_safe, main_values
from perplake.operators.latest import keep_latest_per_key
from perplake.plans.ingest.loader import RECORD_KEY, upsert_rows
from perplake.plans.ingest.planning import with_cursor, with_page_limits
from perplake.plans.quality.series import find_gaps
from perplake.sources.paging import PageSource, land_pages
from perplake.sources.replies import (
    ARRIVAL_ORDER,
    explode_records,
    record_count,
    to_typed_rows,
)
from perplake.sources.store import LINEAGE_COLUMNS, MarketStore

_REQUEST_KEY = (*SERIES_KEYS, "start_time")


def plan_repairs(tables: Tables, clock_ms: int) -> DataFrame:
    """Split each recoverable gap into request ranges of at most one page."""
    gaps = with_page_limits(
        find_gaps(tables, clock_ms).filter("recoverable"), list(tables)
    )
    page_ms = col("page_size") * period_width()
    ranges = gaps.withColumn(
        "start_time", explode(sequence("gap_start", "gap_end", page_ms))
    )
    end = least(col("start_time") + page_ms, col("gap_end") + period_width()) - 1
    return ranges.select(
        *_REQUEST_KEY, end.alias("end_time"), "page_size", lit(1).alias("max_pages")
    )


def repair_gaps(
    store: MarketStore,
    source: PageSource,
    *,
    clock_ms: int,
    max_concurrent: int = 8,
    requests_per_second: float | None = None,
    max_attempts: int = 3,
) -> DataFrame:
    """Fetch and load the planned repairs, then write and return a report with a row per request.

    Only records within their requested range and finished as of ``clock_ms`` are stored, so
    existing rows never change. Cursors are not advanced. A bad response fails only its own request.
    """
    landed_pages = land_pages(
        plan_repairs(store.tables(), clock_ms),
        source,
        f"{store.root}/_meta/repairs",
        run_id=now_ms(),
        feeds=store.feeds,
        max_concurrent=max_concurrent,
        requests_per_second=requests_per_second,
        attempts=max_attempts,
    )
    as_of = lit(clock_ms).cast("bigint")
    pages = landed_pages.withColumns(
        {"fetched_at": as_of, "is_good": record_count().isNotNull()}
    )

    with ScratchSpace(store.spark) as scratch:
        records = explode_records(pages.filter("is_good"), store.feeds)
        eligible = records.filter(
            "finished AND time_ms BETWEEN start_time AND end_time"
        )
        new_records = scratch.save(
            keep_latest_per_key(eligible, RECORD_KEY, ARRIVAL_ORDER),
            partition_by=["endpoint"],
        )
        upsert_rows(
            store,
            {
                feed: to_typed_rows(new_records, feed, *LINEAGE_COLUMNS)
                for feed in store.feeds
            },
        )
        return store.add_report(
            "gap_repairs", _summarize_repairs(store, pages, new_records)
        )


def _summarize_repairs(
    store: MarketStore, pages: DataFrame, new_records: DataFrame
) -> DataFrame:
    tables = {
        feed: to_typed_rows(new_records, feed, "start_time") for feed in store.feeds
    }
    new_values = main_values(tables, "start_time")
    request_stats = new_values.groupBy(*_REQUEST_KEY).agg(
        count("*").alias("new_rows"),
        count_distinct(floor_time("time_ms", period_width())).alias("filled"),
        max_by("main_value", "time_ms").alias("last_value"),
    )
    series_stats = with_cursor(
        store.measure(pages.select(*SERIES_KEYS).distinct()), store.cursors()
    )
    requests = join_null_safe(
        join_null_safe(pages, request_stats, _REQUEST_KEY, "left"),
        series_stats,
        SERIES_KEYS,
    )
    bucket_count = count_intervals(
        col("end_time") + 1 - col("start_time"), period_width()
    )
    status = when(~col("is_good"), "error").when(col("new_rows") > 0, "ok")
    return requests.fillna(0, ["new_rows", "filled"]).select(
        *_REQUEST_KEY,
        "end_time",
        bucket_count.alias("buckets"),
        status.otherwise("no_new_data").alias("status"),
        "new_rows",
        (bucket_count - col("filled")).alias("still_missing"),
        "last_value",
        "total_rows",
        "last_starttime",
    )
