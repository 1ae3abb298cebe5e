"""Audits of the stored series: gaps, cursors, retention, funding schedules and consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    when,
)

from perplake.feeds import (
    FUNDING,
    GLOBAL_ACCOUNTS,
    INDEX_KLINES,
    KLINES,
    OPEN_INTEREST,
    PERIODIC_FEEDS,
    SERIES_KEYS,
    SNAPSHOT_FEEDS,
    TOP_ACCOUNTS,
    TOP_POSITIONS,
    Feed,
    Tables,
)
from perplake.folders import materialize
from perplake.functions.bitmaps import (
    bitmap_bit_mask,
    bitmap_to_buckets,
    bitmap_to_runs,
    bitmap_word_start,
)
from perplake.functions.columns import all_of
from perplake.functions.times import (
    DAY_MS,
    HOUR_MS,
    HOURLY,
    floor_time,
    period_width,
    count_intervals,
)
from perplake.operators.frames import join_null_safe, main_values
from perplake.operators.scans import label_runs, last_known, scan
from perplake.plans.features.alignment import filter_periods
from perplake.plans.features.history import hourly_settlements
from perplake.plans.features.periods import downsample_bars
from perplake.plans.ingest.planning import is_after_cursor, with_cursor
from perplake.sources.replies import matches_feed_endpoints, per_feed

# The exchange serves snapshots for this long; candles and funding never expire.
SNAPSHOT_RETENTION_MS = 30 * DAY_MS

VOLUME_TOLERANCE = 1e-6

_MISSING_FEED_COLUMNS = {
    INDEX_KLINES: "no_index",
    OPEN_INTEREST: "no_open_interest",
    GLOBAL_ACCOUNTS: "no_global_ratio",
    TOP_ACCOUNTS: "no_top_account_ratio",
    TOP_POSITIONS: "no_top_position_ratio",
}


def find_gaps(tables: Tables, clock_ms: int) -> DataFrame:
    """Find each run of missing buckets in a series and flag whether it can still be backfilled."""
    width = col("width")
    bucket_index = count_intervals(col("bucket"), width)
    runs = (
        _assign_time_buckets(tables)
        .groupBy(*SERIES_KEYS, "width", bitmap_word_start(bucket_index).alias("word"))
        .agg(bit_or(bitmap_bit_mask(bucket_index)).alias("mask"))
        .select(*SERIES_KEYS, "width", inline(bitmap_to_runs("word", "mask")))
        .withColumn("start", col("first") * width)
    )
    scan_specs = {"gap_start": last_known((col("last") + 1) * width)}
    gap_candidates = scan(runs, SERIES_KEYS, ["start"], scan_specs, inclusive=False)
    start = col("start")
    gap_start = col("gap_start")
    is_expired = matches_feed_endpoints(SNAPSHOT_FEEDS) & (
        gap_start < clock_ms - SNAPSHOT_RETENTION_MS
    )
    return gap_candidates.filter(gap_start < start).select(
        *SERIES_KEYS,
        gap_start,
        (start - width).alias("gap_end"),
        count_intervals(start - gap_start, width).alias("missing"),
        (~is_expired).alias("recoverable"),
    )


def compute_retention_backlog(snapshots: Tables, clock_ms: int) -> DataFrame:
    """Count pending and expired buckets per series, and the runs needed to fetch unexpired ones."""
    buckets = _assign_time_buckets(snapshots)
    series = buckets.groupBy(*SERIES_KEYS, "width").agg(
        F.max("bucket").alias("last_bucket")
    )
    last_bucket = col("last_bucket")
    width = col("width")

    def count_buckets_until(end_ms: int) -> Column:
        return greatest(count_intervals(end_ms - last_bucket, width), lit(0))

    pending = count_buckets_until(clock_ms)
    expired = count_buckets_until(clock_ms - SNAPSHOT_RETENTION_MS - 1)
    page_size = per_feed(list(snapshots), lambda feed: feed.page_size)
    return series.select(
        *SERIES_KEYS,
        "last_bucket",
        pending.alias("pending"),
        expired.alias("expired"),
        count_intervals(pending - expired + page_size - 1, page_size).alias(
            "runs_needed"
        ),
        (last_bucket + width + SNAPSHOT_RETENTION_MS).alias("deadline"),
    )


def audit_cursors(tables: Tables, cursors: DataFrame) -> DataFrame:
    """Compare cursors with stored rows. A lagging cursor refetches data; one ahead skips data."""
    cursor = col("last_starttime")
    last_time = col("last_time")
    series_stats = (
        with_cursor(main_values(tables), cursors)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("time_ms").alias("last_time"),
            count("*").alias("row_count"),
            count_if(is_after_cursor()).alias("rows_after_cursor"),
        )
    )
    state = (
        when(cursor.isNull(), "no_cursor")
        .when(last_time.isNull(), "no_data")
        .when(cursor < last_time, "behind")
        .when(cursor > last_time, "ahead")
        .otherwise("in_step")
    )
    count_cols = ["row_count", "rows_after_cursor"]
    return (
        join_null_safe(
            series_stats, cursors.select(*SERIES_KEYS, cursor), SERIES_KEYS, "full"
        )
        .select(*SERIES_KEYS, state.alias("state"), cursor, last_time, *count_cols)
        .fillna(0, subset=count_cols)
    )


def summarize_funding_intervals(funding: DataFrame) -> DataFrame:
    """Summarize each symbol's runs of equal settlement intervals and their max drift from the hour."""
    settlements = hourly_settlements(funding).select(
        "symbol", "ts", (col("source_time") - col("ts")).alias("drift")
    )
    scan_specs = {
        "previous_ts": last_known("ts"),
        "previous_drift": last_known("drift"),
    }
    intervals = (
        scan(settlements, ["symbol"], ["ts"], scan_specs, inclusive=False)
        .withColumn("interval", col("ts") - col("previous_ts"))
        .filter(col("interval").isNotNull())
    )
    runs = label_runs(intervals, ["symbol", "interval"], "ts", col("interval"))
    return (
        runs.groupBy("symbol", "interval", "run")
        .agg(
            F.min("previous_ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count_intervals(col("interval")).alias("interval_hours"),
            count("*").alias("intervals"),
            F.max(greatest("drift", "previous_drift")).alias("max_drift_ms"),
        )
        .drop("interval", "run")
    )


def compare_periods(klines: DataFrame) -> DataFrame:
    """Check each candle against every finer period of its symbol that covers it completely."""
    aligned_klines = klines.filter(
        floor_time("open_time", period_width()) == col("open_time")
    )
    price_cols = ("open", "high", "low", "close")
    downsampled = (
        downsample_bars({KLINES: aligned_klines})
        .filter("complete")
        .select(
            *KLINES.key,
            col("source_period").alias("fine_period"),
            *[
                col(name).alias(f"fine_{name}")
                for name in (*price_cols, "volume", "num_trades")
            ],
        )
    )
    volume_error = F.abs(col("fine_volume") - col("volume"))
    checks = aligned_klines.join(downsampled, KLINES.key).select(
        *KLINES.key,
        "fine_period",
        all_of(col(name) == col(f"fine_{name}") for name in price_cols).alias(
            "prices_match"
        ),
        "fine_volume",
        (volume_error <= VOLUME_TOLERANCE * F.abs("volume")).alias("volume_matches"),
        (col("fine_num_trades") == col("num_trades")).alias("trades_match"),
    )
    return checks.fillna(False)


def explain_coverage(tables: Tables) -> DataFrame:
    """Count the candle hours (by missing feed) and settlements the matrix drops for each symbol."""
    bitmaps = materialize(_build_hour_bitmaps(filter_periods(tables, [HOURLY])))

    def subtract_mask(base_feed: Feed, mask: Column) -> Column:
        return col(base_feed.table).bitwiseAND(bitwise_not(mask))

    complete_mask = expr(" & ".join(feed.table for feed in PERIODIC_FEEDS))
    metric_masks = {"kline_hours": col(KLINES.table)}
    for feed, name in _MISSING_FEED_COLUMNS.items():
        metric_masks[name] = subtract_mask(KLINES, col(feed.table))
    metric_masks["matrix_hours"] = complete_mask
    coverage = (
        bitmaps.filter(col(KLINES.table) != 0)
        .withColumn("hours", bitmap_to_buckets("word", complete_mask))
        .groupBy("symbol")
        .agg(
            *[
                F.sum(bit_count(mask)).alias(name)
                for name, mask in metric_masks.items()
            ],
            (F.min(array_min("hours")) * HOUR_MS).alias("first_ts"),
            (F.max(array_max("hours")) * HOUR_MS).alias("last_ts"),
        )
    )
    unmatched_settlements = bitmaps.select(
        "symbol",
        explode(bitmap_to_buckets("word", subtract_mask(FUNDING, complete_mask))).alias(
            "hour"
        ),
    ).withColumn("ts", col("hour") * HOUR_MS)
    unmatched_counts = (
        join_null_safe(unmatched_settlements, coverage, ["symbol"])
        .groupBy("symbol")
        .agg(
            count_if(expr("ts BETWEEN first_ts AND last_ts")).alias("lost_settlements")
        )
    )
    return join_null_safe(coverage, unmatched_counts, ["symbol"], "left").fillna(
        {"lost_settlements": 0}
    )


def _build_hour_bitmaps(tables: Tables) -> DataFrame:
    """Build bitmasks of the hours present per symbol and ``word``, one column named for each table."""
    hour_index = count_intervals(floor_time("time_ms"))
    mask_exprs = [
        f"bit_or(if(endpoint = '{feed.endpoint}', bit, 0)) AS {feed.table}"
        for feed in tables
    ]
    bits = main_values(tables).withColumns(
        {"word": bitmap_word_start(hour_index), "bit": bitmap_bit_mask(hour_index)}
    )
    return bits.groupBy("symbol", "word").agg(*map(expr, mask_exprs))


def _assign_time_buckets(tables: Tables) -> DataFrame:
    rows = main_values(tables).withColumn("width", period_width())
    valid_rows = rows.filter(col("width").isNotNull())
    return valid_rows.withColumn("bucket", floor_time("time_ms", col("width")))
