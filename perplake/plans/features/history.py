"""Per-candle features over the full history, whereas the matrix is limited to its shortest feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, when

from perplake.feeds import FUNDING, KLINES, SNAPSHOT_FEEDS, Tables
from perplake.functions.market import basis_rate, taker_ratio
from perplake.functions.times import HOUR_MS, HOURLY, count_intervals
from perplake.operators.bars import first_per_bucket
from perplake.operators.scans import asof_join, forward_fill
from perplake.plans.features.alignment import (
    SNAPSHOT_FEATURES,
    align_hours,
    filter_periods,
    has_feeds,
)


def hourly_settlements(funding: DataFrame) -> DataFrame:
    """Return the earliest settlement per symbol and hour (``ts``), with its exact ``source_time``.

    Settlement timestamps are a few milliseconds late, and settlements are occasionally duplicated.
    """
    hourly_df = first_per_bucket(
        funding, ["symbol"], FUNDING.time, FUNDING.values, HOUR_MS
    )
    return hourly_df.withColumnsRenamed(
        {FUNDING.time: "ts", "fundingrate": "funding_rate"}
    )


def with_index_close(
    klines: DataFrame, index_klines: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``index_close`` by joining index candles on symbol, period and exact open time."""
    index_closes = index_klines.select(*KLINES.key, col("close").alias("index_close"))
    return klines.join(index_closes, KLINES.key, how)


def candle_ratios(klines: DataFrame, index_klines: DataFrame) -> DataFrame:
    """Compute the basis rate and taker ratio for each traded candle."""
    return with_index_close(klines, index_klines).select(
        *KLINES.key,
        "close",
        "index_close",
        basis_rate().alias("basis_rate"),
        taker_ratio().alias("taker_ls_ratio"),
    )


def candle_funding(klines: DataFrame, funding: DataFrame) -> DataFrame:
    """Return the latest non-null funding rate as of each candle's open time, with its age."""
    settlements = (
        hourly_settlements(funding)
        .filter(col("funding_rate").isNotNull())
        .select("symbol", col("ts").alias("funding_ts"), "funding_rate", "markprice")
    )
    candles = klines.select(*KLINES.key)
    joined_df = asof_join(candles, settlements, ["symbol"], "open_time", "funding_ts")
    return joined_df.withColumn("age_ms", col("open_time") - col("funding_ts"))


def forward_fill_snapshot_features(tables: Tables) -> DataFrame:
    """Forward-fill snapshot features for each hourly candle and report the oldest value's age."""
    features = list(SNAPSHOT_FEATURES.values())
    hourly_tables = filter_periods(
        {feed: tables[feed] for feed in (KLINES, *SNAPSHOT_FEEDS)}, [HOURLY]
    )
    observed_at = {
        f"{name}_ts": when(col(name).isNotNull(), col("ts")) for name in features
    }
    aligned_df = align_hours(hourly_tables, features).withColumns(observed_at)
    filled_df = forward_fill(aligned_df, ["symbol"], "ts", [*features, *observed_at])
    age = count_intervals(col("ts") - least(*observed_at))
    return filled_df.filter(has_feeds(KLINES)).select(
        "symbol", "ts", *features, age.alias("max_age_hours")
    )
