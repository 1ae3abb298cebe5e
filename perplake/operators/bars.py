"""Aggregate trades into candles and resample time series to coarser periods."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, pmod, when

from perplake.functions.columns import explode_literals
from perplake.functions.times import PERIOD_WIDTHS, floor_time, period_width

_ADDITIVE_COLUMNS = (
    "volume",
    "quote_volume",
    "num_trades",
    "taker_buy_base",
    "taker_buy_quote",
)


def trade_aggregates(width_ms: int) -> list[Column]:
    """Return the expressions that aggregate a trade bucket into a candle (batch or streaming)."""
    # Encode time and trade ID as one numeric key, since ordering by a struct would make Spark sort
    # all trades. Using the offset within the bucket leaves enough precision for any 64-bit ID.
    offset = pmod("trade_time", lit(width_ms)).cast("decimal(15, 0)")
    sort_key = offset * lit(Decimal(2**64)) + col("trade_id")
    notional = col("price") * col("qty")
    is_taker_buy = ~col("is_buyer_maker")
    return [
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        F.sum("qty").alias("volume"),
        F.sum(notional).alias("quote_volume"),
        count("*").alias("num_trades"),
        F.sum(when(is_taker_buy, col("qty")).otherwise(0.0)).alias("taker_buy_base"),
        F.sum(when(is_taker_buy, notional).otherwise(0.0)).alias("taker_buy_quote"),
    ]


def with_close_time(bars: DataFrame, width_ms: Column | int) -> DataFrame:
    """Add ``close_time``, the last millisecond of each bar."""
    return bars.withColumn("close_time", col("open_time") + width_ms - 1)


def bars_from_trades(trades: DataFrame, width_ms: int) -> DataFrame:
    """Build one candle per symbol and non-empty time bucket. Trades are not deduplicated."""
    buckets = trades.groupBy(
        "symbol", floor_time("trade_time", width_ms).alias("open_time")
    )
    return with_close_time(buckets.agg(*trade_aggregates(width_ms)), width_ms)


def roll_up_bars(
    bars: DataFrame, keys: Sequence[str], width_ms: Column | int
) -> DataFrame:
    """Resample candles to a coarser period, with the number of source bars in ``bar_count``.

    Open and close come from the first and last bar, even if null. High, low and the summed columns
    ignore nulls. If ``width_ms`` is a column, it must depend only on the keys.
    """
    buckets = bars.withColumnRenamed("open_time", "_start").groupBy(
        *keys, floor_time("_start", width_ms).alias("open_time")
    )
    resampled = buckets.agg(
        min_by("open", "_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "_start").alias("close"),
        *[
            F.sum(column).alias(column)
            for column in _ADDITIVE_COLUMNS
            if column in bars.columns
        ],
        count("*").alias("bar_count"),
    )
    return with_close_time(resampled, width_ms)


def first_per_bucket(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Sequence[str],
    width_ms: Column | int,
) -> DataFrame:
    """Return the earliest values per key and time bucket, including nulls.

    Timestamps must be unique within a key. In the result, ``time_col`` holds the bucket start and
    ``source_time`` holds the selected row's original timestamp.
    """
    buckets = df.withColumnRenamed(time_col, "_time").groupBy(
        *keys, floor_time("_time", width_ms).alias(time_col)
    )
    return buckets.agg(
        F.min("_time").alias("source_time"),
        *[min_by(column, "_time").alias(column) for column in values],
    )


def expand_to_coarser_periods(df: DataFrame) -> DataFrame:
    """Replicate rows for each known coarser ``period``, with the original in ``source_period``."""
    return (
        df.withColumnRenamed("period", "source_period")
        .withColumn("period", explode_literals(PERIOD_WIDTHS))
        .filter(period_width("period") > period_width("source_period"))
    )
