"""Derive series at every period from finer-grained data instead of fetching each period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from perplake.feeds import KLINES, Tables
from perplake.functions.columns import explode_literals
from perplake.functions.times import PERIOD_WIDTHS, period_width
from perplake.operators.bars import (
    bars_from_trades,
    first_per_bucket,
    expand_to_coarser_periods,
    roll_up_bars,
)
from perplake.operators.frames import union_feed_tables
from perplake.sources.trades import clean_trades

_RESAMPLED_SERIES_KEYS = ("endpoint", "symbol", "source_period", "period")


def bars_at_all_periods(trades: DataFrame) -> DataFrame:
    """Aggregate trades once into the finest candles, then roll those up to every period."""
    valid_trades = clean_trades(trades, "trade_time", "is_buyer_maker")
    base_bars = bars_from_trades(valid_trades, min(PERIOD_WIDTHS.values()))
    expanded_df = base_bars.withColumn("period", explode_literals(PERIOD_WIDTHS))
    return roll_up_bars(expanded_df, ["symbol", "period"], period_width()).select(
        *KLINES.columns
    )


def downsample_bars(candles: Tables) -> DataFrame:
    """Roll up candles to every coarser period, setting ``complete`` if no source bar is missing."""
    expanded_df = expand_to_coarser_periods(union_feed_tables(candles))
    bars = roll_up_bars(expanded_df, _RESAMPLED_SERIES_KEYS, period_width())
    covered_ms = col("bar_count") * period_width("source_period")
    return bars.select(
        *_RESAMPLED_SERIES_KEYS,
        "open_time",
        *[column for column in KLINES.values if column in bars.columns],
        "bar_count",
        (covered_ms == period_width()).alias("complete"),
    )


def downsample_snapshots(snapshots: Tables) -> DataFrame:
    """Downsample each snapshot series to every coarser period.

    Snapshots are point-in-time values, so each bucket keeps the first one instead of a sum.
    """
    value_cols = list(
        dict.fromkeys(column for feed in snapshots for column in feed.values)
    )
    expanded_df = expand_to_coarser_periods(union_feed_tables(snapshots))
    return first_per_bucket(
        expanded_df, _RESAMPLED_SERIES_KEYS, "timestamp", value_cols, period_width()
    )
