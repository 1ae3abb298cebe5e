"""The feature matrix: one wide row per symbol and hour, built from all seven feeds.

``ts`` is the hour in which a candle opens, so a row's prices and volumes are only available after
that hour ends. No row depends on a later row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from perplake.feeds import CANDLE_FEEDS, FUNDING, PERIODIC_FEEDS, SNAPSHOT_FEEDS, Tables
from perplake.functions.market import basis_rate, taker_ratio
from perplake.functions.times import HOUR_MS, HOURLY
from perplake.operators.bars import first_per_bucket, roll_up_bars
from perplake.operators.scans import forward_fill
from perplake.plans.features.alignment import (
    SNAPSHOT_FEATURES,
    align_hours,
    filter_periods,
    has_feeds,
)

FEATURES = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "num_trades",
    "taker_ls_ratio",
    "basis_rate",
    *SNAPSHOT_FEATURES.values(),
    "funding_rate",
)
POSITIONING_FEATURES = ("global_ls_acc_ratio", "top_ls_acc_ratio", "top_ls_pos_ratio")
RATIO_FEATURES = ("taker_ls_ratio", "basis_rate", *POSITIONING_FEATURES, "funding_rate")

# Maps each derived feature to its formula and its aligned input columns.
_DERIVED_FEATURES = {
    "taker_ls_ratio": (taker_ratio, ("taker_buy_base", "volume")),
    "basis_rate": (basis_rate, ("close", "index_close")),
}


def hourly_matrix(tables: Tables, features: Sequence[str] = FEATURES) -> DataFrame:
    """Build one row per symbol and hour present in all six hourly feeds, forward-filling funding.

    Funding is filled after incomplete hours are dropped, so a settlement is lost if any feed is
    missing its hour. Pass a subset of ``features`` to read fewer columns.
    """
    return _build_matrix(filter_periods(tables, [HOURLY]), ["symbol"], features)


def matrix_between(tables: Tables, start_ms: int, end_ms: int) -> DataFrame:
    """Return the matrix rows with ``start_ms <= ts < end_ms``.

    Only the upper bound is pushed down, since funding may be forward-filled from any earlier hour.
    """
    end_of_last_hour = -(-end_ms // HOUR_MS) * HOUR_MS
    bounded_tables = {
        feed: df.filter(col(feed.time) < end_of_last_hour)
        for feed, df in tables.items()
    }
    return hourly_matrix(bounded_tables).filter(col("ts") >= start_ms)


def latest_matrix_rows(tables: Tables) -> DataFrame:
    """Return each symbol's latest hourly matrix row, using one aggregation instead of a forward fill."""
    aligned_df = align_hours(
        filter_periods(tables, [HOURLY]), _required_columns(FEATURES)
    )
    order_by = dict.fromkeys(FEATURES, col("ts"))
    order_by["funding_rate"] = when(col("funding_rate").isNotNull(), col("ts"))
    by_symbol = _select_complete_rows(aligned_df, ["symbol"], FEATURES).groupBy(
        "symbol"
    )
    latest_values = [max_by(name, order_by[name]).alias(name) for name in FEATURES]
    return by_symbol.agg(F.max("ts").alias("ts"), *latest_values)


def matrix_with_last_settlement(tables: Tables) -> DataFrame:
    """Build the hourly matrix with the as-of funding rate and its settlement hour, ``funding_ts``.

    Forward-filling before incomplete hours are dropped preserves the settlements in those hours.
    """
    aligned_df = align_hours(
        filter_periods(tables, [HOURLY]), _required_columns(FEATURES)
    )
    aligned_df = aligned_df.withColumn(
        "funding_ts", when(col("funding_rate").isNotNull(), col("ts"))
    )
    filled_df = forward_fill(
        aligned_df, ["symbol"], "ts", ["funding_rate", "funding_ts"]
    )
    return _select_complete_rows(filled_df, ["symbol"], [*FEATURES, "funding_ts"])


def coarse_matrix(tables: Tables, periods: Sequence[str] = ("4h", "1d")) -> DataFrame:
    """Build one row per bar of each period, joining only settlements in the bar's first hour."""
    return _build_matrix(
        filter_periods(tables, periods), ["symbol", "period"], FEATURES
    )


def fine_matrix(tables: Tables, periods: Sequence[str] = ("5m", "15m")) -> DataFrame:
    """Build the hourly matrix from each sub-hourly period, counting the traded candles per hour.

    Candles and snapshots are downsampled to hourly rows first to avoid row fan-out.
    """
    keys = ["symbol", "period"]
    hourly_tables = dict(filter_periods(tables, periods))
    for feed in CANDLE_FEEDS:
        hourly_tables[feed] = roll_up_bars(hourly_tables[feed], keys, HOUR_MS)
    for feed in SNAPSHOT_FEEDS:
        hourly_tables[feed] = first_per_bucket(
            hourly_tables[feed], keys, feed.time, [feed.main_value], HOUR_MS
        )
    return _build_matrix(hourly_tables, keys, [*FEATURES, "bar_count"])


def _build_matrix(
    tables: Tables, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    needs_funding = "funding_rate" in features
    feeds = (*PERIODIC_FEEDS, FUNDING) if needs_funding else PERIODIC_FEEDS
    aligned_df = align_hours(
        {feed: tables[feed] for feed in feeds}, _required_columns(features), keys
    )
    complete_df = _select_complete_rows(aligned_df, keys, features)
    return (
        forward_fill(complete_df, keys, "ts", ["funding_rate"])
        if needs_funding
        else complete_df
    )


def _required_columns(features: Sequence[str]) -> list[str]:
    inputs = [
        _DERIVED_FEATURES[name][1] if name in _DERIVED_FEATURES else (name,)
        for name in features
    ]
    return list(dict.fromkeys(column for columns in inputs for column in columns))


def _select_complete_rows(
    aligned_df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    derived_cols = {
        name: formula(*inputs)
        for name, (formula, inputs) in _DERIVED_FEATURES.items()
        if name in features
    }
    return (
        aligned_df.filter(has_feeds(*PERIODIC_FEEDS))
        .withColumns(derived_cols)
        .select(*keys, "ts", *features)
    )
