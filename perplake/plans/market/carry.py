"""Funding and basis analytics: cost of carry and price dislocations from the index."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide

from perplake.functions.market import basis
from perplake.functions.numbers import is_finite, is_positive
from perplake.functions.times import (
    DAY_MS,
    HOUR_MS,
    HOURLY,
    floor_time,
    utc_day,
    count_intervals,
)
from perplake.operators.frames import with_group_aggregates
from perplake.operators.nearby import with_bounded_windows, value_at_offset
from perplake.operators.scans import running_count, running_sum, scan, scan_by_range
from perplake.plans.features.history import hourly_settlements, with_index_close

SETTLEMENT_INTERVAL_MS = 8 * HOUR_MS
CARRY_DECIMALS = 10
DAYS_PER_YEAR = 365


def compute_daily_carry(funding: DataFrame) -> DataFrame:
    """Compute the funding paid by a long position per symbol and UTC day, with a running total."""
    daily_funding = (
        hourly_settlements(funding)
        .filter(is_finite("funding_rate"))
        .groupBy("symbol", floor_time("ts", DAY_MS).alias("day_start"))
        .agg(count("*").alias("settlements"), F.sum("funding_rate").alias("paid"))
    )
    carry = F.round("paid", CARRY_DECIMALS)
    return scan(
        daily_funding, ["symbol"], ["day_start"], {"paid_so_far": running_sum("paid")}
    ).select(
        "symbol",
        utc_day("day_start").alias("day"),
        "settlements",
        carry.alias("carry"),
        F.round("paid_so_far", CARRY_DECIMALS).alias("cumulative_carry"),
        (carry * DAYS_PER_YEAR).alias("annualised"),
    )


def returns_by_funding_quintile(funding: DataFrame, klines: DataFrame) -> DataFrame:
    """Compute the mean return from each regular settlement to the next, by funding-rate quintile."""
    rates = hourly_settlements(funding).filter(is_finite("funding_rate"))
    observations = rates.join(
        _returns_between_settlements(klines), ["symbol", "ts"]
    ).select("ts", "symbol", "funding_rate", "later_return")
    ranked = scan_by_range(
        observations, ["ts"], ["funding_rate", "symbol"], {"rank": running_count()}
    )
    quintile = count_intervals(5 * (col("rank") - 1), col("members")) + 1
    return (
        with_group_aggregates(ranked, "ts", count("*").alias("members"))
        .groupBy("ts", quintile.cast("int").alias("quintile"))
        .agg(
            count("*").alias("symbols"),
            F.min("funding_rate").alias("min_rate"),
            F.max("funding_rate").alias("max_rate"),
            avg("later_return").alias("mean_return"),
        )
    )


def _returns_between_settlements(klines: DataFrame) -> DataFrame:
    at_settlement = floor_time("open_time", SETTLEMENT_INTERVAL_MS) == col("open_time")
    opens = klines.filter(
        (col("period") == HOURLY) & at_settlement & is_positive("open")
    ).select("symbol", col("open_time").alias("ts"), "open")

    def add_forward_return(window: WindowSpec) -> dict[str, Column]:
        next_open = value_at_offset("open", window, SETTLEMENT_INTERVAL_MS)
        return {"later_return": next_open / col("open") - 1}

    returns = with_bounded_windows(
        opens, ["symbol"], "ts", add_forward_return, ahead_ms=SETTLEMENT_INTERVAL_MS
    )
    return returns.filter(col("later_return").isNotNull())


def compute_hourly_basis(klines: DataFrame, index_klines: DataFrame) -> DataFrame:
    """Compute the unrounded ``basis`` at each hourly open time ``ts`` where both closes are valid."""
    joined = with_index_close(
        klines.filter(col("period") == HOURLY), index_klines, "inner"
    )
    return joined.filter(is_positive("close", "index_close")).select(
        "symbol", col("open_time").alias("ts"), basis().alias("basis")
    )


def detect_dislocations(
    hourly_basis: DataFrame,
    lookback_hours: int = 72,
    min_observations: int = 24,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return the hours whose basis has an absolute rolling z-score of at least ``min_z_score``."""
    lookback_ms = lookback_hours * HOUR_MS

    def add_z_score(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(-lookback_ms, -1)
        deviation = col("basis") - avg("basis").over(trailing_window)
        return {
            # Spark's standard deviation of constant values is exactly 0, so the z-score is null.
            "z_score": try_divide(
                deviation, stddev_samp("basis").over(trailing_window)
            ),
            "history_count": count("basis").over(trailing_window),
        }

    scored = with_bounded_windows(
        hourly_basis, ["symbol"], "ts", add_z_score, back_ms=lookback_ms
    )
    return scored.filter(
        (col("history_count") >= min_observations) & (F.abs("z_score") >= min_z_score)
    )
