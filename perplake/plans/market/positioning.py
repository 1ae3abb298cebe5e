"""Per-symbol and market-wide positioning analytics derived from the feature matrix."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    median,
    min_by,
    try_divide,
    when,
)

from perplake.functions.numbers import finite_or_null, is_finite, is_positive
from perplake.functions.times import HOUR_MS, utc_day
from perplake.operators.nearby import with_bounded_windows, value_at_offset
from perplake.operators.scans import label_runs

BUILDUP_FEATURES = ("close", "sumopeninterest")
DIVERGENCE_FEATURES = ("close", "global_ls_acc_ratio", "top_ls_pos_ratio")
OVERVIEW_FEATURES = ("open", "close", "basis_rate", "sumopeninterest", "funding_rate")


def compute_daily_buildup(matrix: DataFrame) -> DataFrame:
    """Classify hours by price and open interest direction, and aggregate per symbol and day."""

    def add_changes(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_change": col(name) - value_at_offset(name, window, -HOUR_MS)
            for name in BUILDUP_FEATURES
        }

    valid_rows = matrix.filter(is_positive(*BUILDUP_FEATURES))
    changes = with_bounded_windows(
        valid_rows, ["symbol"], "ts", add_changes, back_ms=HOUR_MS
    )
    price_change = col("close_change")
    oi_change = col("sumopeninterest_change")
    kind = (
        when((price_change > 0) & (oi_change > 0), "long_buildup")
        .when((price_change < 0) & (oi_change > 0), "short_buildup")
        .when((price_change > 0) & (oi_change < 0), "short_covering")
        .when((price_change < 0) & (oi_change < 0), "long_unwinding")
        .otherwise("flat")
    )
    return (
        changes.filter(price_change.isNotNull())
        .groupBy("symbol", utc_day("ts").alias("day"), kind.alias("kind"))
        .agg(
            count("*").alias("hours"),
            F.sum(F.abs(oi_change) * col("close")).alias("notional_moved"),
        )
    )


def find_divergence_episodes(matrix: DataFrame) -> DataFrame:
    """Find runs of consecutive hours with opposing global and top-trader long/short bias."""
    crowd = finite_or_null("global_ls_acc_ratio")
    top = finite_or_null("top_ls_pos_ratio")
    is_crowd_long = (crowd > 1) & (top < 1)
    is_crowd_short = (crowd < 1) & (top > 1)
    side = when(is_crowd_long, "crowd_long").when(is_crowd_short, "crowd_short")
    divergent_rows = matrix.withColumn("side", side).filter(col("side").isNotNull())
    episodes = (
        label_runs(divergent_rows, ["symbol", "side"], "ts", HOUR_MS)
        .groupBy("symbol", "side", "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("hours"),
            min_by("close", "ts").alias("start_close"),
            max_by("close", "ts").alias("end_close"),
            F.max(F.abs(crowd - top)).alias("widest_gap"),
        )
    )
    return episodes.select(
        "symbol",
        "start_ts",
        "end_ts",
        "side",
        "hours",
        "start_close",
        "end_close",
        "widest_gap",
    )


def compute_hourly_overview(matrix: DataFrame) -> DataFrame:
    """Compute hourly market-wide breadth, open notional, concentration, funding and basis.

    The median is exact. Spark aggregates counts per distinct value on the map side, and the basis
    is rounded to six decimals, so its cardinality stays low regardless of the number of symbols.
    """
    price_change = finite_or_null("close") - finite_or_null("open")
    notional = when(
        is_positive("sumopeninterest", "close"), col("sumopeninterest") * col("close")
    )
    funding_notional = when(is_finite("funding_rate"), notional)
    funding_payment = funding_notional * col("funding_rate")
    return matrix.groupBy("ts").agg(
        count("*").alias("symbols"),
        count_if(price_change > 0).alias("advancers"),
        count_if(price_change < 0).alias("decliners"),
        F.sum(notional).alias("open_notional"),
        try_divide(F.max(notional), F.sum(notional)).alias("top_share"),
        try_divide(F.sum(funding_payment), F.sum(funding_notional)).alias(
            "weighted_funding"
        ),
        median(finite_or_null("basis_rate")).alias("median_basis"),
    )
