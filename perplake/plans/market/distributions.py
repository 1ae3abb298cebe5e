"""Distributions of the matrix features and their correlations with forward returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from perplake.functions.market import log_return
from perplake.functions.numbers import finite_or_null, is_positive, varies
from perplake.functions.times import HOUR_MS, utc_day
from perplake.operators.nearby import with_bounded_windows, value_at_offset
from perplake.operators.sketches import approximate_percentiles
from perplake.plans.features.matrix import FEATURES, RATIO_FEATURES

MIN_OBSERVATIONS = 3


def profile_features(
    matrix: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute missing counts and summary statistics per feature, by symbol and overall.

    The overall rows have a null symbol.
    """
    values = _unpivot_features(matrix, ["symbol"], features)
    return values.groupingSets(
        [["symbol", "feature"], ["feature"]], "symbol", "feature"
    ).agg(
        count("*").alias("row_count"),
        count_if(col("value").isNull()).alias("missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
    )


def compute_daily_quantiles(
    matrix: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute market-wide percentiles per ratio feature and UTC day, within 0.05% rank error."""
    with_day = matrix.withColumn("day", utc_day("ts"))
    values = _unpivot_features(with_day, ["day"], RATIO_FEATURES).filter(
        col("value").isNotNull()
    )
    return approximate_percentiles(
        values, ["feature", "day"], "value", percentiles, 0.0005
    )


def compute_return_correlations(
    matrix: DataFrame, horizons: Sequence[int] = (1, 8, 24)
) -> DataFrame:
    """Correlate each ratio feature with the forward log return at each horizon, given in hours.

    Each feature and horizon has one row per symbol, plus a pooled row with a null symbol.
    """

    def add_forward_returns(window: WindowSpec) -> dict[str, Column]:
        horizon_returns = [
            struct(
                lit(hours).alias("horizon_hours"),
                log_return(
                    "close", value_at_offset("close", window, hours * HOUR_MS)
                ).alias("later"),
            )
            for hours in horizons
        ]
        return {"outlooks": array(*horizon_returns)}

    valid_df = matrix.filter(is_positive("close"))
    lookahead_ms = max(horizons) * HOUR_MS
    with_returns = with_bounded_windows(
        valid_df, ["symbol"], "ts", add_forward_returns, ahead_ms=lookahead_ms
    )
    forward_returns = with_returns.select("*", inline("outlooks")).filter(
        col("later").isNotNull()
    )
    observations = _unpivot_features(
        forward_returns, ["symbol", "horizon_hours", "later"], RATIO_FEATURES
    )

    # In ANSI mode, F.corr raises an error if either column is constant.
    stddev_product = stddev_pop("value") * stddev_pop("later")
    is_defined = (count("*") >= MIN_OBSERVATIONS) & varies("value") & varies("later")
    pooled_keys = ["feature", "horizon_hours"]
    return (
        observations.filter(col("value").isNotNull())
        .groupingSets([["symbol", *pooled_keys], pooled_keys], "symbol", *pooled_keys)
        .agg(
            count("*").alias("observations"),
            when(
                is_defined, try_divide(covar_pop("value", "later"), stddev_product)
            ).alias("correlation"),
        )
    )


def _unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot features into ``feature`` and ``value`` columns, setting non-finite values to null."""
    numeric_df = df.select(*id_cols, *[col(name).cast("double") for name in features])
    values = numeric_df.unpivot(list(id_cols), list(features), "feature", "value")
    return values.withColumn("value", finite_or_null("value"))
