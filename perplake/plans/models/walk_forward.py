"""Walk-forward validation of a next-hour return model, refitted daily on an expanding window.

Least squares needs only sums of products. These are aggregated per day and then accumulated, so
all the fits together require a single pass over the feature matrix.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, try_divide

from perplake.functions.columns import all_of
from perplake.functions.market import log_return
from perplake.functions.numbers import is_finite
from perplake.functions.times import HOUR_MS, utc_day
from perplake.operators.nearby import with_bounded_windows, value_at_offset

WALK_FORWARD_FEATURES = ("close", "taker_ls_ratio", "basis_rate")

_INPUTS = ("taker", "basis")
_TERMS = ("one", *_INPUTS, "target")
_PRODUCTS = list(itertools.combinations_with_replacement(_TERMS, 2))

# Inputs count as collinear when one minus their squared correlation is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def run_walk_forward(matrix: DataFrame, min_train_rows: int = 200) -> DataFrame:
    """Return the coefficients, test RMSE and zero-forecast RMSE for each day with a unique fit."""
    test_row_count = col("day_one_one")
    weights = {
        "one": -col("intercept"),
        "taker": -col("taker_coef"),
        "basis": -col("basis_coef"),
        "target": lit(1.0),
    }
    squared_error = sum(
        (1 if a == b else 2) * weights[a] * weights[b] * col(f"day_{a}_{b}")
        for a, b in _PRODUCTS
    )
    eligible_days = _with_training_sums(_compute_daily_sums(matrix)).filter(
        col("past_one_one") >= min_train_rows
    )
    return _with_coefficients(eligible_days).select(
        "day",
        col("past_one_one").alias("train_rows"),
        test_row_count.alias("test_rows"),
        "intercept",
        "taker_coef",
        "basis_coef",
        sqrt(greatest(squared_error, lit(0.0)) / test_row_count).alias("rmse"),
        sqrt(col("day_target_target") / test_row_count).alias("zero_rmse"),
    )


def _compute_daily_sums(matrix: DataFrame) -> DataFrame:
    with_target = with_bounded_windows(
        matrix,
        ["symbol"],
        "ts",
        lambda window: {
            "target": log_return("close", value_at_offset("close", window, HOUR_MS))
        },
        ahead_ms=HOUR_MS,
    )
    observations = (
        with_target.withColumnsRenamed(
            {"taker_ls_ratio": "taker", "basis_rate": "basis"}
        )
        .filter(is_finite(*_INPUTS) & col("target").isNotNull())
        .withColumn("one", lit(1))
    )
    # Assign each observation to the day its target becomes known, to avoid look-ahead bias.
    return observations.groupBy(utc_day(col("ts") + HOUR_MS).alias("day")).agg(
        *[F.sum(col(a) * col(b)).alias(f"day_{a}_{b}") for a, b in _PRODUCTS],
        *[F.min(name).alias(f"least_{name}") for name in _INPUTS],
        *[F.max(name).alias(f"most_{name}") for name in _INPUTS],
    )


def _with_training_sums(daily_sums: DataFrame) -> DataFrame:
    # An unpartitioned window is safe here because there is only one row per calendar day.
    train_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    train_sums = {
        f"past_{a}_{b}": F.sum(f"day_{a}_{b}").over(train_window) for a, b in _PRODUCTS
    }
    inputs_vary = all_of(
        F.min(f"least_{name}").over(train_window)
        < F.max(f"most_{name}").over(train_window)
        for name in _INPUTS
    )
    return daily_sums.withColumns(train_sums | {"inputs_vary": inputs_vary})


def _with_coefficients(daily_sums: DataFrame) -> DataFrame:
    def mean(name: str) -> Column:
        return col(f"past_one_{name}") / col("past_one_one")

    def comoment(a: str, b: str) -> Column:
        return col(f"past_{a}_{b}") - col(f"past_one_{a}") * mean(b)

    s_tt = comoment("taker", "taker")
    s_tb = comoment("taker", "basis")
    s_bb = comoment("basis", "basis")
    s_ty = comoment("taker", "target")
    s_by = comoment("basis", "target")
    determinant = s_tt * s_bb - s_tb * s_tb
    taker_coef = try_divide(s_ty * s_bb - s_by * s_tb, determinant)
    basis_coef = try_divide(s_by * s_tt - s_ty * s_tb, determinant)
    has_unique_solution = col("inputs_vary") & (
        determinant > _COLLINEARITY_TOLERANCE * s_tt * s_bb
    )
    return daily_sums.filter(has_unique_solution).withColumns(
        {
            "intercept": mean("target")
            - taker_coef * mean("taker")
            - basis_coef * mean("basis"),
            "taker_coef": taker_coef,
            "basis_coef": basis_coef,
        }
    )
