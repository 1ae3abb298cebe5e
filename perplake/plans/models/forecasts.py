"""Forecast next-hour direction and range, and the next funding rate, from the feature matrix.

Each model has a function that builds its *samples*: one row per prediction, with ``inputs`` from
past data only, a ``label``, and ``known_at``, the hour when the label becomes available. Inputs are
clipped to plausible bounds and missing values are imputed as 0, so bad data cannot fail training or
skew a model. Baselines and forecasts are never clipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    count,
    exp,
    greatest,
    lit,
    log,
    when,
)

from perplake.functions.columns import explode_literals
from perplake.functions.market import log_return, relative_range
from perplake.functions.numbers import (
    clip,
    finite_or_null,
    is_finite,
    is_positive,
    positive_or_null,
)
from perplake.functions.times import DAY_MS, HOUR_MS
from perplake.operators.frames import union_all
from perplake.operators.nearby import with_bounded_windows, value_at_offset
from perplake.operators.scans import last_known, scan
from perplake.plans.features.history import hourly_settlements

DIRECTION_FEATURES = (
    "open",
    "close",
    "taker_ls_ratio",
    "basis_rate",
    "global_ls_acc_ratio",
)
RANGE_FEATURES = ("high", "low", "close")
FUNDING_FEATURES = ("basis_rate",)

_RANGE_SPANS_HOURS = (4, 12, 48)
_MIN_RANGE = 1e-4
_BASIS_LOOKBACK_HOURS = 8
_BASIS_OUTLIER_THRESHOLD = 0.005
_CHANGE_OUTLIER_THRESHOLD = 0.003
_LEVEL_SPAN_MS = 3 * DAY_MS

# Funding tracks the basis outside a dead zone around zero, so fit it as piecewise linear.
_BASIS_KNOTS = (-0.0006, -0.0002, 0.0001, 0.0004, 0.0008)


@dataclass(frozen=True)
class Forecaster:
    """Training and scoring configuration for one forecast target."""

    input_count: int
    estimator: Callable[[], Estimator]
    load: Callable[[str], Model]
    neutral_labels: tuple[float, ...]
    report: Callable[[DataFrame], DataFrame]

    def train(self, samples: DataFrame, cutoff_ms: int, path: str) -> Model:
        """Fit a model on the labels known before the cutoff, and save it to a new path.

        Neutral prior samples are added so that, without labelled data, it predicts the baseline.
        """
        labelled = samples.filter(
            (F.col("known_at") < cutoff_ms) & F.col("label").isNotNull()
        )
        prior = samples.sparkSession.range(1, numPartitions=1).select(
            array_repeat(lit(0.0), self.input_count).alias("inputs"),
            explode_literals(self.neutral_labels).alias("label"),
        )
        model = self.estimator().fit(
            _with_feature_vector(labelled.select("inputs", "label").union(prior))
        )
        model.save(path)
        return model

    def score(self, model: Model, samples: DataFrame) -> DataFrame:
        return self.report(model.transform(_with_feature_vector(samples)))


def build_direction_samples(matrix: DataFrame) -> DataFrame:
    """Build a sample per row; ``outcome`` is 1 if the next hour closes higher, null if unknown."""

    def add_outcome(window: WindowSpec) -> dict[str, Column]:
        next_close = value_at_offset("close", window, HOUR_MS)
        is_up = (next_close > F.col("close")).cast("int")
        return {"outcome": when(is_positive("close", next_close), is_up)}

    inputs = _build_input_array(
        clip(log(positive_or_null("taker_ls_ratio")), 1.0),
        clip(finite_or_null("basis_rate"), 0.002),
        clip(log_return("open", "close"), 0.03),
        clip(log(positive_or_null("global_ls_acc_ratio")), 2.0),
    )
    return with_bounded_windows(
        matrix, ["symbol"], "ts", add_outcome, ahead_ms=HOUR_MS
    ).select(
        "symbol",
        "ts",
        "outcome",
        inputs,
        F.col("outcome").cast("double").alias("label"),
        (F.col("ts") + HOUR_MS).alias("known_at"),
    )


def build_range_samples(matrix: DataFrame) -> DataFrame:
    """Build a sample for each matrix row with a valid range.

    The label is the next log range minus its trailing average. Fitting in log space makes the
    forecast a median, which minimises absolute error.
    """
    *shorter_spans, longest_span = _RANGE_SPANS_HOURS

    def log_range(name: str) -> Column:
        return log(F.col(name) + _MIN_RANGE)

    def add_range_columns(window: WindowSpec) -> dict[str, Column]:
        averages = {
            f"average_{hours}": avg(log_range("current_range")).over(
                window.rangeBetween(1 - hours * HOUR_MS, 0)
            )
            for hours in _RANGE_SPANS_HOURS
        }
        return averages | {
            "next_range": value_at_offset("current_range", window, HOUR_MS)
        }

    ranges = matrix.select("symbol", "ts", relative_range().alias("current_range"))
    windowed_ranges = with_bounded_windows(
        ranges.filter(F.col("current_range").isNotNull()),
        ["symbol"],
        "ts",
        add_range_columns,
        back_ms=longest_span * HOUR_MS,
        ahead_ms=HOUR_MS,
    )
    baseline = F.col(f"average_{longest_span}")
    recent_levels = [
        log_range("current_range"),
        *[F.col(f"average_{hours}") for hours in shorter_spans],
    ]
    return windowed_ranges.select(
        "symbol",
        "ts",
        "current_range",
        "next_range",
        baseline.alias("baseline"),
        _build_input_array(*[clip(level - baseline, 1.5) for level in recent_levels]),
        clip(log_range("next_range") - baseline, 1.5).alias("label"),
        (F.col("ts") + HOUR_MS).alias("known_at"),
    )


def funding_cases(matrix: DataFrame, funding: DataFrame) -> DataFrame:
    """Build a sample per settlement with a previous rate and basis data in the prior eight hours.

    The label is the change from the previous rate. Inputs are centred on the symbol's trailing
    three-day averages, so the same model applies to symbols with persistently high rates.
    """
    rates = (
        hourly_settlements(funding)
        .filter(is_finite("funding_rate"))
        .select("symbol", "ts", F.col("funding_rate").alias("actual_rate"))
    )
    settlements = scan(
        rates,
        ["symbol"],
        ["ts"],
        {"previous_rate": last_known("actual_rate")},
        inclusive=False,
    )
    timeline = union_all([settlements, matrix.filter(is_finite("basis_rate"))])
    lookback_ms = _BASIS_LOOKBACK_HOURS * HOUR_MS

    def add_basis(window: WindowSpec) -> dict[str, Column]:
        inlier_basis = when(
            F.abs("basis_rate") < _BASIS_OUTLIER_THRESHOLD, F.col("basis_rate")
        )
        return {
            "basis_hours": count("basis_rate").over(
                window.rangeBetween(-lookback_ms, -HOUR_MS)
            ),
            "mean_basis": avg(inlier_basis).over(
                window.rangeBetween(-lookback_ms, -HOUR_MS)
            ),
            "late_basis": avg(inlier_basis).over(
                window.rangeBetween(-lookback_ms // 2, -HOUR_MS)
            ),
        }

    with_basis = with_bounded_windows(
        timeline, ["symbol"], "ts", add_basis, back_ms=lookback_ms
    )
    hinge_terms = [
        greatest(F.col("mean_basis") - knot, lit(0.0)) for knot in _BASIS_KNOTS
    ]
    has_basis = F.col("mean_basis").isNotNull()
    signals = [
        when(has_basis, col)
        for col in (F.col("mean_basis"), F.col("late_basis"), *hinge_terms)
    ]

    def add_inputs(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(-_LEVEL_SPAN_MS, -HOUR_MS)
        mean_rate = avg(when(has_basis, F.col("actual_rate"))).over(trailing_window)
        excess_rate = clip(
            F.col("previous_rate") - mean_rate, _CHANGE_OUTLIER_THRESHOLD
        )
        return {
            "inputs": _build_input_array(
                excess_rate, *[col - avg(col).over(trailing_window) for col in signals]
            )
        }

    eligible_settlements = with_basis.filter(
        F.col("actual_rate").isNotNull() & (F.col("basis_hours") > 0)
    )
    samples = with_bounded_windows(
        eligible_settlements, ["symbol"], "ts", add_inputs, back_ms=_LEVEL_SPAN_MS
    )
    return samples.filter(F.col("previous_rate").isNotNull()).select(
        "symbol",
        "ts",
        "actual_rate",
        "previous_rate",
        "inputs",
        clip(
            F.col("actual_rate") - F.col("previous_rate"), _CHANGE_OUTLIER_THRESHOLD
        ).alias("label"),
        F.col("ts").alias("known_at"),
    )


def _build_input_array(*values: Column) -> Column:
    return array(*[coalesce(value, lit(0.0)) for value in values]).alias("inputs")


def _with_feature_vector(samples: DataFrame) -> DataFrame:
    return samples.withColumn("features", array_to_vector(F.col("inputs")))


def _format_direction_predictions(scored: DataFrame) -> DataFrame:
    p_up = vector_to_array(F.col("probability"))[1]
    return scored.select("symbol", "ts", "outcome", p_up.alias("p_up"))


def _format_range_predictions(scored: DataFrame) -> DataFrame:
    log_range = F.col("baseline") + F.col("prediction")
    forecast = greatest(exp(log_range) - _MIN_RANGE, lit(0.0))
    return scored.select(
        "symbol", "ts", "current_range", "next_range", forecast.alias("forecast")
    )


def _format_funding_predictions(scored: DataFrame) -> DataFrame:
    forecast = F.col("previous_rate") + F.col("prediction")
    return scored.select(
        "symbol", "ts", "actual_rate", "previous_rate", forecast.alias("forecast")
    )


DIRECTION_FORECASTER = Forecaster(
    input_count=4,
    estimator=lambda: LogisticRegression(regParam=0.02, maxIter=20, tol=1e-4),
    load=LogisticRegressionModel.load,
    neutral_labels=(0.0, 1.0),
    report=_format_direction_predictions,
)
RANGE_FORECASTER = Forecaster(
    input_count=len(_RANGE_SPANS_HOURS),
    estimator=lambda: LinearRegression(regParam=1e-3, solver="normal"),
    load=LinearRegressionModel.load,
    neutral_labels=(0.0,),
    report=_format_range_predictions,
)
FUNDING_RATE_FORECASTER = Forecaster(
    input_count=3 + len(_BASIS_KNOTS),
    estimator=lambda: LinearRegression(regParam=1e-7, solver="normal"),
    load=LinearRegressionModel.load,
    neutral_labels=(0.0,),
    report=_format_funding_predictions,
)
