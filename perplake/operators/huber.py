"""Per-series linear regression that minimises the Huber loss.

Each series is fitted in a single task. Its size is bounded by its time range, not by the size of
the table: a century of hourly data is 14 MB.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, pandas_udf, struct

_RELATIVE_TOLERANCE = 2.0**-52
_MIN_DAMPING = 1e-9


class _SolverState(NamedTuple):
    """The best coefficients so far, their total loss, and the next candidate to evaluate."""

    intercept: float = 0.0
    slope: float = 0.0
    loss: float = np.inf
    next_intercept: float = 0.0
    next_slope: float = 0.0
    damping: float = 1.0
    done: bool = False


def fit_huber_regression(
    points: DataFrame,
    key: str,
    x_col: str,
    y_col: str,
    *,
    delta: float,
    max_steps: int = 500,
) -> DataFrame:
    """Fit a line per key, returning ``n``, ``intercept``, ``slope`` and the mean ``loss``.

    Points must be finite. The loss is quadratic for residuals up to ``delta`` and linear beyond.
    The job fails if any fit does not converge within ``max_steps`` iterations.
    """

    @pandas_udf("intercept double, slope double, loss double")
    def fit_batch(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        fits = [
            _solve(*series, delta, max_steps) for series in zip(xs, ys, strict=True)
        ]
        return pd.DataFrame(fits, columns=["intercept", "slope", "loss"])

    series = points.groupBy(key).agg(
        count("*").alias("n"), collect_list(struct(x_col, y_col)).alias("points")
    )
    fits = series.withColumn(
        "fit", fit_batch(col("points")[x_col], col("points")[y_col])
    )
    return fits.select(key, "n", "fit.*")


def _solve(
    x: np.ndarray, y: np.ndarray, delta: float, max_steps: int
) -> tuple[float, ...]:
    state = _SolverState()
    for _ in range(max_steps):
        state = _damped_newton_step(state, _loss_and_derivatives(x, y, state, delta))
        if state.done:
            return state.intercept, state.slope, state.loss / len(x)
    raise ArithmeticError(f"the Huber fit did not converge in {max_steps} steps")


def _loss_and_derivatives(
    x: np.ndarray, y: np.ndarray, state: _SolverState, delta: float
) -> np.ndarray:
    """Return the candidate's loss, negative gradient, and inlier and outlier curvature terms."""
    residual = y - state.next_intercept - state.next_slope * x
    psi = np.clip(residual, -delta, delta)
    is_inlier = np.abs(residual) <= delta
    outlier_weight = ~is_inlier * delta / np.maximum(np.abs(residual), delta)
    powers = np.stack([np.ones_like(x), x, x * x])
    loss = psi @ (residual - psi / 2)
    return np.concatenate(
        [[loss], powers[:2] @ psi, powers @ is_inlier, powers @ outlier_weight]
    )


def _damped_newton_step(state: _SolverState, sums: np.ndarray) -> _SolverState:
    """Take a damped Newton step, or backtrack by halving the last step if the loss increased.

    Full damping gives a reweighted least-squares step, which is stable but slow. Zero damping gives
    a Newton step, which is exact once the outliers are known but undefined without inliers.
    """
    loss, sum_psi, sum_psi_x = sums[:3]
    if not loss <= state.loss:
        return state._replace(
            next_intercept=(state.intercept + state.next_intercept) / 2,
            next_slope=(state.slope + state.next_slope) / 2,
            damping=min(1.0, state.damping * 10),
            done=state.done or loss <= state.loss * (1 + _RELATIVE_TOLERANCE),
        )

    sum_w, sum_wx, sum_wxx = sums[3:6] + state.damping * sums[6:9]
    mean_x = sum_wx / sum_w
    scaled_var = sum_wxx - sum_wx * mean_x
    slope_step = (
        (sum_psi_x - sum_psi * mean_x) / scaled_var
        if scaled_var > 1e-13 * sum_wxx
        else 0.0
    )
    intercept_step = sum_psi / sum_w - slope_step * mean_x
    expected_decrease = sum_psi * intercept_step + sum_psi_x * slope_step
    return state._replace(
        intercept=state.next_intercept,
        slope=state.next_slope,
        loss=loss,
        next_intercept=state.next_intercept + intercept_step,
        next_slope=state.next_slope + slope_step,
        damping=max(_MIN_DAMPING, state.damping / 10),
        done=state.done
        or expected_decrease <= _RELATIVE_TOLERANCE * loss
        or loss == state.loss,
    )
