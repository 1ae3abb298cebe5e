"""Per-symbol models: market beta, GARCH volatility and basis half-life."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from perplake.folders import materialize
from perplake.functions.numbers import varies
from perplake.functions.times import HOUR_MS
from perplake.operators.decay import decayed_sums
from perplake.operators.frames import with_group_aggregates
from perplake.operators.huber import fit_huber_regression
from perplake.operators.nearby import with_bounded_windows, value_at_offset
from perplake.operators.scans import running_count, scan

GARCH_ALPHAS = (0.02, 0.05, 0.1, 0.2)
GARCH_BETAS = (0.5, 0.7, 0.85, 0.92, 0.96)


def fit_market_betas(
    returns: DataFrame, min_returns: int = 48, delta: float = 0.01
) -> DataFrame:
    """Regress each symbol's returns on the mean return of all symbols, with the Huber loss.

    The influence of a residual is capped at ``delta``, which makes the fit robust to price spikes.
    """
    observations = with_group_aggregates(
        materialize(returns), "ts", avg("log_return").alias("market_return")
    )
    fits = fit_huber_regression(
        observations, "symbol", "market_return", "log_return", delta=delta
    )
    eligible_fits = fits.filter(col("n") >= min_returns)
    return eligible_fits.withColumnsRenamed({"intercept": "alpha", "slope": "beta"})


def fit_garch(
    returns: DataFrame,
    min_returns: int = 100,
    alphas: Sequence[float] = GARCH_ALPHAS,
    betas: Sequence[float] = GARCH_BETAS,
) -> DataFrame:
    """Fit GARCH(1,1) per symbol by quasi-likelihood grid search, and forecast ``next_vol``.

    The variance is initialized to the mean squared return ``m``, and variance targeting to ``m``
    fixes ``omega``. The recursion then unrolls to ``m + alpha * excess``, where ``excess`` is the sum
    of earlier ``return ** 2 - m`` decayed by ``beta``. Each beta's sum is reused for every alpha, so
    the whole grid is scored in a single aggregation without collecting any symbol's history.
    """
    squared_returns = materialize(
        scan(returns, ["symbol"], ["ts"], {"step": running_count()}).select(
            "symbol", "step", (col("log_return") * col("log_return")).alias("square")
        )
    )
    square = col("square")
    mean_square = col("level")
    with_stats = with_group_aggregates(
        squared_returns, "symbol", count("*").alias("n"), avg(square).alias("level")
    )
    eligible_rows = with_stats.filter((col("n") >= min_returns) & (mean_square > 0))
    excess_cols = {beta: f"excess_{index}" for index, beta in enumerate(betas)}
    decay_terms = {
        name: (square - mean_square, beta) for beta, name in excess_cols.items()
    }
    history = decayed_sums(
        eligible_rows, ["symbol"], "step", decay_terms, inclusive=False
    )

    def build_candidate_sql(alpha: float, beta: float) -> str:
        variance = f"(level + {alpha}D * {excess_cols[beta]})"
        final_excess = f"max_by({beta}D * {excess_cols[beta]} + square - level, step)"
        return f"""struct(
            sum(ln({variance}) + square / {variance}) / n AS cost,
            level * {1 - alpha - beta}D AS omega, {alpha}D AS alpha, {beta}D AS beta,
            sqrt(level + {alpha}D * {final_excess}) AS next_vol)"""

    grid = [
        build_candidate_sql(alpha, beta)
        for alpha in alphas
        for beta in betas
        if alpha + beta < 1
    ]
    best_fit = expr(f"array_min(array({', '.join(grid)})) AS best")
    fits = history.groupBy("symbol", "n", "level").agg(best_fit)
    return fits.select(
        "symbol",
        "n",
        "best.omega",
        "best.alpha",
        "best.beta",
        "best.cost",
        "best.next_vol",
    )


def fit_basis_reversion(
    hourly_basis: DataFrame, min_observations: int = 48
) -> DataFrame:
    """Fit an AR(1) model to each symbol's hourly basis and derive its half-life and long-run mean."""
    lagged = with_bounded_windows(
        hourly_basis,
        ["symbol"],
        "ts",
        lambda window: {"earlier": value_at_offset("basis", window, -HOUR_MS)},
        back_ms=HOUR_MS,
    )
    fits = (
        lagged.filter(col("earlier").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("n"),
            varies("earlier").alias("varies"),
            regr_intercept("basis", "earlier").alias("intercept"),
            regr_slope("basis", "earlier").alias("slope"),
        )
    )
    slope = col("slope")
    is_mean_reverting = (slope > 0) & (slope < 1)
    return fits.filter((col("n") >= min_observations) & col("varies")).select(
        "symbol",
        "n",
        "intercept",
        "slope",
        when(is_mean_reverting, math.log(0.5) / log(slope)).alias("half_life_hours"),
        when(is_mean_reverting, col("intercept") / (1 - slope)).alias("long_run_basis"),
    )
