"""Multivariate anomaly detection on each symbol's hourly features.

Features are transformed into *signals* that are comparable over time, then standardised by the
symbol's median and a quantile-based scale. Covariances are estimated from clipped values to prevent
outlier masking, and each hour is scored by its Mahalanobis distance. The analysis is retrospective:
the statistics used to score an hour include later data.

Every symbol is scored, however short its history. Its estimates are shrunk towards a prior worth
12 hours of a typical symbol with uncorrelated signals. This stabilises short histories and has a
negligible effect on long ones.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    pandas_udf,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from perplake.folders import ScratchSpace
from perplake.functions.market import log_return, relative_range
from perplake.functions.numbers import (
    clip,
    finite_or_null,
    is_finite,
    is_positive,
    positive_or_null,
)
from perplake.functions.times import HOUR_MS
from perplake.operators.nearby import with_bounded_windows, value_at_offset
from perplake.operators.scans import running_count, scan_by_range

_CHANGE_SIGNALS = {
    "open_interest_change": "sumopeninterest",
    "crowd_ratio_change": "global_ls_acc_ratio",
    "top_account_ratio_change": "top_ls_acc_ratio",
    "top_position_ratio_change": "top_ls_pos_ratio",
}
_LEVEL_SIGNALS = (
    "return",
    "range",
    "volume",
    "trades",
    "taker_flow",
    "basis",
    "funding",
)
SIGNALS = (*_LEVEL_SIGNALS, *_CHANGE_SIGNALS)

# Eleven jointly normal signals exceed this Mahalanobis distance in about 1 in 100,000 hours.
MIN_SCORE = 6.6

_IQR_IN_STDDEVS = 1.349
_P5_P95_RANGE_IN_STDDEVS = 3.290
_CLIP_Z_SCORE = 4.0
_SHARP_MOVE_Z_SCORE = 3.0
_RIDGE = 0.05
_PRIOR_HOURS = 12


def rank_anomalies(matrix: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Rank each symbol's anomalous hours by descending score, with ``kind`` and ``leading_signal``.

    A ``short_squeeze`` or ``long_squeeze`` is a sharp price rise or fall while open interest drops.
    A ``feed_fault`` has missing or invalid values, regardless of score, or a spike in one signal
    without a sharp move in the traded price. Any other hour reaching ``min_score`` is ``unusual``.
    """
    scratch = ScratchSpace(matrix.sparkSession)
    signals = scratch.save(_compute_signals(matrix))
    scaled = _standardise_signals(signals, scratch.save(_compute_robust_stats(signals)))
    scored = scaled.join(
        scratch.save(_compute_whitening_matrices(scaled)), "symbol"
    ).select(
        "symbol",
        "ts",
        _mahalanobis_distance().alias("score"),
        "is_sound",
        _classify_anomaly().alias("kind"),
        _leading_signal().alias("leading_signal"),
    )
    flagged = scratch.save(scored).where((col("score") >= min_score) | ~col("is_sound"))
    with_sort_key = flagged.withColumn("mildness", -col("score"))
    ranked = scan_by_range(
        with_sort_key, ["symbol"], ["mildness", "ts"], {"rank": running_count()}
    )
    return ranked.select("symbol", "ts", "rank", "score", "kind", "leading_signal")


def _compute_signals(matrix: DataFrame) -> DataFrame:
    def add_changes(window: WindowSpec) -> dict[str, Column]:
        return {
            signal: log_return(value_at_offset(column, window, -HOUR_MS), column)
            for signal, column in _CHANGE_SIGNALS.items()
        }

    is_valid = (
        is_positive("open", "high", "low", "close", *_CHANGE_SIGNALS.values())
        & is_finite("basis_rate", "volume")
        & (col("high") >= col("low"))
        & (col("volume") >= 0)
        & (col("num_trades") >= 0)
    )
    return with_bounded_windows(
        matrix, ["symbol"], "ts", add_changes, back_ms=HOUR_MS
    ).select(
        "symbol",
        "ts",
        coalesce(is_valid, lit(False)).alias("is_sound"),
        log_return("open", "close").alias("return"),
        log(positive_or_null(relative_range())).alias("range"),
        log(positive_or_null("volume")).alias("volume"),
        log(positive_or_null("num_trades")).alias("trades"),
        log(positive_or_null("taker_ls_ratio")).alias("taker_flow"),
        finite_or_null("basis_rate").alias("basis"),
        finite_or_null("funding_rate").alias("funding"),
        *_CHANGE_SIGNALS,
    )


def _compute_robust_stats(signals: DataFrame) -> DataFrame:
    """Compute each signal's median and an outlier-robust scale per symbol."""
    columns = []
    for signal in SIGNALS:
        quantiles = (
            f"percentile_approx(`{signal}`, array(0.05, 0.25, 0.5, 0.75, 0.95), 500)"
        )
        # The P5-P95 range handles mostly constant signals, such as funding, whose IQR is near zero.
        iqr_scale = f"({quantiles}[3] - {quantiles}[1]) / {_IQR_IN_STDDEVS}"
        p5_p95_scale = f"({quantiles}[4] - {quantiles}[0]) / {_P5_P95_RANGE_IN_STDDEVS}"
        columns += [
            expr(f"{quantiles}[2] AS {signal}_median"),
            expr(f"greatest({iqr_scale}, {p5_p95_scale}) AS {signal}_scale"),
        ]
    return signals.groupBy("symbol").agg(count("*").alias("hours"), *columns)


def _standardise_signals(signals: DataFrame, stats: DataFrame) -> DataFrame:
    median_scales = [
        percentile_approx(positive_or_null(f"{name}_scale"), 0.5) for name in SIGNALS
    ]
    weight = col("hours") / (col("hours") + _PRIOR_HOURS)
    z_scores = []
    for signal, prior_scale in zip(
        SIGNALS, stats.agg(*median_scales).first(), strict=True
    ):
        scale = weight * col(f"{signal}_scale") + (1 - weight) * (prior_scale or 0.0)
        z_score = try_divide(col(signal) - col(f"{signal}_median"), scale)
        z_scores.append(coalesce(z_score, lit(0.0)).alias(signal))
    return signals.join(stats, "symbol").select("symbol", "ts", "is_sound", *z_scores)


def _compute_whitening_matrices(scaled: DataFrame) -> DataFrame:
    """Compute each symbol's lower-triangular whitening matrix, flattened in row-major order."""
    num_signals = len(SIGNALS)

    @pandas_udf("array<double>")
    def invert_cholesky(moments: pd.Series) -> pd.Series:
        covariances = np.zeros((len(moments), num_signals, num_signals))
        rows, columns = np.triu_indices(num_signals)
        covariances[:, rows, columns] = covariances[:, columns, rows] = np.stack(
            moments
        )
        factors = np.linalg.inv(
            np.linalg.cholesky(covariances + _RIDGE * np.eye(num_signals))
        )
        return pd.Series(list(factors.reshape(len(moments), -1)))

    clipped = scaled.withColumns(
        {name: clip(col(name), _CLIP_Z_SCORE) for name in SIGNALS}
    )
    pairs = itertools.combinations_with_replacement(SIGNALS, 2)
    moments_sql = ", ".join(
        f"(sum(`{a}` * `{b}`) + {_PRIOR_HOURS * (a == b)}) / (count(*) + {_PRIOR_HOURS})"
        for a, b in pairs
    )
    symbol_moments = clipped.groupBy("symbol").agg(
        expr(f"array({moments_sql}) AS moments")
    )
    return symbol_moments.select(
        "symbol", invert_cholesky("moments").alias("whitening")
    )


def _mahalanobis_distance() -> Column:
    def whiten_sql(row: int) -> str:
        offset = row * len(SIGNALS)
        return " + ".join(
            f"whitening[{offset + i}] * `{SIGNALS[i]}`" for i in range(row + 1)
        )

    return sqrt(
        expr(" + ".join(f"pow({whiten_sql(row)}, 2)" for row in range(len(SIGNALS))))
    )


def _leading_signal() -> Column:
    magnitudes = ", ".join(
        f"struct(abs(`{signal}`) AS size, '{signal}' AS name)" for signal in SIGNALS
    )
    return expr(f"greatest({magnitudes}).name")


def _classify_anomaly() -> Column:
    return_z_score = col("return")
    is_unwinding = col("open_interest_change") < 0
    is_price_stable = F.abs(return_z_score) < _SHARP_MOVE_Z_SCORE
    is_isolated_spike = (
        _leading_signal().isin("basis", *_CHANGE_SIGNALS) & is_price_stable
    )
    return (
        when(~col("is_sound") | is_isolated_spike, "feed_fault")
        .when((return_z_score >= _SHARP_MOVE_Z_SCORE) & is_unwinding, "short_squeeze")
        .when((return_z_score <= -_SHARP_MOVE_Z_SCORE) & is_unwinding, "long_squeeze")
        .otherwise("unusual")
    )
