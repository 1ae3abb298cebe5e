"""Returns, volatility, trend and drawdown computed from trade-price candles."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from perplake.functions.market import log_return
from perplake.functions.numbers import is_positive
from perplake.functions.times import DAY_MS, HOUR_MS, HOURLY, utc_day
from perplake.operators.decay import decayed_sums
from perplake.operators.latest import top_n_per_key
from perplake.operators.nearby import (
    WindowStep,
    with_bounded_windows,
    trailing_sum,
    value_at_offset,
)
from perplake.operators.scans import running_count, running_max, scan

CANDLE_SERIES_KEY = ("symbol", "period")
VOLATILITY_SPANS = {"24h": DAY_MS, "7d": 7 * DAY_MS}


def compute_hourly_returns(
    klines: DataFrame, *steps: WindowStep, back_ms: int = 0
) -> DataFrame:
    """Compute ``log_return`` between closes exactly an hour apart, at the later bar's ``ts``.

    Additional window ``steps`` reuse the shuffle and can look back ``back_ms`` over the returns.
    """
    closes = klines.filter((col("period") == HOURLY) & is_positive("close")).select(
        "symbol", col("open_time").alias("ts"), "close"
    )

    def add_return(window: WindowSpec) -> dict[str, Column]:
        return {
            "log_return": log_return(
                value_at_offset("close", window, -HOUR_MS), "close"
            )
        }

    returns = with_bounded_windows(
        closes, ["symbol"], "ts", add_return, *steps, back_ms=back_ms + HOUR_MS
    )
    return returns.filter(col("log_return").isNotNull()).drop("close")


def compute_realised_volatility(klines: DataFrame) -> DataFrame:
    """Compute hourly returns and their root mean square over the trailing day and week."""

    def add_volatility(window: WindowSpec) -> dict[str, Column]:
        squared_return = (col("log_return") * col("log_return")).cast("decimal(36, 29)")
        has_return = col("log_return").isNotNull().cast("int")
        columns = {}
        for name, span_ms in VOLATILITY_SPANS.items():
            count = trailing_sum(has_return, window, span_ms)
            sum_sq = trailing_sum(squared_return, window, span_ms).cast("double")
            columns |= {
                f"n_{name}": count,
                f"vol_{name}": sqrt(try_divide(sum_sq, count)),
            }
        return columns

    return compute_hourly_returns(
        klines, add_volatility, back_ms=max(VOLATILITY_SPANS.values())
    )


def compute_ewma(
    klines: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow EWMAs per series. Each bar is one step, regardless of time gaps."""
    bars = scan(
        _select_valid_closes(klines),
        CANDLE_SERIES_KEY,
        ["open_time"],
        {"bar_no": running_count()},
    )

    def build_ewma_spec(span: int) -> tuple[Column, float]:
        alpha = 2 / (span + 1)
        return col("close") * when(col("bar_no") == 1, 1.0).otherwise(alpha), 1 - alpha

    ewma_specs = {
        "ema_fast": build_ewma_spec(fast_span),
        "ema_slow": build_ewma_spec(slow_span),
    }
    smoothed = decayed_sums(bars, CANDLE_SERIES_KEY, "bar_no", ewma_specs)
    return smoothed.select(
        *CANDLE_SERIES_KEY, "open_time", "bar_no", "close", *ewma_specs
    )


def compute_max_drawdowns(klines: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each series, with its peak, trough and recovery times.

    Bars are grouped into drawdowns by the latest preceding bar at the running peak. Each group
    contains both the underwater bars and the recovery bar, so no second pass is needed to find it.
    """
    close, time = col("close"), col("open_time")
    running_peaks = {
        "first_peak": running_max(struct(close, (-time).alias("negated_time"))),
        "last_peak": running_max(struct(close, time)),
    }
    bars = scan(
        _select_valid_closes(klines),
        CANDLE_SERIES_KEY,
        ["open_time"],
        running_peaks,
        inclusive=False,
    )
    peak = greatest("last_peak.close", close)
    trough = struct((1 - close / peak).alias("depth"), (-time).alias("negated_time"))
    drawdowns = bars.groupBy(
        *CANDLE_SERIES_KEY, col("last_peak.open_time").alias("dip")
    ).agg(
        F.count("*").alias("bars"),
        F.max(trough).alias("trough"),
        (-F.max("first_peak.negated_time")).alias("peak_time"),
        F.min(when(close >= peak, time)).alias("recovery_time"),
    )
    max_drawdowns = drawdowns.groupBy(*CANDLE_SERIES_KEY).agg(
        F.sum("bars").alias("bars"),
        F.max(struct("trough.*", "peak_time", "recovery_time")).alias("worst"),
    )
    has_drawdown = col("worst.depth") > 0
    return max_drawdowns.select(
        *CANDLE_SERIES_KEY,
        "bars",
        col("worst.depth").alias("max_drawdown"),
        when(has_drawdown, col("worst.peak_time")).alias("peak_time"),
        when(has_drawdown, -col("worst.negated_time")).alias("trough_time"),
        when(has_drawdown, col("worst.recovery_time")).alias("recovery_time"),
    )


def rank_top_movers(klines: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each UTC day's top gainers and losers by return from first open to last close."""
    bars = klines.filter((col("period") == HOURLY) & is_positive("open", "close"))
    daily_returns = bars.groupBy("symbol", utc_day("open_time").alias("day")).agg(
        (max_by("close", "open_time") / min_by("open", "open_time") - 1).alias(
            "day_return"
        ),
        F.count("*").alias("bars"),
        F.sum("quote_volume").alias("quote_volume"),
    )
    side = when(col("day_return") > 0, "gainer").otherwise("loser")
    movers = daily_returns.filter(col("day_return") != 0).withColumn("side", side)
    ranked = top_n_per_key(
        movers, ["day", "side"], [F.abs("day_return").desc(), "symbol"], top_n
    )
    return ranked.select(
        "day", "side", "rank", "symbol", "day_return", "bars", "quote_volume"
    )


def _select_valid_closes(klines: DataFrame) -> DataFrame:
    return klines.filter(is_positive("close")).select(
        *CANDLE_SERIES_KEY, "open_time", "close"
    )
