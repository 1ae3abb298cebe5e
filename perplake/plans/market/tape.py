"""Approximate aggregations over the trade tape, which is by far the largest table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from perplake.functions.times import floor_time
from perplake.operators.sketches import approximate_percentiles, heavy_hitters
from perplake.sources.trades import clean_trades


def estimate_trade_size_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate trade size percentiles per symbol in quote units, with at most 0.1% rank error."""
    trade_sizes = clean_trades(trades).withColumn("notional", col("price") * col("qty"))
    return approximate_percentiles(
        trade_sizes, ["symbol"], "notional", percentiles, 0.001
    )


def find_most_active_symbols(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find symbols with approximately ``min_share`` or more of an hour's raw, uncleaned rows."""
    bucketed_trades = trades.withColumn("ts", floor_time("trade_time"))
    active_symbols = heavy_hitters(bucketed_trades, ["ts"], "symbol", min_share)
    return active_symbols.withColumnsRenamed(
        {"estimate": "rows_estimate", "total": "hour_rows"}
    )
