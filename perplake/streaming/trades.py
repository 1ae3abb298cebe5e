"""Streaming OHLCV bars and taker flow that stay exact with late and duplicate trades.

No watermark is set, so arbitrarily late trades are counted and state retains every trade and
window. Deduplication state is keyed by trade ID, which avoids skew from hot symbols.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from perplake.feeds import KLINES
from perplake.functions.numbers import is_positive
from perplake.functions.times import HOUR_MS, MINUTE_MS, PERIOD_WIDTHS, floor_time
from perplake.operators.bars import trade_aggregates, with_close_time
from perplake.sources.table import KeyedTable
from perplake.sources.trades import TRADE_SCHEMA
from perplake.streaming.runtime import Inbox

BAR_SCHEMA = "symbol string, " + ", ".join(
    f"{field.name} {field.sql_type}" for field in KLINES.fields
)
TAKER_FLOW_SCHEMA = (
    "symbol string, window_start bigint, buy_volume double, sell_volume double, "
    "num_trades bigint, taker_ls_ratio double"
)


def bar_table(spark: SparkSession, path: str) -> KeyedTable:
    return _hourly_partitioned_table(spark, path, BAR_SCHEMA, "open_time")


def taker_flow_table(spark: SparkSession, path: str) -> KeyedTable:
    return _hourly_partitioned_table(spark, path, TAKER_FLOW_SCHEMA, "window_start")


def start_bars(source: Inbox, table: KeyedTable, period: str = "5m") -> StreamingQuery:
    """Start a query that upserts OHLCV bars, updating existing bars when late trades arrive."""
    period_ms = PERIOD_WIDTHS[period]
    trades = _read_deduplicated_trades(source, is_positive("price", "qty"))
    bars = _aggregate_by_window(
        trades, "open_time", period_ms, period_ms, trade_aggregates(period_ms)
    )
    return source.start_upserting(with_close_time(bars, period_ms), table)


def start_taker_flow(
    source: Inbox,
    table: KeyedTable,
    window_ms: int = HOUR_MS,
    slide_ms: int = 15 * MINUTE_MS,
) -> StreamingQuery:
    """Start a query that upserts taker buy and sell volumes for each sliding window."""
    is_taker_sell = col("is_buyer_maker")
    trades = _read_deduplicated_trades(
        source, is_positive("qty") & is_taker_sell.isNotNull()
    )
    aggregates = [
        F.sum(when(~is_taker_sell, col("qty")).otherwise(0.0)).alias("buy_volume"),
        F.sum(when(is_taker_sell, col("qty")).otherwise(0.0)).alias("sell_volume"),
        count("*").alias("num_trades"),
    ]
    flow = _aggregate_by_window(trades, "window_start", window_ms, slide_ms, aggregates)
    ratio = try_divide("buy_volume", "sell_volume")
    return source.start_upserting(flow.withColumn("taker_ls_ratio", ratio), table)


def _read_deduplicated_trades(source: Inbox, is_valid: Column) -> DataFrame:
    trades = source.read(TRADE_SCHEMA).filter(is_valid)
    timestamped = trades.withColumn("event_time", timestamp_millis("trade_time")).drop(
        "received_at"
    )
    return timestamped.dropDuplicates(["trade_id"])


def _aggregate_by_window(
    trades: DataFrame,
    start_col: str,
    window_ms: int,
    slide_ms: int,
    aggregates: list[Column],
) -> DataFrame:
    window = F.window(
        "event_time", f"{window_ms} milliseconds", f"{slide_ms} milliseconds"
    )
    aggregated = trades.groupBy("symbol", window).agg(*aggregates)
    return aggregated.withColumn(start_col, unix_millis("window.start")).drop("window")


def _hourly_partitioned_table(
    spark: SparkSession, path: str, schema: str, time_col: str
) -> KeyedTable:
    # Partition by hour because a micro-batch spans all symbols but only a few hours.
    hour = floor_time(time_col).cast("string")
    return KeyedTable(
        spark, path, schema, ["symbol", time_col], {"hour": hour}, time=time_col
    )
