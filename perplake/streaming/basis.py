"""Compute and publish the basis of each bar as traded and index candles arrive."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from perplake.feeds import CANDLE_FEEDS, INDEX_KLINES, KLINES, Feed
from perplake.functions.market import basis_rate
from perplake.sources.replies import (
    ARRIVAL_ORDER,
    PAGE_SCHEMA,
    explode_records,
    is_storable,
    record_count,
    record_value_sql,
)
from perplake.sources.table import KeyedTable
from perplake.streaming.runtime import Inbox

BASIS_SCHEMA = (
    "symbol string, period string, open_time bigint, "
    "close double, index_close double, basis_rate double"
)


def basis_table(spark: SparkSession, path: str) -> KeyedTable:
    # Partition by series, like the store, so backfilling or revising one does not affect the rest.
    partition_cols = {name: col(name) for name in KLINES.series_columns}
    return KeyedTable(
        spark,
        path,
        BASIS_SCHEMA,
        KLINES.key,
        partition_cols,
        time="open_time",
        yearly=True,
    )


def start_basis(source: Inbox, table: KeyedTable) -> StreamingQuery:
    """Upsert a bar once both candles have arrived, and update it whenever either is revised.

    A stream-stream join is append-only and would emit every combination of revisions. A single
    aggregation that keeps the latest close of each side handles both matching and updates.
    """
    pages_df = source.read(PAGE_SCHEMA).filter(
        is_storable(CANDLE_FEEDS) & record_count().isNotNull()
    )
    candles_df = explode_records(pages_df, CANDLE_FEEDS).filter(
        "finished AND time_ms IS NOT NULL"
    )

    def get_latest_close(feed: Feed) -> Column:
        version = struct(
            *ARRIVAL_ORDER, expr(record_value_sql(feed, "close")).alias("close")
        )
        return F.max(when(col("endpoint") == feed.endpoint, version))

    bars_df = candles_df.groupBy(
        "symbol", "period", col("time_ms").alias("open_time")
    ).agg(
        get_latest_close(KLINES).alias("traded"),
        get_latest_close(INDEX_KLINES).alias("index"),
    )
    matched_df = bars_df.filter(
        col("traded").isNotNull() & col("index").isNotNull()
    ).select(
        *KLINES.key,
        col("traded.close").alias("close"),
        col("index.close").alias("index_close")
    )
    return source.start_upserting(
        matched_df.withColumn("basis_rate", basis_rate()), table
    )
