"""DataFrame helpers: unions by name, null-safe joins and combining feeds in long format."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from perplake.feeds import SERIES_KEYS, Feed, Tables
from perplake.folders import materialize


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are pruned."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), struct.names), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but match null keys, such as funding's period."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row. The input is read twice.

    A window would send all rows of a key to one task. Materializing the aggregates instead gives
    Spark their size, so it can broadcast them if they are small or otherwise split a skewed join.
    """
    return df.join(materialize(df.groupBy(key).agg(*aggregates)), key)


def with_series_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Set ``endpoint`` and ``period`` so that a feed's rows have all three series key columns."""
    period = lit(None).cast("string") if feed.period == "absent" else col("period")
    return df.withColumns({"endpoint": lit(feed.endpoint), "period": period})


def union_feed_tables(tables: Tables) -> DataFrame:
    """Union feed tables, keeping all of their columns and adding the series keys."""
    return union_all(with_series_keys(df, feed) for feed, df in tables.items())


def main_values(tables: Tables, *shared_columns: str) -> DataFrame:
    """Union feed tables in long format: series keys, ``time_ms`` and ``main_value``."""
    return union_all(
        with_series_keys(df, feed).select(
            *SERIES_KEYS,
            col(feed.time).alias("time_ms"),
            col(feed.main_value).alias("main_value"),
            *shared_columns,
        )
        for feed, df in tables.items()
    )
