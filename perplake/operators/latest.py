"""Rank-based row selection per key: top-N, deduplication and upsert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lead, lit, struct, when

from perplake.functions.columns import ColumnOrName
from perplake.operators.frames import union_all


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in each map task before the shuffle, so a hot key shuffles only a few
    rows per task. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire latest row by ``order_by``. Nulls sort as oldest."""
    newest_first = [desc_nulls_last(column) for column in order_by]
    return top_n_per_key(df, keys, newest_first, 1, "_rank").drop("_rank")


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    *,
    version: Sequence[str] = (),
    change: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Merge incoming rows into existing rows, replacing those with the same key.

    Keys must be unique on each side; use ``keep_latest_per_key`` to deduplicate first.

    Args:
        version: Version columns. An existing row is kept if its version is the higher one.
        change: Name of a change type column to add: ``insert``, ``update``, or null if unchanged.
        by: Subset of the keys to repartition by, for callers that group by them downstream.
    """
    combined = union_all(
        df.withColumn("_incoming", lit(is_incoming))
        for df, is_incoming in ((existing, False), (incoming, True))
    )
    if by:
        combined = combined.repartition(*by)
    newest_first = Window.partitionBy(*keys).orderBy(
        *map(desc, [*version, "_incoming"])
    )
    columns = {"_rank": F.row_number().over(newest_first)}
    if change:
        values = struct(
            *[name for name in combined.columns if name not in (*keys, "_incoming")]
        )
        previous = lead(values).over(newest_first)
        operation = when(previous.isNull(), "insert").when(
            ~values.eqNullSafe(previous), "update"
        )
        columns[change] = when(col("_incoming"), operation)
    return (
        combined.withColumns(columns)
        .filter(col("_rank") == 1)
        .drop("_rank", "_incoming")
    )
