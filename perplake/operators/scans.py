"""Running aggregates over the full history of a series, computed as a parallel prefix scan.

A standard window sorts all rows of a key in one task. Here, each key is split into ordered blocks.
Each block is reduced to one summary row before any shuffle. A window over the summaries computes
each block's initial state from the preceding blocks, which is prepended to the block as a seed row.
The blocks are then scanned independently, giving the same result as a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from perplake.folders import materialize
from perplake.functions.columns import ColumnOrName, as_column
from perplake.functions.times import HOUR_MS, floor_time
from perplake.operators.frames import union_all
from perplake.session import task_count

# About six weeks: 1,024 hourly rows, or 12,288 at the finest period.
BLOCK_MS = 1024 * HOUR_MS


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed block by block.

    Attributes:
        value: Input expression, evaluated for each row.
        accumulate: Window function that combines the values in order.
        summarize: Order-independent reduction of a block, given each row's value and sort key.
        inherit: Computes a block's seed from the preceding summaries, if ``accumulate`` cannot.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    inherit: Callable[[Column, WindowSpec], Column] | None = None

    def seed(self, summary: Column, window: WindowSpec) -> Column:
        if self.inherit:
            return self.inherit(summary, window)
        return self.accumulate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.sum, lambda col, _sort_key: F.sum(col))


def running_count() -> RunningAggregate:
    return running_sum(lit(1))


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, lambda col, _sort_key: F.max(col))


def last_known(value: ColumnOrName) -> RunningAggregate:
    """Return a running aggregate that tracks the last non-null value."""
    return RunningAggregate(
        as_column(value),
        lambda col: last(col, ignorenulls=True),
        lambda col, sort_key: max_by(col, when(col.isNotNull(), sort_key)),
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    *,
    block: Column | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add or replace columns with running aggregates within each key.

    Args:
        order_by: Columns to sort each key's rows by, in ascending order.
        block: Block ID expression, which must be non-decreasing in ``order_by`` order. By default,
            the first sort column is treated as a timestamp and bucketed by ``BLOCK_MS``.
        inclusive: Whether to include the current row, or only the preceding rows.
    """
    block = floor_time(order_by[0], BLOCK_MS) if block is None else block
    sort_key = struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    aggregates = columns.items()
    inputs = df.withColumns(
        {"_block": block} | {name: agg.value for name, agg in aggregates}
    )

    summaries = inputs.groupBy(*keys, "_block").agg(
        *[agg.summarize(F.col(name), sort_key).alias(name) for name, agg in aggregates]
    )
    block_window = Window.partitionBy(*keys).orderBy("_block")
    seed_values = {
        name: agg.seed(F.col(name), block_window) for name, agg in aggregates
    }
    seeds = summaries.withColumns(seed_values | {"_seed": lit(True)})

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_last("_seed"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    running = {
        name: agg.accumulate(F.col(name)).over(running_window)
        for name, agg in aggregates
    }
    scanned = union_all([inputs, seeds]).withColumns(running)
    return scanned.filter(F.col("_seed").isNull()).drop("_block", "_seed")


def scan_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Run ``scan`` over a sort key with no natural blocks, such as a price or an identifier.

    The blocks are range partitions of roughly equal size. Their boundaries come from sampling, so
    the partitions are materialized to keep them stable across both passes and any retries.
    """
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *keys, *order_by)
    staged = materialize(partitioned.withColumn("_range", spark_partition_id()))
    scanned = scan(
        staged, keys, order_by, columns, block=F.col("_range"), inclusive=inclusive
    )
    return scanned.drop("_range")


def forward_fill(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each key, with no lookback limit. Leading nulls are preserved."""
    return scan(
        df, keys, [time_col], {column: last_known(column) for column in columns}
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its timestamp.

    The right side must be unique by key and time. Only the join keys may appear on both sides.
    """
    right_cols = [column for column in right.columns if column not in keys]
    tagged_right = right.select(
        *keys,
        F.col(right_time).alias("_time"),
        lit(0).alias("_side"),
        struct(*right_cols).alias("_match"),
    )
    tagged_left = left.withColumns({"_time": F.col(left_time), "_side": lit(1)})
    combined = union_all([tagged_left, tagged_right])
    matched = scan(combined, keys, ["_time", "_side"], {"_match": last_known("_match")})
    return matched.filter(F.col("_side") == 1).select(*left.columns, "_match.*")


def label_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, step: Column | int
) -> DataFrame:
    """Assign a ``run`` ID per key to consecutive rows exactly ``step`` apart (gaps and islands).

    Rows of a key must be at least one step apart. ``time - row_number * step`` is then constant
    within a run and increases at each gap, so it identifies the run.
    """
    numbered = scan(df, keys, [time_col], {"run": running_count()})
    return numbered.withColumn("run", F.col(time_col) - F.col("run") * step)
