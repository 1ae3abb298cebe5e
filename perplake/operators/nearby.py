"""Windows with bounded lookback and lookahead that avoid processing a whole series in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, first, lit, sequence

from perplake.functions.columns import ColumnOrName
from perplake.functions.times import floor_time
from perplake.operators.scans import BLOCK_MS

WindowStep = Callable[[WindowSpec], Mapping[str, Column]]


def with_bounded_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *steps: WindowStep,
    back_ms: int = 0,
    ahead_ms: int = 0,
) -> DataFrame:
    """Add window columns that look back at most ``back_ms`` and ahead at most ``ahead_ms``.

    Each key is partitioned into time blocks, and rows near a boundary are replicated to the
    adjacent block. Each step receives the time-ordered window and returns columns to add. Steps
    can use columns from earlier steps, so the bounds must cover their combined lookback and
    lookahead. All steps share one shuffle.
    """
    block_ms = max(BLOCK_MS, 4 * (back_ms + ahead_ms))
    target_blocks = sequence(
        floor_time(col(time_col) - ahead_ms, block_ms),
        floor_time(col(time_col) + back_ms, block_ms),
        lit(block_ms),
    )
    replicated = df.withColumn("_block", explode(target_blocks))
    window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    for step in steps:
        replicated = replicated.withColumns(dict(step(window)))
    return replicated.filter(col("_block") == floor_time(time_col, block_ms)).drop(
        "_block"
    )


def trailing_sum(value: ColumnOrName, window: WindowSpec, span_ms: int) -> Column:
    """Sum over ``(t - span_ms, t]`` for a row at time ``t``, returning 0 if there are no values.

    Spark recomputes a sliding frame for every row. Two cumulative sums cost one addition per row,
    but their difference is exact only for integers and decimals, so do not pass doubles.
    """

    def sum_up_to(offset_ms: int) -> Column:
        total = F.sum(value).over(
            window.rangeBetween(Window.unboundedPreceding, offset_ms)
        )
        return coalesce(total, lit(0))

    return sum_up_to(0) - sum_up_to(-span_ms)


def value_at_offset(value: ColumnOrName, window: WindowSpec, offset_ms: int) -> Column:
    """Return the value exactly ``offset_ms`` away. Unlike ``lag``, a missing row yields null."""
    return first(value).over(window.rangeBetween(offset_ms, offset_ms))
