"""Exact search for highly correlated time series pairs, without materializing a row per pair.

Series can have different gaps, so candidate pairs cannot be pruned safely and all are evaluated.
This uses matrix multiplication instead of a join. Series are hashed into groups, and a task
processes a *tile* (a pair of groups), streaming through its time blocks in bounded memory and
emitting only the pairs that meet the thresholds.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from perplake.folders import ScratchSpace
from perplake.functions.times import HOUR_MS, floor_time
from perplake.operators.frames import with_group_aggregates
from perplake.operators.scans import BLOCK_MS
from perplake.session import task_count

PAIR_SCHEMA = "left string, right string, shared bigint, correlation double"

_TIME_BLOCK_SIZE = 2048

# Variance below this fraction of the mean square is treated as rounding error in a constant series.
_VARIANCE_TOLERANCE = 1e-12


class _SeriesBlock(NamedTuple):
    """The points of one series in one time block, assigned to the tile of groups (low, high)."""

    low: int
    high: int
    block: int
    group: int
    slot: int
    name: str
    breaks: np.ndarray
    break_times: np.ndarray
    values: np.ndarray

    def times(self) -> np.ndarray:
        """Decode all timestamps from those stored at ``breaks``, the start of each hourly run."""
        run_lengths = np.diff(self.breaks, append=self.values.size)
        base_times = np.repeat(
            self.break_times - self.breaks * np.int64(HOUR_MS), run_lengths
        )
        return base_times + np.arange(self.values.size) * HOUR_MS


def find_correlated_pairs(
    points: DataFrame,
    key: str,
    time: str,
    value: str,
    *,
    min_shared: int,
    min_correlation: float,
    group_size: int = 2048,
    spanning: bool = False,
) -> DataFrame:
    """Find pairs whose Pearson correlation over shared timestamps is at least ``min_correlation``.

    Args:
        points: Finite values, with at most one row per ``key`` (a string column) and ``time``.
        min_shared: Minimum number of timestamps a pair must have in common.
        group_size: Approximate number of series per group. A task holds six square matrices of
            this size, and each point is replicated to one tile per group.
        spanning: Emit only a spanning forest of each tile's pairs, which preserves connectivity.

    Returns:
        One row per pair (``left`` < ``right``), with its ``shared`` count and ``correlation``.
    """
    spark = points.sparkSession
    scratch = ScratchSpace(spark)

    def get_time(index: Column) -> Column:
        return get("points", index)[time]

    run_starts = F.filter(
        sequence(lit(0), size("points") - 1),
        lambda index: ~(get_time(index) - get_time(index - 1)).eqNullSafe(HOUR_MS),
    )
    series_blocks = scratch.save(
        points.groupBy(
            col(key).alias("name"), floor_time(time, BLOCK_MS).alias("block")
        )
        .agg(sort_array(collect_list(struct(time, value))).alias("points"))
        .withColumn("breaks", run_starts)
        .select(
            "name",
            "block",
            size("points").alias("size"),
            "breaks",
            transform("breaks", get_time).alias("break_times"),
            col("points")[value].alias("values"),
        )
    )
    names = series_blocks.groupBy("name").agg(F.sum("size").alias("size"))
    names = names.where(col("size") >= min_shared).select("name")
    num_groups = max(math.ceil(names.count() / group_size), 1)
    slots = names.withColumn(
        "group", pmod(xxhash64("name"), lit(num_groups))
    ).withColumn(
        "slot", row_number().over(Window.partitionBy("group").orderBy("name")) - 1
    )
    indexed_blocks = series_blocks.join(scratch.save(slots), "name")

    # Replicate only to groups with data in the same time block; skip blocks with a single series.
    block_aggregates = [
        collect_set("group").alias("partners"),
        count("*").alias("series"),
    ]
    tiles = (
        with_group_aggregates(indexed_blocks, "block", *block_aggregates)
        .where(col("series") > 1)
        .withColumn("partner", explode("partners"))
        .withColumns(
            {"low": least("group", "partner"), "high": greatest("group", "partner")}
        )
        .select(*_SeriesBlock._fields)
        .repartition(task_count(spark), "low", "high")
        .sortWithinPartitions("low", "high", "block")
    )

    def correlate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            _SeriesBlock(*row)
            for batch in batches
            for row in batch.itertuples(index=False)
        )
        for _, tile in itertools.groupby(rows, lambda block: (block.low, block.high)):
            yield from _correlate_tile(tile, min_shared, min_correlation, spanning)

    pairs = tiles.mapInPandas(correlate_partition, PAIR_SCHEMA)
    pair_cols = ("left", "right")
    return pairs.withColumns({"left": least(*pair_cols), "right": greatest(*pair_cols)})


def _correlate_tile(
    series_blocks: Iterable[_SeriesBlock],
    min_shared: int,
    min_correlation: float,
    spanning: bool,
) -> Iterator[pd.DataFrame]:
    sums = np.zeros((6, 0, 0))
    left_names, right_names = {}, {}
    for _, time_block in itertools.groupby(series_blocks, lambda block: block.block):
        blocks = list(time_block)
        left = [block for block in blocks if block.group == block.low]
        right = [block for block in blocks if block.group == block.high]
        left_names.update((block.slot, block.name) for block in left)
        right_names.update((block.slot, block.name) for block in right)
        padding = max(block.slot for block in blocks) + 1 - sums.shape[1]
        if padding > 0:
            sums = np.pad(sums, [(0, 0), (0, padding), (0, padding)])
        _accumulate_block_sums(sums, left, right)

    shared_counts = sums[0]
    correlation = _pearson(*sums)
    pair_mask = (shared_counts >= min_shared) & (correlation >= min_correlation)
    if left_names == right_names:
        pair_mask = np.triu(pair_mask, 1)
    if spanning:
        pair_mask = _spanning_forest(pair_mask, left_names == right_names)
    rows, columns = np.nonzero(pair_mask)
    if rows.size:
        yield pd.DataFrame(
            {
                "left": pd.Series(rows).map(left_names),
                "right": pd.Series(columns).map(right_names),
                "shared": shared_counts[rows, columns].astype("int64"),
                "correlation": correlation[rows, columns],
            }
        )


def _spanning_forest(adjacency: np.ndarray, is_same_group: bool) -> np.ndarray:
    """Build a spanning forest row by row, keeping only edges that connect separate components."""
    labels = np.arange(2 * len(adjacency))
    column_labels = (
        labels[: len(adjacency)] if is_same_group else labels[len(adjacency) :]
    )
    forest = np.zeros_like(adjacency)
    for row in np.flatnonzero(adjacency.any(axis=1)):
        columns = np.flatnonzero(adjacency[row] & (column_labels != labels[row]))
        merged_labels, first_indices = np.unique(
            column_labels[columns], return_index=True
        )
        forest[row, columns[first_indices]] = True
        labels[np.isin(labels, merged_labels)] = labels[row]
    return forest


def _accumulate_block_sums(
    sums: np.ndarray, left: list[_SeriesBlock], right: list[_SeriesBlock]
) -> None:
    """Add a time block to each pair's count and sums (x, y, xx, yy, xy) over shared timestamps."""
    left_points = _flatten_blocks(left)
    right_points = _flatten_blocks(right)
    shared_times = np.intersect1d(left_points[1], right_points[1])
    pair_indices = np.ix_(
        [block.slot for block in left], [block.slot for block in right]
    )
    for start in range(0, shared_times.size, _TIME_BLOCK_SIZE):
        times = shared_times[start : start + _TIME_BLOCK_SIZE]
        x, has_x = _to_dense(len(left), *left_points, times)
        y, has_y = _to_dense(len(right), *right_points, times)
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for total, (a, b) in zip(sums, factors, strict=True):
            total[pair_indices] += a @ b.T


def _flatten_blocks(
    blocks: list[_SeriesBlock],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(blocks)), [block.values.size for block in blocks])
    times = np.concatenate([block.times() for block in blocks])
    return rows, times, np.concatenate([block.values for block in blocks])


def _to_dense(
    num_series: int,
    rows: np.ndarray,
    times: np.ndarray,
    values: np.ndarray,
    time_index: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a series-by-time matrix with zero-filled gaps and a mask that is 1 where observed."""
    columns = np.minimum(np.searchsorted(time_index, times), time_index.size - 1)
    found = time_index[columns] == times
    matrix, mask = np.zeros((2, num_series, time_index.size))
    matrix[rows[found], columns[found]] = values[found]
    mask[rows[found], columns[found]] = 1
    return matrix, mask


def _pearson(
    n: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    xx: np.ndarray,
    yy: np.ndarray,
    xy: np.ndarray,
) -> np.ndarray:
    """Compute Pearson correlation from sums; NaN for constant or non-overlapping series."""
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    valid = (scaled_var_x > _VARIANCE_TOLERANCE * n * xx) & (
        scaled_var_y > _VARIANCE_TOLERANCE * n * yy
    )
    denominator = np.sqrt(np.where(valid, scaled_var_x * scaled_var_y, np.nan))
    return np.clip((n * xy - x * y) / denominator, -1, 1)
