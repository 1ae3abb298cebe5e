"""Generalized suffix array and longest common prefix (LCP) construction by prefix doubling.

Level ``k`` ranks every suffix by its first ``2**k`` symbols, using the level ``k - 1`` ranks of the
two halves (Manber and Myers, 1993). A rank is the number of smaller suffixes, so it only changes
within its equivalence class, and a string can be dropped from later rounds once it is shorter than
the prefixes being compared. Equal pairs are pre-aggregated before the shuffle and their counts are
summed in blocks, so no single task holds all the suffixes of a frequent symbol.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    least,
    lit,
    shiftright,
    when,
)

from perplake.folders import ScratchSpace
from perplake.operators.frames import union_all
from perplake.operators.scans import running_sum, scan

_BLOCK_BITS = 16


class SuffixArray(NamedTuple):
    """Suffixes in sorted order. Equal suffixes of different strings share one entry.

    Attributes:
        ranks: The ``rank`` of the suffix at every ``place``.
        entries: One row per ``rank``, with the suffix's earliest ``place``, its number of
            ``copies``, and ``lcp``, the length of its longest common prefix with the previous entry.
    """

    ranks: DataFrame
    entries: DataFrame


def rank_block(rank: str) -> Column:
    """Bucket ranks into contiguous blocks small enough for a single task."""
    return shiftright(rank, _BLOCK_BITS)


def build_suffix_array(symbols: DataFrame, scratch: ScratchSpace) -> SuffixArray:
    """Sort all suffixes of the input strings.

    Args:
        symbols: One row per position, with a unique ``place`` that increments by one within a
            string, a non-negative ``symbol``, the ``length`` of the string, and the number of
            symbols ``remaining`` in it, including the current one.
    """
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    active = symbols.withColumns({"rank": lit(0).cast("long"), "next": col("symbol")})
    levels, finished, width = {}, [], 1
    while True:
        level = levels[width] = scratch.save(_refine_ranks(active, width))
        if width >= max_length:
            break
        finished.append(level.filter(col("length") < width))
        active = level.filter(col("length") >= width)
        width *= 2

    ranks = union_all([*finished, levels.pop(width)])
    entries = ranks.groupBy("rank").agg(
        F.min("place").alias("place"),
        count("*").alias("copies"),
        F.min("remaining").alias("remaining"),
    )
    with_lcp = _compute_lcp(scratch.save(entries), levels)
    return SuffixArray(ranks.select("place", "rank"), scratch.save(with_lcp))


def _refine_ranks(suffixes: DataFrame, width: int) -> DataFrame:
    """Break ties in ``rank`` by ``next``, then set ``next`` to the rank ``width`` positions ahead."""
    pair_counts = suffixes.groupBy("rank", "next").count()
    aggregates = {"smaller": running_sum("count")}
    rank_offsets = scan(
        pair_counts,
        ["rank"],
        ["next"],
        aggregates,
        block=rank_block("next"),
        inclusive=False,
    )
    rank = col("rank") + coalesce("smaller", lit(0))
    ranked = suffixes.join(rank_offsets, ["rank", "next"]).select(
        "place", "length", "remaining", rank.alias("rank")
    )
    string_window = Window.partitionBy(col("place") + col("remaining")).orderBy("place")
    return ranked.withColumn("next", lead("rank", width, -1).over(string_window))


def _compute_lcp(entries: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute adjacent entries' LCP by binary lifting: equal ranks at a level imply equal substrings."""
    predecessors = entries.select(
        (col("rank") + col("copies")).alias("rank"),
        col("place").alias("neighbour"),
        col("remaining").alias("neighbour_remaining"),
    )
    pairs = entries.join(predecessors, "rank", "left").withColumn("lcp", lit(0))
    for width, level in reversed(levels.items()):
        substring_ranks = level.filter(col("remaining") >= width).select(
            "place", "rank"
        )
        for side in ("place", "neighbour"):
            pairs = pairs.withColumn("at", col(side) + col("lcp"))
            pairs = pairs.join(substring_ranks.toDF("at", f"{side}_rank"), "at", "left")
        in_bounds = col("lcp") + width <= least("remaining", "neighbour_remaining")
        is_equal = in_bounds & (col("place_rank") == col("neighbour_rank"))
        pairs = pairs.withColumn("lcp", col("lcp") + when(is_equal, width).otherwise(0))
        pairs = pairs.drop("place_rank", "neighbour_rank")
    return pairs.select("rank", "place", "copies", "lcp")
