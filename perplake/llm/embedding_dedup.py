"""Find near-duplicate embeddings by joining vectors on their matching spherical-cap filters.

Identical vectors are deduplicated into one node, and the nodes that match a filter form a group. A
pair may share many groups but is counted only in the largest. Redundant groups are pruned using ids
alone, before the vectors are joined in. The remaining groups are compared exactly, tile by tile, so
a cluster of near duplicates costs about one group rather than one group per filter.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from perplake.folders import ScratchSpace, materialize
from perplake.llm.batches import flatten_lists, to_list_array, offsets_to_row_indices
from perplake.llm.cap_filters import CapFilters, FilterDesign, design_filters
from perplake.llm.columns import fingerprint
from perplake.llm.links import compare_tiles, assign_component_ids, merge_labels


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 1024,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts the other rows that are directly linked. Each connected component is
    identified by its minimum id, and that row is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    and neither are vectors of different lengths. Each input row produces one output row and counts
    as a separate vector, even if ids are duplicated. A row with a null id is kept only if every id
    in its component is null. Other columns are ignored.

    Args:
        miss_rate: Probability of missing a pair exactly at the threshold. Drops sharply above it.
    """
    vector = col(vector_column)
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_vector = when(is_finite & exists(vector, lambda x: x != 0), vector)
    rows = embeddings.select(col(id_column).alias("id"), valid_vector.alias("vector"))
    valid_rows = rows.filter(col("vector").isNotNull())
    length_counts = (
        valid_rows.groupBy(size("vector")).count().filter(col("count") > 1).collect()
    )
    designs = {
        length: design_filters(length, n, threshold, miss_rate)
        for length, n in length_counts
    }

    with ScratchSpace(embeddings.sparkSession) as scratch:
        distinct_vectors = valid_rows.groupBy("vector").agg(
            count("*").alias("copies"), F.min("id").alias("first_id")
        )
        node_columns = {
            "content": fingerprint("vector"),
            "length": size("vector"),
            "filters": _matching_filter_ids(designs),
        }
        nodes = scratch.save(
            distinct_vectors.withColumns(node_columns).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        memberships = _drop_covered_groups(
            _build_group_memberships(nodes, scratch), scratch
        )
        edges = scratch.save(
            compare_tiles(
                _assign_blocks(nodes, memberships, block_rows),
                partial(_compare_tile, threshold=threshold),
                "node long, other long, links long",
            )
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = assign_component_ids(nodes, edges, scratch).join(
            link_counts, "node", "left"
        )

        content_hash = when(col("vector").isNotNull(), fingerprint("vector"))
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
        component_id = coalesce("component_id", "id")
        return materialize(
            rows.select("id", content_hash.alias("content"))
            .join(components, "content", "left")
            .select(
                col("id").alias(id_column),
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
        )


def _matching_filter_ids(designs: Mapping[int, FilterDesign]) -> Column:
    @arrow_udf("array<long>")
    def match_filters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filters_by_length = {}
        for vectors in batches:
            lengths = pc.list_value_length(vectors).to_numpy()
            chunks = []
            for length in np.unique(lengths).tolist():
                same_length = vectors.filter(lengths == length)
                if length not in designs:
                    chunks.append(pa.nulls(len(same_length), pa.list_(pa.int64())))
                    continue
                if length not in filters_by_length:
                    filters_by_length[length] = CapFilters(designs[length])
                chunks.append(
                    to_list_array(
                        *filters_by_length[length].passed(_normalize_rows(same_length))
                    )
                )
            yield pa.concat_arrays(chunks).take(
                np.argsort(np.argsort(lengths, kind="stable"))
            )

    return match_filters("vector")


def _build_group_memberships(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``node`` with the ``group`` and ``size`` of every filter it shares with others."""
    matches = nodes.select("node", "length", explode("filters").alias("filter"))
    node_hash = fingerprint("node")
    members_hash = struct(bit_xor(node_hash["high"]), bit_xor(node_hash["low"]))
    groups = (
        matches.groupBy("length", "filter")
        .agg(count("*").alias("size"), members_hash.alias("holders"))
        .filter(col("size") > 1)
        # Deduplicate filters that match exactly the same set of nodes.
        .groupBy("length", "size", "holders")
        .agg(F.min("filter").alias("filter"))
        .select(
            "length", "filter", "size", monotonically_increasing_id().alias("group")
        )
    )
    return matches.join(scratch.save(groups), ["length", "filter"]).select(
        "node", "size", "group"
    )


def _collect_groups_by_size(memberships: DataFrame) -> DataFrame:
    """Collect each node's ``groups`` (at most one per filter) in a consistent order, largest first."""
    groups = sort_array(collect_list(struct("size", "group")), asc=False)
    return memberships.groupBy("node").agg(groups.alias("groups"))


def _drop_covered_groups(memberships: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Drop each group whose nodes all have the same largest group, unless it is that group."""
    members = scratch.save(_collect_groups_by_size(memberships)).select(
        "node", col("groups")[0]["group"].alias("largest"), inline("groups")
    )
    is_needed = (F.min("largest") != F.max("largest")) | (
        F.min("largest") == col("group")
    )
    needed_groups = (
        members.groupBy("group").agg(is_needed.alias("needed")).filter("needed")
    )
    return members.join(
        scratch.save(needed_groups.select("group")), "group", "left_semi"
    )


def _assign_blocks(
    nodes: DataFrame, memberships: DataFrame, block_rows: int
) -> DataFrame:
    """Hash each group's members into blocks, with their vectors and their ``larger`` groups."""
    nodes_with_groups = nodes.join(_collect_groups_by_size(memberships), "node")
    n_blocks = ceil(col("own.size") / block_rows)
    return nodes_with_groups.select(
        "*", posexplode("groups").alias("index", "own")
    ).select(
        "own.group",
        n_blocks.alias("blocks"),
        n_blocks.alias("open_blocks"),
        pmod(xxhash64("node"), n_blocks).alias("block"),
        "node",
        "copies",
        "vector",
        F.slice("groups.group", 1, col("index")).alias("larger"),
    )


def _compare_tile(
    tile: pa.RecordBatch, n_left: int, threshold: float
) -> pa.RecordBatch | None:
    """Return link counts and a spanning forest for the pairs that share no larger group."""
    larger_groups, offsets = flatten_lists(tile["larger"])
    codes = pa.array(larger_groups).dictionary_encode().indices.to_numpy()
    if np.bincount(codes).max(initial=0) == len(tile):
        return None
    unit_vectors = _normalize_rows(tile["vector"])
    left = slice(0, n_left)
    right = slice(n_left % len(tile), len(tile))
    is_link = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if left == right:
        is_link = np.triu(is_link, 1)
    if not is_link.any():
        return None
    is_link &= ~_overlap_matrix(codes, offsets[: n_left + 1], offsets[right.start :])

    copies = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    link_counts = np.zeros_like(copies)
    labels = nodes.copy()
    for row in np.flatnonzero(is_link.any(axis=1)):
        neighbors = right.start + np.flatnonzero(is_link[row])
        link_counts[row] += copies[neighbors].sum()
        link_counts[neighbors] += copies[row]
        merge_labels(labels, row, neighbors)
    return pa.record_batch(
        {"node": nodes, "other": labels, "links": link_counts}
    ).filter(link_counts > 0)


def _overlap_matrix(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix of which code lists at offsets ``left`` intersect those at ``right``."""
    columns = offsets_to_row_indices(right).astype(np.uint64)
    width = len(right) - 1
    code_bitmaps = np.zeros((codes.max(initial=0) + 1, -(-width // 64)), "<u8")
    np.add.at(
        code_bitmaps, (codes[right[0] : right[-1]], columns // 64), 1 << columns % 64
    )

    overlaps = np.zeros((len(left) - 1, code_bitmaps.shape[1]), code_bitmaps.dtype)
    nonempty_rows = np.flatnonzero(np.diff(left))
    overlaps[nonempty_rows] = np.bitwise_or.reduceat(
        code_bitmaps[codes[: left[-1]]], left[nonempty_rows]
    )
    return np.unpackbits(
        overlaps.view(np.uint8), axis=1, count=width, bitorder="little"
    ).view(bool)


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into rows, scaling first to avoid overflow and underflow."""
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
