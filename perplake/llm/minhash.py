"""Near-duplicate document detection using min-max hashing and LSH.

The maximum of a set under a random permutation is as unbiased a sample as the minimum, and the
two are never positively correlated (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).
Keeping both gives a 160-value signature from 80 permutations. Texts that match on any of its 32
bands share a bucket; a pair with similarity 0.8 is missed about three times in a million.

Candidates are verified on full shingle sets, without enumerating all pairs in a bucket:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is compared with the bucket's representative, which resolves most buckets.
3. Buckets whose remaining members still span several components are grouped by their largest
   component. Members outside that component are compared with the whole group, tile by tile.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from perplake.folders import ScratchSpace, materialize
from perplake.llm.batches import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    split_words,
    rolling_hashes,
)
from perplake.llm.columns import fingerprint, unique_column_name
from perplake.llm.links import compare_tiles, assign_component_ids, merge_labels
from perplake.operators.components import connected_components

BANDS, BAND_VALUES = 32, 5

# Minimum weight of a block member, in shingles. This bounds the number of members per block.
_MIN_LOAD = 512


def find_near_duplicate_documents(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, near-duplicate ``component_id`` and ``kept`` flag.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    has one shingle. Two texts match if their Jaccard similarity is at least ``percent``; the bands
    are tuned for 80 or more. A component is identified by its minimum id, and that row is kept.

    Null texts and texts without words match nothing. Each input row yields one output row based on
    its own text, even with duplicate ids. A null id never identifies a component: such a row is
    kept only if its component has no non-null id. Other columns are ignored.
    """
    row_key = _row_key(id_column, text_column)
    clusters = _cluster_documents(
        docs, row_key, text_column, shingle_words, percent, block_shingles
    )
    return clusters.select(
        col("key.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_documents``, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    row_key = _row_key(id_column, text_column)
    key_column = unique_column_name(docs, "key")
    clusters = _cluster_documents(
        docs, row_key, text_column, shingle_words, percent, block_shingles
    )
    duplicate_keys = clusters.filter(~col("kept")).select(col("key").alias(key_column))
    keyed_docs = docs.withColumn(key_column, row_key)
    return (
        keyed_docs.join(duplicate_keys, key_column, "left_anti")
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as 64-bit hashes, with per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    window_hashes = rolling_hashes(word_hashes, shingle_words)
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= shingle_words:
            shingles = np.sort(window_hashes[start : stop - shingle_words + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            sets.append(rolling_hashes(word_hashes[start:stop], max(stop - start, 1)))
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each set's minima followed by its maxima per permutation. Sets must be non-empty."""
    coefficients = np.random.RandomState(0).randint(
        1 << 32, size=(num_permutations, 2), dtype=np.uint32
    )
    keys = (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(keys)
    signatures = np.empty((2 * num_permutations, len(offsets) - 1), np.uint32)
    for index, (multiplier, increment) in enumerate(coefficients):
        np.multiply(keys, multiplier | 1, out=permuted)
        permuted += increment
        signatures[index] = np.minimum.reduceat(permuted, offsets[:-1])
        signatures[num_permutations + index] = np.maximum.reduceat(
            permuted, offsets[:-1]
        )
    return signatures.T


def _row_key(id_column: str, text_column: str) -> Column:
    return struct(col(id_column).alias("id"), fingerprint(text_column).alias("content"))


def _cluster_documents(
    docs: DataFrame,
    key: Column,
    text_column: str,
    shingle_words: int,
    percent: int,
    block_shingles: int,
) -> DataFrame:
    texts = docs.select(key.alias("key"), col(text_column).alias("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = _compute_lsh_buckets(texts, shingle_words).withColumn(
            "node", monotonically_increasing_id()
        )
        rows = scratch.save(sketches).withColumn("content", col("key.content"))
        nodes = scratch.save(
            rows.filter(col("n_shingles") > 0)
            .groupBy("content")
            .agg(F.min("node").alias("node"), F.min("key.id").alias("first_id"))
        )
        bucket_pairs = scratch.save(
            _build_candidate_pairs(rows.join(nodes, "node", "left_semi"), scratch)
        )
        candidate_pairs = scratch.save(bucket_pairs.select("node", "other").distinct())
        candidate_nodes = candidate_pairs.select(
            explode(array("node", "other")).alias("node")
        ).distinct()
        node_shingles = scratch.save(
            _recompute_shingle_sets(
                texts, nodes.join(candidate_nodes, "node"), shingle_words
            )
        )

        edges = scratch.save(
            _verify_candidate_pairs(candidate_pairs, node_shingles, percent)
        )
        unresolved = _find_unresolved_buckets(bucket_pairs, edges, scratch)
        extra_edges = _compare_bucket_members(
            unresolved, node_shingles, percent, block_shingles, scratch
        )
        components = assign_component_ids(
            nodes, edges.union(extra_edges), scratch
        ).select("content", "component_id")

        component_id = coalesce("component_id", "key.id")
        return materialize(
            rows.join(components, "content", "left").select(
                "key",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("key.id")).alias("kept"),
            )
        )


def _compute_lsh_buckets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and LSH ``buckets`` (one per band)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            sizes = np.diff(offsets)
            signatures = min_max_signatures(
                shingles, np.unique(offsets), BANDS * BAND_VALUES // 2
            )
            band_hashes = rolling_hashes(signatures.ravel(), BAND_VALUES)[
                ::BAND_VALUES
            ].astype(np.int64)
            buckets = to_list_array(
                band_hashes, lengths_to_offsets((sizes > 0) * BANDS)
            )
            yield pa.record_batch(
                {"key": batch["key"], "n_shingles": sizes, "buckets": buckets}
            )

    added_fields = StructType.fromDDL("n_shingles long, buckets array<long>")
    return texts.mapInArrow(
        sketch_batches, StructType([texts.schema["key"], *added_fields])
    )


def _build_candidate_pairs(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair the minimum node of each ``bucket`` (``other``) with every remaining ``node`` in it."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    representatives = members.groupBy("bucket").agg(
        F.min("node").alias("other"), count("*").alias("size")
    )
    shared_buckets = scratch.save(representatives.filter(col("size") > 1).drop("size"))
    return members.join(shared_buckets, "bucket").filter(col("node") != col("other"))


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute ``shingles`` for ``nodes``, as storing all sets takes more space than the texts."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            sizes = np.diff(offsets)
            sets = to_list_array(shingles.view(np.int64), offsets)
            yield pa.record_batch(
                {"node": batch["node"], "size": sizes, "shingles": sets}
            )

    keys = nodes.select(
        "node", struct(col("first_id").alias("id"), "content").alias("key")
    )
    node_texts = texts.join(keys, "key").dropDuplicates(["key"]).select("node", "text")
    return node_texts.mapInArrow(
        shingle_batches, "node long, size long, shingles array<long>"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, node_shingles: DataFrame, percent: int
) -> DataFrame:
    joined = pairs.join(
        node_shingles.toDF("other", "other_size", "others"), "other"
    ).join(node_shingles, "node")
    overlap = size(array_intersect("shingles", "others")).cast("long")
    is_match = _meets_jaccard_threshold(
        overlap, col("size") + col("other_size"), percent
    )
    return joined.filter(is_match).select("node", "other")


def _meets_jaccard_threshold[Count: (Column, np.ndarray)](
    overlap: Count, size_sum: Count, percent: int
) -> Count:
    """Check that Jaccard similarity reaches ``percent``, given the overlap and summed set sizes."""
    return (100 + percent) * overlap >= percent * size_sum


def _find_unresolved_buckets(
    bucket_pairs: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the candidates in multi-component buckets, with the largest component as ``group``."""
    components = connected_components(edges, "node", "other", scratch)
    members = scratch.save(
        bucket_pairs.join(components, "node", "left").select(
            "bucket", "node", coalesce("component", "node").alias("component")
        )
    )
    largest_component = F.max(struct("count", "component"))["component"]
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("group"), count("*").alias("classes"))
        .filter(col("classes") > 1)
    )
    unresolved = members.join(scratch.save(unresolved_buckets), "bucket")
    return unresolved.select("group", "node", "component").distinct()


def _compare_bucket_members(
    unresolved: DataFrame,
    node_shingles: DataFrame,
    percent: int,
    block_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges between components that have matching members in the same group."""
    members = scratch.save(
        unresolved.join(node_shingles.select("node", "size"), "node")
    )
    outside_largest = col("component") != col("group")

    def count_blocks(condition: Column) -> Column:
        load = when(condition, greatest("size", lit(_MIN_LOAD))).otherwise(0)
        return ceil(F.sum(load) / block_shingles)

    block_counts = members.groupBy("group").agg(
        count_blocks(outside_largest).alias("open_blocks"),
        (count_blocks(outside_largest) + count_blocks(~outside_largest)).alias(
            "blocks"
        ),
    )
    node_hash = xxhash64("node")
    open_blocks = col("open_blocks")
    block = when(outside_largest, pmod(node_hash, open_blocks)).otherwise(
        open_blocks + pmod(node_hash, col("blocks") - open_blocks)
    )
    assigned = members.join(scratch.save(block_counts), "group").withColumn(
        "block", block
    )
    with_shingles = assigned.join(node_shingles.drop("size"), "node")
    return compare_tiles(
        with_shingles, partial(_compare_tile, percent=percent), "node long, other long"
    )


def _compare_tile(
    tile: pa.RecordBatch, num_left_rows: int, percent: int
) -> pa.RecordBatch | None:
    shingles, offsets = flatten_lists(tile["shingles"])
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)

    # Shingles unique to one member are in no intersection, so prune members with too many of them.
    is_shared = np.bincount(codes)[codes] > 1
    shared_sizes = np.add.reduceat(is_shared, offsets[:-1], dtype=np.int64)
    is_candidate = 100 * shared_sizes >= percent * sizes
    if is_candidate.sum() < 2:
        return None
    codes = np.unique(
        codes[is_shared & np.repeat(is_candidate, sizes)], return_inverse=True
    )[1]
    sizes = sizes[is_candidate]
    shared_sizes = shared_sizes[is_candidate]
    offsets = lengths_to_offsets(shared_sizes)
    num_left_candidates = int(is_candidate[:num_left_rows].sum())

    components = tile["component"].to_numpy()[is_candidate]
    labels = components.copy()
    in_current_row = np.zeros(codes.max() + 1, bool)
    for row in range(num_left_candidates):
        right = slice(
            row + 1 if num_left_rows == len(tile) else num_left_candidates, len(sizes)
        )
        max_overlap = np.minimum(shared_sizes[right], shared_sizes[row])
        can_match = _meets_jaccard_threshold(
            max_overlap, sizes[right] + sizes[row], percent
        )
        if not (can_match & (labels[right] != labels[row])).any():
            continue
        in_current_row[:] = False
        in_current_row[codes[offsets[row] : offsets[row + 1]]] = True
        starts = offsets[right]
        overlap = np.add.reduceat(
            in_current_row[codes[starts[0] :]], starts - starts[0], dtype=np.int64
        )
        is_match = _meets_jaccard_threshold(overlap, sizes[right] + sizes[row], percent)
        merge_labels(labels, row, right.start + np.flatnonzero(is_match))
    is_relabelled = labels != components
    return pa.record_batch(
        {"node": components[is_relabelled], "other": labels[is_relabelled]}
    )
