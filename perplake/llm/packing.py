"""Pack examples into training sequences using vector bin packing.

Each sequence has three limits: tokens, segments, and tokens that contribute to the loss. Pieces
are placed with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing"
(2011): of all pieces that fit the current sequence, pick the one whose demand vector best aligns
with the remaining capacity. Pieces are hash-partitioned into pools of a few thousand, which are
packed independently.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from perplake.folders import materialize
from perplake.llm.batches import to_binary_array, slice_batches, iter_sorted_groups
from perplake.llm.columns import unique_column_name
from perplake.llm.tokens import PACKED_ID_DTYPE, BatchTransform, unpack_ids
from perplake.session import task_count

_PIECE_SCHEMA = "start long, length long, loss_tokens long, doc_tokens long, ids binary, loss_mask binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def split_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    *,
    id_column: str = "doc_id",
    mask_column: str | None = None,
    encode: BatchTransform | None = None,
) -> DataFrame:
    """Split each example's packed ``ids`` into the fewest pieces that each fit in a sequence.

    Each piece has its example's id, ``start``, ``length``, ``loss_tokens``, ``doc_tokens``, ``ids``
    and ``loss_mask``. Examples with null or empty ``ids`` produce no pieces. Rows with a null or
    duplicate example id are split like any other. Other columns are ignored.

    Args:
        mask_column: Loss mask with one byte per token, where 0 excludes the token from the loss
            (e.g. in a prompt). Tokens not covered by a mask contribute to the loss.
        encode: Batch transform that produces the token ids from a ``text`` column.
    """
    max_tokens, _, max_loss_tokens = astuple(limits)
    mask = col(mask_column) if mask_column else lit(None).cast("binary")
    content_column = "text" if encode else "ids"
    rows = examples.select(
        col(id_column).alias("id"), content_column, mask.alias("mask")
    )
    schema = StructType(
        [*examples.select(id_column).schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(encode(batches) if encode else batches, "ids"):
            ids, offsets = unpack_ids(batch["ids"])
            loss_mask = np.ones(len(ids), np.uint8)
            for row, row_mask in enumerate(batch["mask"].to_pylist()):
                if row_mask:
                    mask_view = loss_mask[offsets[row] : offsets[row + 1]][
                        : len(row_mask)
                    ]
                    mask_view[:] = (
                        np.frombuffer(row_mask, np.uint8)[: len(mask_view)] != 0
                    )
            loss_positions = np.flatnonzero(loss_mask)

            boundaries = [0]
            for end in offsets[1:].tolist():
                while boundaries[-1] < end:
                    overflow_index = (
                        loss_positions.searchsorted(boundaries[-1]) + max_loss_tokens
                    )
                    loss_boundary = (
                        loss_positions[overflow_index]
                        if overflow_index < len(loss_positions)
                        else end
                    )
                    boundaries.append(
                        min(end, boundaries[-1] + max_tokens, loss_boundary)
                    )
            boundaries = np.array(boundaries)
            row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
            columns = [
                batch["id"].take(row_indices),
                boundaries[:-1] - offsets[row_indices],
                np.diff(boundaries),
                np.diff(loss_positions.searchsorted(boundaries)),
                np.diff(offsets)[row_indices],
                to_binary_array(ids, boundaries),
                to_binary_array(loss_mask, boundaries),
            ]
            yield pa.record_batch(columns, schema.names)

    return rows.mapInArrow(split_into_pieces, schema)


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits,
    *,
    id_column: str = "doc_id",
    pool_size: int = 4096,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Only the id, ``start``, ``length`` and ``loss_tokens`` from ``split_examples`` are required.
    Other columns are passed through, so drop ``ids`` if only the packing plan is needed. Every row
    is placed once, including duplicates, and ties are broken by the lower id. Sequence ids are
    unique but not consecutive, and do not depend on the input partitioning. A piece that exceeds
    the limits fails the job.
    """
    capacity = np.array(astuple(limits))
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    pool_column = unique_column_name(materialized, "pool")
    key_columns = [id_column, "start", "length", "loss_tokens"]
    schema = (
        StructType([*materialized.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    num_pools = max(math.ceil(materialized.count() / pool_size), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = 0
        for group in iter_sorted_groups(batches, [pool_column], max_rows=2 * pool_size):
            lengths = group["length"].to_numpy()
            demands = np.array(
                [lengths, np.ones_like(lengths), group["loss_tokens"].to_numpy()]
            )
            bins, offsets = place_by_dot_product(demands, capacity)
            base_id = max(base_id, group[pool_column][0].as_py() << 32)
            packed = group.append_column("sequence_id", pa.array(base_id + bins))
            yield packed.append_column("offset", pa.array(offsets)).drop_columns(
                pool_column
            )
            base_id += int(bins.max()) + 1

    return (
        materialized.withColumn(
            pool_column, pmod(xxhash64(*key_columns), lit(num_pools))
        )
        .repartition(task_count(pieces.sparkSession), pool_column)
        .sortWithinPartitions(pool_column, *key_columns)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    packed_pieces: DataFrame, limits: SequenceLimits, pad_id: int
) -> DataFrame:
    """Return one row per sequence, with ``segment_lengths`` and padded ``ids`` and ``loss_mask``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "ids", "loss_mask"))
    )

    def concat_and_pad(field: str, pad_bytes: bytes) -> Column:
        concatenated = aggregate(
            col("pieces")[field], lit(b""), lambda acc, x: concat(acc, x)
        )
        return rpad(concatenated, limits.tokens * len(pad_bytes), lit(pad_bytes)).alias(
            field
        )

    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces")["length"].alias("segment_lengths"),
            concat_and_pad("ids", np.array(pad_id, PACKED_ID_DTYPE).tobytes()),
            concat_and_pad("loss_mask", b"\0"),
        )
    )


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset within that bin along the first dimension.

    ``demands`` has one row per dimension and one column per item. Dimensions are weighted by their
    average demand, so the tightest constraint dominates.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("a piece exceeds the limits of a sequence")
    weights = demands.mean(axis=1) / capacity**3.0
    bins, offsets = np.zeros((2, demands.shape[1]), np.int64)

    fills_bin = demands[0] == capacity[0]
    current_bin = int(fills_bin.sum())
    bins[fills_bin] = np.arange(current_bin)

    items = np.flatnonzero(~fills_bin)
    pending = np.ascontiguousarray(demands[:, items], np.float64)
    free_capacity = capacity.astype(np.float64)
    num_pending = len(items)
    while num_pending:
        fits = (pending <= free_capacity[:, None]).all(axis=0)
        best = np.argmax((weights * free_capacity) @ pending * fits)
        if fits[best]:
            bins[items[best]], offsets[items[best]] = (
                current_bin,
                capacity[0] - free_capacity[0],
            )
            free_capacity = free_capacity - pending[:, best]
            num_pending = num_pending - 1
            # Make the placed item exceed the capacity so it cannot be selected again.
            pending[0, best] = capacity[0] + 1
        else:
            free_capacity = capacity.astype(np.float64)
            current_bin = current_bin + 1
    return bins, offsets
