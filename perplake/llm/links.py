"""Tiled pairwise comparison within groups, and connected-component labelling of the resulting links.

Each group is split into blocks that fit in memory, and a tile consists of one or two blocks. Tiles
are distributed across the cluster and compared within tasks. Each tile emits a spanning forest of
its links, so its output grows with the number of members rather than the number of pairs.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from perplake.folders import ScratchSpace
from perplake.llm.batches import iter_sorted_groups
from perplake.operators.components import connected_components
from perplake.session import task_count


def compare_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch, int], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile, so every pair in a group is compared in exactly one tile.

    Args:
        members: Rows with their ``group``, their ``block`` within it, and the group's number of
            ``blocks``. Only the first ``open_blocks`` are compared with every block; the rest are
            already known to be connected and are not compared with each other.
        compare: Takes a tile and the number of leading rows that form its first block. It should
            compare that block with the second, or with itself if the tile has only one block.
    """
    block = col("block")
    n_blocks = col("blocks")
    n_open_blocks = col("open_blocks")
    n_paired_blocks = when(block < n_open_blocks, n_blocks).otherwise(n_open_blocks)
    tile_id = least(block, "partner") * n_blocks + greatest(block, "partner")

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def iter_results() -> Iterator[pa.RecordBatch | None]:
            for tile in iter_sorted_groups(batches, ["group", "tile"]):
                block_ids = tile["block"].to_numpy()
                yield compare(
                    tile, int(block_ids.searchsorted(block_ids[0], side="right"))
                )

        return map(pa.concat_batches, batched(filter(None, iter_results()), 256))

    return (
        members.withColumn(
            "partner", explode(sequence(lit(0).cast("long"), n_paired_blocks - 1))
        )
        .withColumn("tile", tile_id)
        .drop("blocks", "open_blocks", "partner")
        .repartition(task_count(members.sparkSession), "group", "tile")
        .sortWithinPartitions("group", "tile", "block")
        .mapInArrow(compare_partition, schema)
    )


def merge_labels(labels: np.ndarray, row: int, neighbors: np.ndarray) -> None:
    """Merge the components of a row and its neighbors in place, keeping the minimum label."""
    neighbor_labels = labels[neighbors]
    if (neighbor_labels != labels[row]).any():
        labels_to_merge = np.unique(np.append(neighbor_labels, labels[row]))
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge[0]


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each component of the (node, other) edges."""
    components = connected_components(edges, "node", "other", scratch)
    linked_nodes = components.join(nodes, "node")
    min_ids = linked_nodes.groupBy("component").agg(F.min("first_id").alias("least"))
    node_labels = components.join(scratch.save(min_ids), "component").select(
        "node", "least"
    )
    joined = nodes.join(node_labels, "node", "left")
    return joined.withColumn("component_id", coalesce("least", "first_id")).drop(
        "least"
    )
