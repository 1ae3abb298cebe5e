"""Connected components of a graph given as an edge list.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). It converges in a few iterations even for long chains, and never
collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from perplake.folders import ScratchSpace


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. Self-loops are ignored.

    The result is materialized in ``scratch``; intermediate tables are deleted.
    """
    with ScratchSpace(edges.sparkSession) as checkpoints:
        current_edges = checkpoints.save(
            edges.filter(col(src_col) != col(dst_col)).select(
                greatest(src_col, dst_col).alias("high"),
                least(src_col, dst_col).alias("low"),
            )
        )
        while not _is_star_forest(current_edges):
            current_edges = checkpoints.save(_small_star(_large_star(current_edges)))
        leaves = current_edges.select(
            col("high").alias("node"), col("low").alias("component")
        )
        nodes = leaves.union(current_edges.select("low", "low").distinct())
        return (scratch or ScratchSpace(edges.sparkSession)).save(nodes)


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum among them."""
    star_edges = edges.join(_min_neighbours(edges, "high"), "high").select(
        explode(array("high", "low")).alias("high"), col("least").alias("low")
    )
    return star_edges.filter(col("high") != col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    ends = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
