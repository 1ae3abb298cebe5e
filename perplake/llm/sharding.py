"""Range-partition a table into shards of near-equal size using sampled splitters.

Rows are sampled with probability proportional to their size, and quantiles of the sampled keys
split the table into many more ranges than there are shards. Range sizes are computed exactly, and
oversized ranges are resampled and split again. Consecutive ranges are then grouped into shards.
Only the splitters, about one per range, are ever collected.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from perplake.folders import ScratchSpace, materialize
from perplake.functions.columns import ColumnOrName, as_column
from perplake.llm.columns import unique_column_name

_SAMPLES_PER_RANGE = 32
# Maximum number of parts a range is split into per pass. Bounds the samples that a task sorts.
_MAX_PARTS = 4096


@dataclass(frozen=True)
class _Splitters:
    """Sorted range boundaries, serialized as JSON. Each one starts a new range."""

    position_type: DataType
    json: str = "[]"
    count: int = 0

    def array(self) -> Column:
        return from_json(lit(self.json), ArrayType(self.position_type))

    def range_of(self, position: Column) -> Column:
        """Count the splitters at or before ``position`` using binary search."""

        def search_step(state: Column, step: Column) -> Column:
            can_advance = (
                get(self.array(), state["passed"] + step - 1) <= state["position"]
            )
            num_passed = state["passed"] + when(can_advance, step).otherwise(0)
            return struct(
                state["position"].alias("position"), num_passed.alias("passed")
            )

        steps = lit([1 << power for power in range(self.count.bit_length(), -1, -1)])
        initial_state = struct(position.alias("position"), lit(0).alias("passed"))
        return aggregate(
            steps, initial_state, search_step, lambda state: state["passed"]
        )

    def extended(self, split_points: DataFrame) -> "_Splitters":
        merged = sort_array(collect_set("position"))
        existing = split_points.sparkSession.range(1).select(explode(self.array()))
        result = (
            split_points.union(existing).agg(to_json(merged), F.size(merged)).first()
        )
        return _Splitters(self.position_type, *result)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: ColumnOrName,
    size: ColumnOrName,
    id_column: str = "doc_id",
    ranges_per_shard: int = 128,
    max_range_size: int = 256 << 20,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's gapless index in its shard by key and id.

    Rows with the same key stay in one shard unless they fill a whole range; such a hot key is split
    by id. Null keys and ids sort first, and a size that is null or below 1 counts as 1. Rows with
    the same key and id share a shard and get consecutive slots. Small tables may leave shards
    empty. Existing ``shard`` and ``slot`` columns are replaced, and all others are preserved.

    Args:
        key: An integer or string column.
        ranges_per_shard: A shard deviates from its target size by about one range or one large row.
        max_range_size: Upper bound on the target range size, since each range is sorted by one task.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    position = struct(as_column(key).alias("key"), col(id_column).alias("id"))
    weight = greatest(as_column(size).cast("long"), lit(1))

    with ScratchSpace(df.sparkSession) as scratch:
        row_sizes = scratch.save(
            df.select(position.alias("position"), weight.alias("size"))
        )
        splitters = _Splitters(row_sizes.schema["position"].dataType)
        total_size = row_sizes.agg(F.sum("size")).first()[0] or 1
        target_size = min(total_size / (num_shards * ranges_per_shard), max_range_size)
        for seed in count():
            with_range = row_sizes.withColumn(
                "range", splitters.range_of(col("position"))
            )
            range_stats = scratch.save(_compute_range_stats(with_range))
            refined = splitters.extended(
                _quantile_split_points(with_range, range_stats, target_size, seed)
            )
            if refined.count == splitters.count:
                break
            splitters = refined
        assignments = materialize(
            _assign_ranges_to_shards(range_stats, num_shards, total_size)
        )

    position_col, range_col, origin_col = (
        unique_column_name(df, name) for name in ("position", "range", "origin")
    )
    with_range = df.withColumn(position_col, position).withColumn(
        range_col, splitters.range_of(col(position_col))
    )
    row_offset = (
        row_number().over(Window.partitionBy(range_col).orderBy(position_col)) - 1
    )
    return (
        with_range.join(assignments.toDF(range_col, origin_col), range_col, "left")
        .withColumns(
            {
                "shard": col(origin_col)["shard"],
                "slot": col(origin_col)["slot"] + row_offset,
            }
        )
        .drop(position_col, range_col, origin_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Each file holds a contiguous, sorted range of slots."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_range_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("range").agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("total"),
        F.max("size").alias("largest"),
    )


def _quantile_split_points(
    df: DataFrame, range_stats: DataFrame, target_size: float, seed: int
) -> DataFrame:
    """Return positions that split each oversized range into parts of about ``target_size``."""
    num_parts = least(ceil(col("total") / target_size), lit(_MAX_PARTS))
    oversized = range_stats.filter(
        col("total") - col("largest") > 2 * target_size
    ).select(
        "range",
        num_parts.alias("parts"),
        (col("total") / num_parts / _SAMPLES_PER_RANGE).alias("stride"),
    )
    uniform_hash = pmod(xxhash64("position", lit(seed)), lit(1 << 52)) / (1 << 52)
    samples = df.join(oversized, "range").filter(
        uniform_hash * col("stride") < col("size")
    )

    sample_weight = greatest("size", "stride")
    range_window = Window.partitionBy("range")
    preceding_window = range_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_fraction = F.sum(sample_weight).over(preceding_window) / F.sum(
        sample_weight
    ).over(range_window)
    split_points = (
        samples.withColumn("quantile", floor(cumulative_fraction * col("parts")))
        .filter(col("quantile") > 0)
        .groupBy("range", "quantile")
        .agg(F.min("position").alias("position"))
    )
    # A null id moves the split point to the start of its key, so the key stays in one range.
    is_hot_key = F.count("*").over(Window.partitionBy("position.key")) > 1
    split_point = struct(
        "position.key", when(is_hot_key, col("position.id")).alias("id")
    )
    return split_points.select(split_point.alias("position"))


def _assign_ranges_to_shards(
    range_stats: DataFrame, num_shards: int, total_size: int
) -> DataFrame:
    """Assign each range to the shard containing its midpoint and compute its starting slot."""
    midpoint = F.sum("total").over(Window.orderBy("range")) - col("total") / 2
    assigned = range_stats.withColumn(
        "shard", floor(midpoint * num_shards / total_size).cast("int")
    )
    first_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - col(
        "rows"
    )
    return assigned.select(
        "range", struct("shard", first_slot.alias("slot")).alias("origin")
    )
