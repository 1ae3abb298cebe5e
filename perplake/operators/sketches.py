"""Approximate aggregates using mergeable sketches, with shuffle cost independent of group size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
)

# The count error of a frequent-items sketch tracking k items is at most this factor times rows / k.
_FREQUENT_ITEMS_ERROR = 3.5


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return an observed value near each ``percentile`` per key, with the exact count ``n``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    aggregated = df.groupBy(*keys).agg(
        count(column).alias("n"),
        percentile_approx(column, quantiles, math.ceil(1 / rank_error)).alias(
            "estimates"
        ),
    )
    by_percentile = map_from_arrays(array(*map(lit, percentiles)), "estimates")
    exploded = aggregated.select(
        *keys, "n", explode(by_percentile).alias("percentile", column)
    )
    return exploded.select(*keys, "percentile", "n", column)


def heavy_hitters(
    df: DataFrame, keys: Sequence[str], item: str, share: float
) -> DataFrame:
    """Return the frequent items per key, with a count ``estimate`` and the key's exact ``total``.

    Every item with at least ``share`` of the rows is returned, and none with less than half that.
    The sketch is sized for an error below ``share / 4``, and the threshold is ``0.75 * share``.
    """
    threshold = 0.75 * share
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 4))
    top = call_function(
        "approx_top_k", col(item), lit(math.ceil(2 / share)), lit(capacity)
    )
    aggregated = df.groupBy(*keys).agg(top.alias("top"), count("*").alias("total"))
    candidates = aggregated.select(
        *keys, inline("top").alias(item, "estimate"), "total"
    )
    return candidates.filter(col("estimate") >= threshold * col("total"))
