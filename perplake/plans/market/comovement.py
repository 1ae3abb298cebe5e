"""Find pairs and clusters of symbols with correlated hourly returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from perplake.folders import materialize
from perplake.operators.components import connected_components
from perplake.operators.correlation import find_correlated_pairs
from perplake.operators.frames import with_group_aggregates

MIN_SHARED_HOURS = 100
MIN_CORRELATION = 0.6


def correlated_symbols(
    returns: DataFrame,
    min_shared_hours: int = MIN_SHARED_HOURS,
    min_correlation: float = MIN_CORRELATION,
    *,
    spanning: bool = False,
) -> DataFrame:
    """Return all correlated symbol pairs, using exactly the hours in which both have a return.

    If ``spanning`` is true, return only enough pairs to preserve the connected components.
    """
    pairs = find_correlated_pairs(
        returns,
        key="symbol",
        time="ts",
        value="log_return",
        min_shared=min_shared_hours,
        min_correlation=min_correlation,
        spanning=spanning,
    )
    return pairs.toDF("symbol_a", "symbol_b", "shared_hours", "correlation")


def cluster_correlated_symbols(
    returns: DataFrame,
    min_shared_hours: int = MIN_SHARED_HOURS,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Group symbols into connected components of correlated pairs, labelled by smallest symbol."""
    returns = materialize(returns)
    pairs = correlated_symbols(
        returns, min_shared_hours, min_correlation, spanning=True
    )
    components = connected_components(pairs, "symbol_a", "symbol_b").toDF(
        "symbol", "group_symbol"
    )
    components_with_size = with_group_aggregates(
        components, "group_symbol", count("*").alias("group_size")
    )
    symbols = returns.select("symbol").distinct()
    return symbols.join(components_with_size, "symbol", "left").select(
        "symbol",
        coalesce("group_symbol", "symbol").alias("group_symbol"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
