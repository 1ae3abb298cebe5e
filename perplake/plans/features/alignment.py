"""Align any number of feeds by hour in a single shuffle."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from perplake.feeds import (
    FUNDING,
    GLOBAL_ACCOUNTS,
    INDEX_KLINES,
    KLINES,
    OPEN_INTEREST,
    TOP_ACCOUNTS,
    TOP_POSITIONS,
    Feed,
    Tables,
)
from perplake.functions.columns import explode_literals
from perplake.functions.times import floor_time
from perplake.operators.frames import union_all

SNAPSHOT_FEATURES = {
    OPEN_INTEREST: "sumopeninterest",
    GLOBAL_ACCOUNTS: "global_ls_acc_ratio",
    TOP_ACCOUNTS: "top_ls_acc_ratio",
    TOP_POSITIONS: "top_ls_pos_ratio",
}

# Output column name for each feed's main value. Only KLINES contributes multiple columns.
READING_NAMES = {
    INDEX_KLINES: "index_close",
    FUNDING: "funding_rate",
    **SNAPSHOT_FEATURES,
}


def filter_periods(tables: Tables, periods: Sequence[str]) -> Tables:
    """Filter tables to ``periods``. Funding has no period, so its rows are replicated for each."""
    period = lit(periods[0]) if len(periods) == 1 else explode_literals(periods)
    in_periods = col("period").isin(*periods)
    return {
        feed: (
            df.withColumn("period", period)
            if feed.period == "absent"
            else df.filter(in_periods)
        )
        for feed, df in tables.items()
    }


def has_feeds(*feeds: Feed) -> Column:
    """Return a predicate that is true when an aligned hour has a row in every given feed."""
    return F.expr(" AND ".join(f"has_{feed.table}" for feed in feeds))


def align_hours(
    tables: Tables, columns: Collection[str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Full outer join the tables on key and hour ``ts``, taking each one's earliest values.

    ``columns`` selects from the ``KLINES`` columns and ``READING_NAMES``; no other values are read.
    The join is implemented as a union and one aggregation, so it needs a single shuffle, keyed by
    hour to avoid skew from any one symbol. Rows use the same compact shuffle schema for every
    consumer, so a plan that reads the result twice reuses the shuffle files.
    """
    candle_cols = [name for name in columns if name not in READING_NAMES.values()]
    feed_dfs, aggregates = [], []
    for feed_id, (feed, df) in enumerate(tables.items()):
        payload, feed_filter, value_exprs = [], f"feed = {feed_id}", {}
        if feed == KLINES and candle_cols:
            payload = [f"struct({', '.join(candle_cols)}) AS candle"]
            feed_filter = "candle IS NOT NULL"
            value_exprs = {name: f"candle.{name}" for name in candle_cols}
        elif READING_NAMES.get(feed) in columns:
            payload, value_exprs = [f"{feed.main_value} AS value"], {
                READING_NAMES[feed]: "value"
            }
        key_exprs = [*keys, f"{feed.time} AS time", f"{feed_id} AS feed"]
        feed_dfs.append(df.selectExpr(*key_exprs, *payload))
        aggregates.append(f"bool_or({feed_filter}) AS has_{feed.table}")
        aggregates += [
            f"min_by({expr}, time) FILTER (WHERE {feed_filter}) AS {name}"
            for name, expr in value_exprs.items()
        ]

    by_hour = (
        union_all(feed_dfs)
        .withColumn("ts", floor_time("time"))
        .repartition(*keys, "ts")
    )
    return by_hour.groupBy(*keys, "ts").agg(*map(F.expr, aggregates))
