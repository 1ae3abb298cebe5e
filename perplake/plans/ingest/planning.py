"""Request planning: determine which series to fetch and their start times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, when

from perplake.feeds import FEEDS, SERIES_KEYS, Feed
from perplake.functions.columns import explode_literals
from perplake.functions.payloads import parse_symbol_list
from perplake.functions.times import HOURLY
from perplake.operators.frames import join_null_safe, create_local_df
from perplake.sources.data_folder import CONFIG_SCHEMA
from perplake.sources.replies import per_feed


def build_collector_configs(
    spark: SparkSession, symbol_lists: Sequence[str], period: str = HOURLY
) -> DataFrame:
    """Build one collector config per comma-separated symbol list, with IDs starting at 0."""
    rows = [
        (collector_id, symbols, period)
        for collector_id, symbols in enumerate(symbol_lists)
    ]
    return create_local_df(spark, rows, CONFIG_SCHEMA)


def explode_collector_symbols(configs: DataFrame) -> DataFrame:
    """Return one row per collector and configured symbol. A null period defaults to hourly."""
    return configs.select(
        "collector_id",
        explode(parse_symbol_list("symbols")).alias("symbol"),
        coalesce("period", lit(HOURLY)).alias("period"),
    )


def explode_collector_series(
    configs: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return one row per collector and series, pairing each configured symbol with each feed."""
    period = per_feed(
        feeds, lambda feed: None if feed.period == "absent" else col("period")
    )
    return (
        explode_collector_symbols(configs)
        .withColumn("endpoint", explode_literals(feed.endpoint for feed in feeds))
        .withColumn("period", period.cast("string"))
    )


def get_configured_series(
    configs: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the distinct series configured across all collectors."""
    return explode_collector_series(configs, feeds).select(*SERIES_KEYS).distinct()


def with_cursor(df: DataFrame, cursors: DataFrame) -> DataFrame:
    """Add the ``last_starttime`` of each row's series, or null if the series has no cursor."""
    return join_null_safe(
        df, cursors.select(*SERIES_KEYS, "last_starttime"), SERIES_KEYS, "left"
    )


def is_after_cursor(cursor_col: str = "last_starttime") -> Column:
    """Return true if ``time_ms`` is after the series' cursor or the series has no cursor."""
    return col(cursor_col).isNull() | (col("time_ms") > col(cursor_col))


def resume_time(feeds: Sequence[Feed], lookback_ms: int = 0) -> Column:
    """Return the start time: cursor + 1 ms - lookback, falling back to the feed's history start."""
    history_start = per_feed(feeds, lambda feed: feed.history_start).cast("bigint")
    return coalesce(col("last_starttime") + (1 - lookback_ms), history_start)


def with_page_limits(requests: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add each feed's ``page_size`` and ``max_pages``."""
    return requests.withColumns(
        {
            "page_size": per_feed(feeds, lambda feed: feed.page_size),
            "max_pages": per_feed(feeds, lambda feed: feed.max_pages).cast("int"),
        }
    )


def plan_requests(
    configs: DataFrame,
    cursors: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    lookback_ms: int = 0,
) -> DataFrame:
    """Plan one backfill or incremental request for each configured series."""
    requests = with_cursor(get_configured_series(configs, feeds), cursors).select(
        *SERIES_KEYS,
        when(col("last_starttime").isNull(), "backfill")
        .otherwise("increment")
        .alias("mode"),
        resume_time(feeds, lookback_ms).alias("start_time"),
    )
    return with_page_limits(requests, feeds)
