"""Validate landed exchange responses and parse their bodies into records.

A *page* is one response, and a *fetch* is all pages for one run and series. A page is *valid* if
its status is 200 and its body is a complete JSON array, whose elements are its *records*.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get_json_object,
    lit,
    nullif,
    posexplode,
    when,
)

from perplake.feeds import SERIES_KEYS, Feed
from perplake.folders import materialize
from perplake.functions.columns import switch
from perplake.functions.numbers import parse_number_sql
from perplake.functions.payloads import (
    is_json_object,
    json_array_size,
    json_elements_sql,
)
from perplake.operators.frames import join_null_safe

PAGE_SCHEMA = (
    "page_id bigint, run_id bigint, collector_id bigint, endpoint string, symbol string, "
    "period string, page_no int, start_time bigint, fetched_at bigint, status int, "
    "body string, error string"
)
FETCH_KEY = ("run_id", *SERIES_KEYS)

# Sort keys for arrival order. For duplicates on series and time, the latest record is kept.
ARRIVAL_ORDER = ("fetched_at", "page_id", "position")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed pages from a Parquet file, or recursively from a directory."""
    return spark.read.schema(PAGE_SCHEMA).parquet(path, recursiveFileLookup=True)


def per_feed(feeds: Sequence[Feed], get_value: Callable[[Feed], object]) -> Column:
    """Select a literal or simple column based on each row's endpoint."""
    return switch("endpoint", {feed.endpoint: get_value(feed) for feed in feeds})


def matches_feed_endpoints(feeds: Sequence[Feed]) -> Column:
    return col("endpoint").isin([feed.endpoint for feed in feeds])


def is_storable(feeds: Sequence[Feed]) -> Column:
    """Check that a row belongs to one of the feeds and meets that feed's period requirement."""
    period_predicates = {
        "required": "period IS NOT NULL",
        "absent": "period IS NULL",
        "optional": "true",
    }
    return matches_feed_endpoints(feeds) & _per_feed_sql(
        feeds, lambda feed: period_predicates[feed.period]
    )


def record_count() -> Column:
    """Return the number of records in a page, or null if the page is invalid."""
    return when(col("status") == 200, json_array_size("body"))


def classify_pages(pages_df: DataFrame) -> DataFrame:
    """Return one outcome row per page, deduplicating pages that landed more than once.

    ``refused`` flags an error response with a JSON object body, and ``message`` is set for invalid
    pages. Bodies are summarized map-side and never shuffled.
    """
    api_message = when(is_json_object("body"), get_json_object("body", "$.msg"))
    message = coalesce(
        nullif(api_message, lit("")), nullif("error", lit("")), lit("no message")
    )
    is_api_error = coalesce((col("status") != 200) & is_json_object("body"), lit(False))
    outcomes_df = pages_df.withColumn("record_count", record_count()).select(
        *FETCH_KEY,
        "page_id",
        "page_no",
        "status",
        "record_count",
        is_api_error.alias("refused"),
        when(col("record_count").isNull(), message).alias("message"),
    )
    return outcomes_df.distinct()


def bad_pages(outcomes_df: DataFrame) -> DataFrame:
    """Return the status and error message of each invalid page."""
    return outcomes_df.filter(col("record_count").isNull()).drop("record_count")


def classify_fetches(outcomes_df: DataFrame) -> DataFrame:
    """Classify each fetch as ``ok``, ``empty``, ``fetch_failed`` (API error) or ``error``.

    If any page is invalid, all records in the fetch are withheld, since loading the rest would
    advance the cursor past a gap. The ``error`` column describes the first invalid page.
    """
    error_sql = "concat(coalesce('status ' || status, 'no reply'), ': ', message)"
    fetches_df = outcomes_df.groupBy(*FETCH_KEY).agg(
        expr("count(*) AS page_count"),
        expr("count_if(record_count IS NULL) AS bad_pages"),
        expr("bool_or(refused) AS refused"),
        expr("coalesce(sum(record_count), 0) AS records"),
        expr(
            f"min(if(record_count IS NULL, struct(page_no, {error_sql} AS text), NULL)) AS bad"
        ),
    )
    return fetches_df.selectExpr(
        *FETCH_KEY,
        """CASE WHEN refused THEN 'fetch_failed' WHEN bad_pages > 0 THEN 'error'
                WHEN records = 0 THEN 'empty' ELSE 'ok' END AS verdict""",
        "page_count",
        "bad_pages",
        "if(bad_pages > 0, 0, records) AS records_passed",
        "if(bad_pages > 0, records, 0) AS records_withheld",
        "bad.text AS error",
    )


def filter_valid_fetch_pages(pages_df: DataFrame) -> DataFrame:
    """Keep only pages from fetches in which every page is valid."""
    failed_fetches_df = (
        pages_df.filter(record_count().isNull()).select(*FETCH_KEY).distinct()
    )
    return join_null_safe(
        pages_df, materialize(failed_fetches_df), FETCH_KEY, "left_anti"
    )


def deduplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id``, shuffling only the bodies of duplicated pages."""
    counts_df = pages_df.groupBy("page_id").count()
    duplicate_ids_df = materialize(counts_df.filter(col("count") > 1).select("page_id"))
    duplicates_df = pages_df.join(duplicate_ids_df, "page_id", "left_semi")
    return pages_df.join(duplicate_ids_df, "page_id", "left_anti").union(
        duplicates_df.dropDuplicates(["page_id"])
    )


def explode_records(pages_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Explode valid pages into one row per record, for all feeds in a single pass.

    Keeps all page columns except ``body``. Adds ``position``, ``time_ms`` (null if missing or not
    an integer), ``finished`` (false for a candle still open when fetched) and ``texts``, the raw
    values, which ``to_typed_rows`` parses after the records have been filtered.
    """

    def is_finished_sql(feed: Feed) -> str:
        if feed.closes_at is None:
            return "true"
        return (
            f"coalesce({record_value_sql(feed, feed.closes_at)} <= fetched_at, false)"
        )

    metadata_cols = [column for column in pages_df.columns if column != "body"]
    records = posexplode(_per_feed_sql(feeds, _record_texts_sql)).alias(
        "position", "texts"
    )
    return pages_df.select(*metadata_cols, records).withColumns(
        {
            "time_ms": _per_feed_sql(
                feeds, lambda feed: record_value_sql(feed, feed.time)
            ),
            "finished": _per_feed_sql(feeds, is_finished_sql),
        }
    )


def record_value_sql(feed: Feed, column: str) -> str:
    """Build SQL that parses a feed column from ``texts``, giving null if missing or non-numeric."""
    sql_type, index = _get_type_and_index(feed, column)
    return parse_number_sql(f"get(texts, {index})", sql_type)


def with_numeric_columns(records_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Replace ``texts`` with numeric columns, which are much cheaper to write and read back."""
    numeric_cols = {
        _numeric_column_name(feed, column): expr(record_value_sql(feed, column))
        for feed in feeds
        for column in feed.values
    }
    return records_df.withColumns(numeric_cols).drop("texts")


def record_times(feeds: Sequence[Feed]) -> Column:
    """Return a valid page's record timestamps as an array, for page-level summaries."""

    def build_timestamps_sql(feed: Feed) -> str:
        return f"transform({_record_texts_sql(feed)}, texts -> {record_value_sql(feed, feed.time)})"

    return _per_feed_sql(feeds, build_timestamps_sql)


def to_typed_rows(records_df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Project a feed's records, with ``texts`` or from ``with_numeric_columns``, to its schema."""
    value_sql = (
        record_value_sql if "texts" in records_df.columns else _numeric_column_name
    )
    return records_df.filter(col("endpoint") == feed.endpoint).selectExpr(
        *feed.series_columns,
        f"time_ms AS `{feed.time}`",
        *[f"{value_sql(feed, column)} AS `{column}`" for column in feed.values],
        *extra_cols,
    )


def _get_type_and_index(feed: Feed, column: str) -> tuple[str, int]:
    """Return a column's SQL type and its index in a record's ``texts``."""
    index = [field.name for field in feed.fields].index(column)
    field = feed.fields[index]
    return field.sql_type, field.slot if feed.positional else index


def _numeric_column_name(feed: Feed, column: str) -> str:
    sql_type, index = _get_type_and_index(feed, column)
    return f"{sql_type}_{index}"


def _record_texts_sql(feed: Feed) -> str:
    # Read values as strings first, because the exchange quotes some numbers and not others.
    if feed.positional:
        return json_elements_sql("body", "array<string>")
    field_names = [f"`{field.source_name}`" for field in feed.fields]
    fields_ddl = ", ".join(f"{name}: string" for name in field_names)
    values_sql = ", ".join(f"record.{name}" for name in field_names)
    records_sql = json_elements_sql("body", f"struct<{fields_ddl}>")
    return f"transform({records_sql}, record -> array({values_sql}))"


def _per_feed_sql(feeds: Sequence[Feed], build_sql: Callable[[Feed], str]) -> Column:
    """Evaluate only the SQL for each row's feed. Feeds with identical SQL share a CASE branch."""
    endpoints_by_sql = defaultdict(list)
    for feed in feeds:
        endpoints_by_sql[build_sql(feed)].append(f"'{feed.endpoint}'")
    cases = [
        f"WHEN endpoint IN ({', '.join(endpoints)}) THEN {sql}"
        for sql, endpoints in endpoints_by_sql.items()
    ]
    return expr(f"CASE {' '.join(cases)} END")
