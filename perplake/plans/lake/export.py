"""Export tables with the exchange's original field names, for consumers that expect them."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, concat_ws

from perplake.feeds import FEEDS, Feed, Tables
from perplake.functions.times import utc_year
from perplake.operators.frames import union_feed_tables
from perplake.session import map_in_parallel, task_count
from perplake.sources.catalog import create_database, create_external_table
from perplake.sources.objects import OBJECT_SCHEMA, write_objects
from perplake.sources.store import endpoint_path

# The ASCII characters that are percent-encoded in a folder or file name.
_UNSAFE_IN_PATH = re.compile(r"[^\w\-\x80-\U0010ffff]")


def export_with_source_names(tables: Tables, root: str) -> int:
    """Write one Parquet file per series and year, and return the file count.

    The output is partitioned by ``endpoint`` and ``symbol``. Feeds whose records are JSON objects
    keep ``symbol`` in the file as well as in its path, matching the source records. Spark's writer
    always drops partition columns, so tasks serialize the files with PyArrow instead.
    """
    feeds_by_endpoint = {feed.endpoint: feed for feed in tables}

    def encode_parquet(group: pa.Table) -> pa.Table:
        endpoint, symbol, segment = (group[name][0].as_py() for name in file_key)
        feed = feeds_by_endpoint[endpoint]
        series_cols = [
            name
            for name in feed.series_columns
            if name != "symbol" or not feed.positional
        ]
        columns = {name: group[name] for name in series_cols}
        columns |= {field.source_name: group[field.name] for field in feed.fields}
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table(columns).sort_by(feed.fields[0].source_name), buffer)
        key = f"endpoint={endpoint}/symbol={_escape_partition_value(symbol)}/part-{_escape_partition_value(segment)}.parquet"
        return pa.table(
            {"object_key": [key], "content": [buffer.getvalue().to_pybytes()]}
        )

    file_key = ["endpoint", "symbol", "segment"]
    combined = union_feed_tables(
        {
            feed: df.withColumn("segment", _file_segment(feed))
            for feed, df in tables.items()
        }
    )
    repartitioned = combined.repartition(
        task_count(combined.sparkSession), *map(col, file_key)
    )
    files = repartitioned.groupBy(*file_key).applyInArrow(encode_parquet, OBJECT_SCHEMA)
    return write_objects(files, root)


def register_exported_tables(spark: SparkSession, root: str, database: str) -> None:
    """Register a typed external table with lowercase column names for each exported feed."""

    def register_table(feed: Feed) -> None:
        table_name = f"{database}.{feed.table}"
        create_external_table(
            spark, table_name, endpoint_path(root, feed), feed.schema, ["symbol"]
        )

    create_database(spark, database, f"{root}/_meta/catalog")
    map_in_parallel(spark, register_table, FEEDS)


def _file_segment(feed: Feed) -> Column:
    """Return a row's period and year, e.g. ``1h-2024``, or ``2024`` if it has no period."""
    period_cols = [] if feed.period == "absent" else ["period"]
    return concat_ws("-", *period_cols, utc_year(feed.time).cast("string"))


def _escape_partition_value(value: str) -> str:
    escaped = _UNSAFE_IN_PATH.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return escaped or "__HIVE_DEFAULT_PARTITION__"
