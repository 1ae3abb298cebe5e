"""Builders for synthetic API responses and table rows."""

import itertools
import json
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perplake.feeds import FUNDING, KLINES, Feed
from perplake.functions.times import HOUR_MS, epoch_ms
from perplake.sources.replies import PAGE_SCHEMA

START = epoch_ms("2024-01-01")

_page_ids = itertools.count(1)


def hour(offset: int) -> int:
    return START + offset * HOUR_MS


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    names = struct.names
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_row(
    feed: Feed, symbol: str, time: int, value: float | None = 1.0, **overrides
) -> dict:
    """Build a table row with the feed's main value column set to ``value``."""
    defaults = {"symbol": symbol, "period": "1h", "close_time": time + HOUR_MS - 1}
    return defaults | {feed.time: time, feed.main_value: value} | overrides


def record(feed: Feed, time: int, value: float | None = 1.0) -> list | dict:
    """Build a record in the exchange's API format, using ``value`` for its decimal fields."""
    text = None if value is None else str(value)
    if feed.positional:
        return [
            time,
            text,
            text,
            text,
            text,
            "10",
            time + HOUR_MS - 1,
            "10",
            3,
            "4",
            "4",
            "0",
        ]
    return {field.source_name: text for field in feed.fields} | {
        feed.fields[0].source_name: time
    }


def make_page(
    symbol: str, values: dict | list, feed: Feed = KLINES, **overrides
) -> dict:
    """Build a successful response page with one record per (hour, value) pair."""
    pairs = values.items() if isinstance(values, dict) else values
    return {
        "page_id": next(_page_ids),
        "run_id": 1,
        "collector_id": 1,
        "endpoint": feed.endpoint,
        "symbol": symbol,
        "period": None if feed == FUNDING else "1h",
        "page_no": 1,
        "fetched_at": hour(10_000),
        "status": 200,
        "body": json.dumps(
            [record(feed, hour(offset), value) for offset, value in pairs]
        ),
    } | overrides


def pages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, PAGE_SCHEMA, list(rows))


def list_data_files(root: Path | str, pattern: str = "*") -> set[Path]:
    """Return the Parquet files for symbols matching ``pattern``. Rewritten files get new names."""
    return set(Path(root).glob(f"**/symbol={pattern}/**/*.parquet"))
