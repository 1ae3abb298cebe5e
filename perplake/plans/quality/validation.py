"""Row-level validation rules for candles and snapshots, and a quarantine for invalid rows.

A null, NaN or infinite value violates ``missing_value`` and is excluded from every comparison,
so that a single bad value is not reported under multiple rules.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    size,
    when,
)

from perplake.feeds import KLINES, OPEN_INTEREST, SERIES_KEYS, Feed, Tables
from perplake.folders import materialize
from perplake.functions.columns import any_of
from perplake.functions.numbers import finite_or_null
from perplake.functions.times import floor_time, period_width
from perplake.operators.frames import union_feed_tables, union_all

# Shares are published to four decimals, so their sums and ratios need a rounding tolerance.
SHARE_TOLERANCE = 0.00025

_OPTIONAL_VALUES = {"cmccirculatingsupply"}


def check_candles(candles: Tables) -> DataFrame:
    """Return all candles with a ``rules`` array listing the rules each row violates."""
    return _apply_rules(candles, _candle_rules)


def check_snapshots(snapshots: Tables) -> DataFrame:
    """Return all snapshots with a ``rules`` array listing the rules each row violates."""
    checked_rows = _apply_rules(snapshots, _snapshot_rules)
    bucket_key = [*SERIES_KEYS, "bucket"]
    bucketed_rows = checked_rows.withColumn(
        "bucket", floor_time("timestamp", period_width())
    )

    # Only a row timestamped after its bucket start can be an extra reading, so the rest need no shuffle.
    is_late = coalesce(col("timestamp") > col("bucket"), lit(False))
    late_rows = materialize(bucketed_rows.filter(is_late))
    first_timestamps = (
        bucketed_rows.join(
            late_rows.select(*bucket_key).distinct(), bucket_key, "left_semi"
        )
        .groupBy(*bucket_key)
        .agg(F.min("timestamp").alias("first_time"))
    )
    violations = _violated_rule_names(
        {"extra_reading": col("timestamp") > col("first_time")}
    )
    rechecked_rows = late_rows.join(first_timestamps, bucket_key).withColumn(
        "rules", concat("rules", violations)
    )
    return union_all([bucketed_rows.filter(~is_late), rechecked_rows]).select(
        *checked_rows.columns
    )


def quarantine(checked_rows: DataFrame, path: str) -> DataFrame:
    """Write rows to the ``verdict=sound`` and ``verdict=quarantined`` partitions of a new ``path``.

    Both are written in one pass, so they add up to the input. Returns the persisted quarantined rows.
    """
    verdict = when(size("rules") > 0, "quarantined").otherwise("sound")
    classified_rows = checked_rows.withColumn("verdict", verdict)
    classified_rows.write.partitionBy("verdict", "endpoint").parquet(path)
    written_rows = checked_rows.sparkSession.read.schema(
        classified_rows.schema
    ).parquet(path)
    return written_rows.filter(col("verdict") == "quarantined").drop("verdict")


def explode_violations(checked_rows: DataFrame, time_col: str) -> DataFrame:
    """Explode the ``rules`` array into one row per violation."""
    return checked_rows.select(*SERIES_KEYS, time_col, explode("rules").alias("rule"))


def _apply_rules(
    tables: Tables, build_rules: Callable[[Feed], Mapping[str, Column]]
) -> DataFrame:
    return union_feed_tables(
        {
            feed: df.withColumn("rules", _violated_rule_names(build_rules(feed)))
            for feed, df in tables.items()
        }
    )


def _violated_rule_names(rules: Mapping[str, Column]) -> Column:
    names = [
        when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    ]
    return array_remove(array(*names), "")


def _common_rules(values: Mapping[str, Column]) -> dict[str, Column]:
    required_cols = [
        column for name, column in values.items() if name not in _OPTIONAL_VALUES
    ]
    return {
        "missing_value": any_of(column.isNull() for column in required_cols),
        "unknown_period": period_width().isNull(),
    }


def _candle_rules(feed: Feed) -> dict[str, Column]:
    values = {name: finite_or_null(name) for name in feed.values}
    prices = [values[name] for name in ("open", "high", "low", "close")]
    open_time = col("open_time")
    width = period_width()
    rules = _common_rules(values) | {
        "price_not_positive": least(*prices) <= 0,
        "bad_range": (values["high"] < greatest(*prices))
        | (values["low"] > least(*prices)),
        "bad_time": (floor_time(open_time, width) != open_time)
        | (col("close_time") != open_time + width - 1),
    }
    if feed == KLINES:
        amount_cols = (
            "num_trades",
            "volume",
            "quote_volume",
            "taker_buy_base",
            "taker_buy_quote",
        )
        rules["negative_amount"] = any_of(values[name] < 0 for name in amount_cols)
        rules["taker_exceeds_volume"] = any_of(
            values[taker_col] > values[total_col]
            for taker_col, total_col in (
                ("taker_buy_base", "volume"),
                ("taker_buy_quote", "quote_volume"),
            )
        )
    return rules


def _snapshot_rules(feed: Feed) -> dict[str, Column]:
    values = {name: finite_or_null(name) for name in feed.values}
    rules = _common_rules(values)
    rules["off_grid"] = floor_time(feed.time, period_width()) != col(feed.time)
    if feed == OPEN_INTEREST:
        min_value = least(values["sumopeninterest"], values["sumopeninterestvalue"])
        return rules | {"not_positive": min_value <= 0}
    long_share = values["longaccount"]
    short_share = values["shortaccount"]
    return rules | {
        "share_range": ~long_share.between(0, 1) | ~short_share.between(0, 1),
        "share_sum": F.abs(long_share + short_share - 1) > SHARE_TOLERANCE,
        "ratio_mismatch": F.abs(values["longshortratio"] * short_share - long_share)
        > SHARE_TOLERANCE,
    }
