"""Numeric parsing, validation and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from perplake.functions.columns import ColumnOrName, all_of, as_column

# Valid numeric string formats. A plain cast would also accept "NaN", "1d" and "0x1p3".
NUMBER_PATTERNS = {
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "bigint": r"[+-]?[0-9]+",
}


def parse_number_sql(text_sql: str, sql_type: str) -> str:
    """Build SQL that parses a string expression as ``double`` or ``bigint``; null if invalid."""
    is_number = rf"{text_sql} RLIKE r'\A{NUMBER_PATTERNS[sql_type]}\z'"
    return f"if({is_number}, try_cast({text_sql} AS {sql_type}), NULL)"


def parse_number(text_sql: str, sql_type: str) -> Column:
    return expr(parse_number_sql(text_sql, sql_type))


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is null, NaN or infinite. Spark orders NaN above infinity."""
    return all_of(
        (value > -math.inf) & (value < math.inf) for value in map(as_column, values)
    )


def is_positive(*values: ColumnOrName) -> Column:
    """Check that every value is finite and greater than zero."""
    return all_of((value > 0) & (value < math.inf) for value in map(as_column, values))


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    return when(is_positive(value), as_column(value))


def clip(value: Column, limit: Column | float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def round_scaled(value: Column, decimals: int) -> Column:
    """Round half away from zero after scaling, so ties round consistently across SQL engines."""
    scale = float(10**decimals)
    return F.round(value * scale) / scale


def varies(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values.

    This aggregate is exact, unlike testing for a variance above 0.
    """
    return F.min(value) < F.max(value)
