"""Helpers for JSON payloads and symbol lists, which may be truncated, padded or malformed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    collect_list,
    concat,
    from_json,
    json_array_length,
    lit,
    regexp_replace,
    sort_array,
    split,
    to_json,
    transform,
    when,
)

from perplake.functions.columns import ColumnOrName, as_column

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Unicode whitespace, plus the four separator control characters that str.strip also removes.
_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"


def is_json(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one complete JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the string
    is wrapped in an object and followed by a sentinel field, which must parse successfully.
    Trailing object members would still pass that check, so the string is also wrapped in an array,
    where they are invalid.
    """
    return _parses_with_sentinel(text) & _is_alone(text)


def is_json_object(text: ColumnOrName) -> Column:
    return as_column(text).rlike(r"\A\s*\{") & is_json(text)


def json_array_size(text: ColumnOrName) -> Column:
    """Return the element count if the string is exactly one complete JSON array, otherwise null."""
    # Trailing members start with a comma and a key, so most strings can skip the extra parse.
    may_have_trailing_members = as_column(text).rlike(r'\]\s*+,\s*+"')
    is_valid = _parses_with_sentinel(text) & (
        ~may_have_trailing_members | _is_alone(text)
    )
    return when(is_valid, json_array_length(text))


def json_elements_sql(text_sql: str, element_type: str) -> str:
    """Build SQL that parses a JSON array, leaving empty entries in place of schema mismatches.

    A single mismatched element makes ``from_json`` return null for the whole array, so only those
    arrays fall back to per-element parsing.
    """
    raw_elements = f"from_json({text_sql}, 'array<string>')"
    fallback = (
        f"transform({raw_elements}, element -> from_json(element, '{element_type}'))"
    )
    return f"coalesce(from_json({text_sql}, 'array<{element_type}>'), {fallback})"


def json_string(text: ColumnOrName) -> Column:
    """Encode text as a quoted and escaped JSON string."""
    return to_json(as_column(text).cast("variant"))


def json_member(name: ColumnOrName, json_value: Column) -> Column:
    """Build a ``"name":value`` member for a JSON object whose values may have mixed types."""
    return concat(json_string(name), lit(":"), json_value)


def json_object(member: Column) -> Column:
    """Aggregate a group's ``json_member`` strings into one JSON object, in deterministic order."""
    return concat(lit("{"), array_join(sort_array(collect_list(member)), ","), lit("}"))


def parse_symbol_list(text: ColumnOrName) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty symbols."""
    stripped = transform(
        split(text, ","),
        lambda entry: regexp_replace(entry, rf"\A{_SPACE}+|{_SPACE}+\z", ""),
    )
    return array_distinct(array_remove(stripped, ""))


def _parses_with_sentinel(text: ColumnOrName) -> Column:
    wrapped = concat(lit('{"text":'), as_column(text), lit(',"whole":true}'))
    return from_json(wrapped, "whole boolean", _STRICT_JSON)["whole"].isNotNull()


def _is_alone(text: ColumnOrName) -> Column:
    return json_array_length(concat(lit("["), as_column(text), lit("]"))).eqNullSafe(1)
