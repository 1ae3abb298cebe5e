import json
import math
from datetime import date

import pytest
from pyspark.sql.functions import bit_or, col, expr, inline, lit

from perplake.feeds import Feed, Field
from perplake.functions.bitmaps import (
    bitmap_bit_mask,
    bitmap_to_runs,
    bitmap_word_start,
)
from perplake.functions.market import basis_rate, log_return, taker_ratio
from perplake.functions.numbers import (
    is_finite,
    is_positive,
    parse_number,
    round_scaled,
)
from perplake.functions.payloads import (
    json_array_size,
    json_elements_sql,
    json_string,
    parse_symbol_list,
)
from perplake.functions.times import (
    epoch_ms,
    floor_time,
    iso_utc,
    period_width,
    utc_day,
)
from tests.builders import make_df


def assert_column_mapping(spark, sql_type, column, expected):
    rows = (
        make_df(spark, f"x {sql_type}", [(value,) for value in expected])
        .select(column)
        .collect()
    )
    assert dict(zip(expected, [row[0] for row in rows], strict=True)) == expected


def test_parse_double_accepts_only_decimal_strings(spark):
    invalid = [
        "",
        "n/a",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        " 1",
        "1\n",
        "-",
        "٣",
        None,
    ]
    valid = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1.5E-3": 0.0015}
    assert_column_mapping(
        spark, "string", parse_number("x", "double"), valid | dict.fromkeys(invalid)
    )


def test_parse_bigint_accepts_only_64_bit_integer_strings(spark):
    expected = {"007": 7, "-3": -3, "1.0": None, "1e3": None, str(2**63): None}
    assert_column_mapping(spark, "string", parse_number("x", "bigint"), expected)


def test_numeric_predicates_reject_nan_and_infinity(spark):
    invalid = {math.nan: False, math.inf: False, -math.inf: False, None: None}
    assert_column_mapping(
        spark, "double", is_finite("x"), invalid | {0.0: True, -1.0: True}
    )
    assert_column_mapping(
        spark, "double", is_positive("x"), invalid | {0.0: False, 1e-300: True}
    )


def test_rounding_scales_first_and_breaks_ties_away_from_zero(spark):
    expected = {
        57 / 800: 0.0712,
        0.03125: 0.0313,
        -0.03125: -0.0313,
        math.inf: math.inf,
    }
    assert_column_mapping(spark, "double", round_scaled(col("x"), 4), expected)


def test_ratios_return_null_on_division_by_zero(spark):
    taker_col = taker_ratio("x", lit(10.0))
    basis_col = basis_rate(lit(101.0), "x")
    assert_column_mapping(
        spark, "double", taker_col, {4.0: 0.6667, 10.0: None, 12.0: -6.0}
    )
    assert_column_mapping(
        spark, "double", basis_col, {100.0: 0.01, 0.0: None, None: None}
    )
    assert_column_mapping(
        spark, "double", log_return("x", lit(1.0)), {1.0: 0.0, 0.0: None, -1.0: None}
    )


def test_timestamps_are_floored_in_utc(spark):
    assert_column_mapping(
        spark, "bigint", floor_time("x"), {3_600_004: 3_600_000, -1: -3_600_000}
    )
    days = {
        epoch_ms("2024-03-01"): date(2024, 3, 1),
        -1: date(1969, 12, 31),
        2**62: None,
    }
    assert_column_mapping(spark, "bigint", utc_day("x"), days)
    assert_column_mapping(
        spark, "string", period_width("x"), {"1d": 86_400_000, "1H": None, None: None}
    )
    assert iso_utc(1709776800123) == "2024-03-07T02:00:00.123000+00:00"
    assert epoch_ms("2024-03-07T03:00:00.123+01:00") == 1709776800123


def test_bitmaps_decode_to_contiguous_bucket_runs(spark):
    buckets = [-65, -64, -1, *range(64), 64, 66, 66, 67, 127]
    bucket_col = col("x")
    words = make_df(spark, "x bigint", [(x,) for x in buckets]).groupBy(
        bitmap_word_start(bucket_col).alias("word")
    )
    masks = words.agg(bit_or(bitmap_bit_mask(bucket_col)).alias("mask"))
    runs = masks.select(inline(bitmap_to_runs("word", "mask")))
    expected = [
        (-65, -65),
        (-64, -64),
        (-1, -1),
        (0, 63),
        (64, 64),
        (66, 67),
        (127, 127),
    ]
    assert sorted(map(tuple, runs.collect())) == expected


def test_json_array_size_requires_single_valid_array(spark):
    # Synthetic malformed response bodies.
    invalid = [
        "[1,",
        "[1] x",
        "[1][2]",
        "[1]]",
        "[1,]",
        "['a']",
        "[NaN]",
        "{}",
        "3",
        "",
        None,
    ]
    valid = {" [] \n": 0, '[1,[2,3],{"a":"]"},null]': 4}
    assert_column_mapping(
        spark, "string", json_array_size("x"), valid | dict.fromkeys(invalid)
    )


def test_mistyped_json_elements_become_null_and_keep_their_position(spark):
    elements = expr(json_elements_sql("x", "array<string>"))
    assert_column_mapping(
        spark,
        "string",
        elements,
        {'[[1,"2"],7,{},[3]]': [["1", "2"], None, None, ["3"]]},
    )


def test_parse_symbol_list_trims_unicode_whitespace(spark):
    expected = {"A, b ,\tA\n, ,C D,　007": ["A", "b", "C D", "007"], " , ": [], "": []}
    assert_column_mapping(spark, "string", parse_symbol_list("x"), expected)


def test_json_string_round_trips(spark):
    text = 'quote " backslash \\ line \n dash — 😀'
    assert json.loads(spark.range(1).select(json_string(lit(text))).first()[0]) == text


@pytest.mark.parametrize(
    "endpoint, fields",
    [
        ("feed", (Field("price"), Field("time", "bigint"))),
        ("feed", (Field("time", "bigint", slot=0), Field("price"))),
        ("feed", (Field("time", "bigint"), Field("size"))),
        ("../feed", (Field("time", "bigint"), Field("price"))),
    ],
)
def test_invalid_feed_definition_is_rejected(endpoint, fields):
    with pytest.raises(ValueError):
        Feed(endpoint, "table", fields, main_value="price")
