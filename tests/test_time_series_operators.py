"""Test block-wise operators against plain Python implementations on series spanning many blocks."""

import random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from perplake.operators.decay import decayed_sums
from perplake.operators.nearby import with_bounded_windows, value_at_offset
from perplake.operators.scans import (
    BLOCK_MS,
    asof_join,
    label_runs,
    last_known,
    running_count,
    running_max,
    running_sum,
    scan,
    scan_by_range,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows

SCHEMA = "key string, time bigint, value bigint"
STEP_MS = BLOCK_MS // 4

series = st.dictionaries(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.integers(-12, 30).map(lambda step: step * STEP_MS),
    ),
    st.none() | st.integers(-9, 9),
    min_size=20,
).map(lambda points: [(*key_and_time, value) for key_and_time, value in points.items()])


def earlier_values(rows, key, time):
    history = sorted((t, value) for k, t, value in rows if k == key and t <= time)
    return [value for _, value in history if value is not None]


@pytest.mark.parametrize("inclusive", [True, False])
@given(rows=series)
@example(rows=[])
def test_scan_aggregates_full_history_per_key(spark, inclusive, rows):
    agg_funcs = {"sum": running_sum, "max": running_max, "last": last_known}
    columns = {name: agg_func("value") for name, agg_func in agg_funcs.items()}
    scanned_df = scan(
        make_df(spark, SCHEMA, rows), ["key"], ["time"], columns, inclusive=inclusive
    )

    def aggregate(values):
        return (sum(values), max(values), values[-1]) if values else (None, None, None)

    expected = [
        (*row, *aggregate(earlier_values(rows, row[0], row[1] - (not inclusive))))
        for row in rows
    ]
    assert_same_rows(collect_sorted_rows(scanned_df), expected)


def test_scan_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(600_000).selectExpr(
        "'hot' AS key", "id * 3600000 AS time", "hash(id) value"
    )
    scanned_df = scan(
        skewed_df,
        ["key"],
        ["time"],
        {"n": running_count(), "sum": running_sum("value")},
    )
    has_expected_count = col("n") == col("time") / 3600000 + 1
    by_partition = scanned_df.groupBy(spark_partition_id())
    partition_stats = by_partition.agg(
        count_if(has_expected_count), F.max("sum")
    ).collect()
    assert sum(row[1] for row in partition_stats) == 600_000
    assert max(row[1] for row in partition_stats) < 200_000


def test_scan_by_range_ranks_exactly_with_many_ties(spark):
    rows = [("hot" if n % 3 else f"k{n % 7}", n, n % 2) for n in range(3000)]
    df = make_df(spark, SCHEMA, rows)
    ranked_df = scan_by_range(df, ["key"], ["value", "time"], {"n": running_count()})
    expected = []
    for key in {row[0] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == key), key=lambda r: (r[2], r[1])
        )
        expected += [(*row, rank) for rank, row in enumerate(group_rows, start=1)]
    assert_same_rows(collect_sorted_rows(ranked_df), expected)


@given(left=series, right=series)
def test_asof_join_returns_entire_latest_right_row(spark, left, right):
    right_df = make_df(spark, "key string, since bigint, offer bigint", right)
    joined_df = asof_join(
        make_df(spark, SCHEMA, left), right_df, ["key"], "time", "since"
    )

    def find_latest_match(key, time):
        return max(
            (row[1:] for row in right if row[0] == key and row[1] <= time),
            default=(None, None),
        )

    expected = [
        (key, time, value, *find_latest_match(key, time)) for key, time, value in left
    ]
    assert_same_rows(collect_sorted_rows(joined_df), expected)


def test_runs_continue_across_blocks_and_end_at_gaps(spark):
    rows = [("a", step * STEP_MS, 0) for step in [*range(-2, 11), 12, *range(30, 36)]]
    by_run = label_runs(make_df(spark, SCHEMA, rows), ["key"], "time", STEP_MS).groupBy(
        "run"
    )
    spans_df = by_run.agg(F.min("time") / STEP_MS, count("*")).drop("run")
    assert sorted(collect_sorted_rows(spans_df)) == [(-2, 13), (12, 1), (30, 6)]


@given(rows=series)
def test_bounded_windows_span_block_boundaries(spark, rows):
    def build_columns(window):
        trailing_count = count("*").over(window.rangeBetween(-2 * STEP_MS, 0))
        return {
            "next": value_at_offset("value", window, STEP_MS),
            "trailing": trailing_count,
        }

    points_df = make_df(spark, SCHEMA, rows)
    result_df = with_bounded_windows(
        points_df, ["key"], "time", build_columns, back_ms=2 * STEP_MS, ahead_ms=STEP_MS
    )
    values = {(key, time): value for key, time, value in rows}
    expected = [
        (
            k,
            t,
            value,
            values.get((k, t + STEP_MS)),
            sum((k, t - n * STEP_MS) in values for n in range(3)),
        )
        for k, t, value in rows
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("inclusive", [True, False])
def test_decayed_sums_match_recurrence(spark, inclusive):
    rng, decays = random.Random(1), (0.05, 0.5, 0.999)
    rows, expected = [], []
    for key, length in (("long", 3000), ("single", 1)):
        sums = [0.0] * len(decays)
        for step in range(1, length + 1):
            term = 1e12 if step == 70 else rng.choice([0.0, rng.random()])
            previous_sums, sums = sums, [
                decay * acc + term for decay, acc in zip(decays, sums, strict=True)
            ]
            rows.append((key, step, term))
            expected.append((key, step, term, *(sums if inclusive else previous_sums)))
    terms = {f"sum_{index}": (col("term"), decay) for index, decay in enumerate(decays)}
    steps_df = make_df(spark, "key string, step bigint, term double", rows)
    result_df = decayed_sums(steps_df, ["key"], "step", terms, inclusive=inclusive)
    assert_same_rows(collect_sorted_rows(result_df), expected)
