import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from perplake.operators.bars import bars_from_trades
from perplake.operators.components import connected_components
from perplake.operators.correlation import find_correlated_pairs
from perplake.operators.huber import fit_huber_regression
from perplake.operators.latest import top_n_per_key, keep_latest_per_key, upsert
from perplake.operators.scans import BLOCK_MS
from perplake.operators.sketches import heavy_hitters
from perplake.sources.trades import TRADE_SCHEMA
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows

VERSIONED_SCHEMA = "key string, version bigint, value double"


def test_keep_latest_per_key_returns_entire_latest_row(spark):
    rows = [
        ("a", 1, 5.0),
        ("a", 2, None),
        ("a", None, 9.0),
        (None, 1, 1.0),
        (None, 1, 1.0),
    ]
    latest_df = keep_latest_per_key(
        make_df(spark, VERSIONED_SCHEMA, rows).repartition(3), ["key"], ["version"]
    )
    assert_same_rows(collect_sorted_rows(latest_df), [("a", 2, None), (None, 1, 1.0)])


def test_top_n_per_key_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(10_000).selectExpr("id", "id % 2 AS key")
    top_n_per_key(df, ["key"], ["id"], 500).explain()
    assert "500, Partial" in capsys.readouterr().out


def test_upsert_labels_change_types_and_keeps_newer_rows(spark):
    stored_rows = [
        ("kept", 1, 1.0),
        ("same", 1, None),
        ("revised", None, 1.0),
        ("newer", 9, 1.0),
    ]
    incoming_rows = [
        ("same", 1, None),
        ("revised", 1, None),
        ("newer", 2, 2.0),
        ("added", 1, 2.0),
    ]
    input_dfs = [
        make_df(spark, VERSIONED_SCHEMA, rows) for rows in (stored_rows, incoming_rows)
    ]
    assert collect_sorted_rows(
        upsert(*input_dfs, ["key"], version=["version"], change="change")
    ) == [
        ("added", 1, 2.0, "insert"),
        ("kept", 1, 1.0, None),
        ("newer", 9, 1.0, None),
        ("revised", 1, None, "update"),
        ("same", 1, None, None),
    ]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain_nodes = random.Random(2).sample(range(100, 160), 60)
    star_edges = [(9, leaf) for leaf in range(3, 9)]
    edges = [*itertools.pairwise(chain_nodes), *star_edges, (1, 2), (2, 1), (0, 0)]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    expected = [
        (node, min(nodes))
        for nodes in (chain_nodes, range(3, 10), (1, 2))
        for node in nodes
    ]
    assert_same_rows(collect_sorted_rows(components_df), expected)


@pytest.mark.parametrize("group_size", [4, 1024])
def test_correlated_pairs_match_pandas_pairwise_correlation(spark, group_size):
    rng = np.random.default_rng(3)
    times = np.concatenate([np.arange(2500), BLOCK_MS // 40 * np.arange(1, 200)])
    factors = rng.normal(size=(3, times.size))
    wide_pdf = pd.DataFrame(
        {
            f"s{n:02}": factors[n % 3] + rng.normal(0, n / 25, times.size)
            for n in range(30)
        },
        times,
    )
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.3)
    wide_pdf.iloc[:2500, 5:15] = np.nan
    wide_pdf["zero"], wide_pdf["flat"], wide_pdf["short"] = (
        0.0,
        0.1,
        wide_pdf["s00"].iloc[:60],
    )
    points = [(name, time, value) for (time, name), value in wide_pdf.stack().items()]

    pairs_df = find_correlated_pairs(
        make_df(spark, "name string, t bigint, v double", points),
        "name",
        "t",
        "v",
        min_shared=95,
        min_correlation=0.6,
        group_size=group_size,
    )
    corr_matrix = wide_pdf.corr(min_periods=95)
    expected = [
        (a, b, len(wide_pdf[[a, b]].dropna()), float(corr_matrix[a][b]))
        for a, b in itertools.combinations(sorted(wide_pdf), 2)
        if corr_matrix[a][b] >= 0.6
    ]
    assert len(expected) > 50
    assert_same_rows(collect_sorted_rows(pairs_df), expected)


def test_spanning_mode_connects_large_component_with_few_pairs(spark):
    points_df = spark.range(2000 * 100).selectExpr(
        "string(id div 100) AS name",
        "id % 100 * 3600000 AS t",
        "sin(id % 100) + rand(1) / 9 AS v",
    )
    options = {
        "min_shared": 100,
        "min_correlation": 0.6,
        "group_size": 1000,
        "spanning": True,
    }
    pairs_df = find_correlated_pairs(points_df, "name", "t", "v", **options)
    assert pairs_df.count() < 2 * 2000
    component_sizes_df = (
        connected_components(pairs_df, "left", "right").groupBy("component").count()
    )
    assert collect_sorted_rows(component_sizes_df) == [("0", 2000)]


def test_bars_respect_trade_order_for_extreme_ids_without_sorting(spark, capsys):
    min_id, max_id = -(2**63), 2**63 - 1
    ordered_trades = [
        (min_id, -300),
        (max_id, -300),
        (min_id, -299),
        (max_id - 1, -1),
        (max_id, -1),
    ]
    trade_rows = [
        (trade_id, "A", time, n + 1.0, 1.0, True, 0)
        for n, (trade_id, time) in enumerate(ordered_trades)
    ]
    bars_df = bars_from_trades(make_df(spark, TRADE_SCHEMA, trade_rows[::-1]), 300)
    assert collect_sorted_rows(bars_df.select("open_time", "open", "close")) == [
        (-300, 1.0, 5.0)
    ]
    bars_df.explain()
    assert "Sort" not in capsys.readouterr().out


def assert_huber_optimal(spark, samples, **options):
    points = [
        (key, t, x[t], y[t]) for key, (x, y) in samples.items() for t in range(len(x))
    ]
    points_df = make_df(spark, "key string, t int, x double, y double", points)
    fits = fit_huber_regression(
        points_df, "key", "x", "y", delta=0.01, **options
    ).collect()
    assert sorted(fit.key for fit in fits) == sorted(samples)
    for fit in fits:
        x, y = samples[fit.key]
        residual = y - fit.intercept - fit.slope * x
        clipped_residual = np.clip(residual, -0.01, 0.01)
        assert fit.n == len(x)
        loss = np.mean(clipped_residual * (residual - clipped_residual / 2))
        assert fit.loss == pytest.approx(loss, rel=1e-9, abs=1e-20)
        # The loss is convex, so a zero gradient implies a global minimum.
        assert (
            abs(clipped_residual.mean()) < 1e-8
            and abs((clipped_residual * x).mean()) <= 1e-8 * np.abs(x).max()
        )


def test_huber_fit_is_optimal_for_outliers_and_degenerate_inputs(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(0, 0.01, 50)
    samples = {
        f"{scale} {n}": (x, x + scale * rng.standard_cauchy(50))
        for scale in (1e-6, 0.01, 1.0, 30.0)
        for n in range(25)
    }
    samples |= {"exact": (x, 2 * x), "zero": (x, 0 * x), "one": (x[:1], x[:1] + 1)}
    samples["still market"] = (np.full(50, 0.003), 3 * x)
    assert_huber_optimal(spark, samples)


def test_huber_fits_long_series_and_raises_on_non_convergence(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 0.01, 3000)
    y = 1.3 * x + 0.004 * rng.standard_t(2, 3000)
    assert_huber_optimal(spark, {"hot": (x, y), "small": (x[:60], y[:60])})
    with pytest.raises(PythonException, match="did not converge"):
        assert_huber_optimal(spark, {"hurried": (x, y)}, max_steps=1)


def test_heavy_hitters_stay_within_error_bounds_with_many_rare_items(spark):
    items = (
        [f"rare{n}" for n in range(40_000)]
        + ["hot"] * 20_000
        + ["busy"] * 620
        + ["calm"] * 290
    )
    random.Random(6).shuffle(items)
    items_df = make_df(spark, "key int, item string", [(1, item) for item in items])
    result_rows = heavy_hitters(items_df, ["key"], "item", 0.01).collect()
    exact_counts = Counter(items)
    assert {row.item for row in result_rows} == {"hot", "busy"}
    assert all(
        abs(row.estimate - exact_counts[row.item]) <= 0.005 * row.total
        for row in result_rows
    )
