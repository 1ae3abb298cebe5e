"""Check the error bounds of approximate queries against exact counts."""

import numpy as np

from perplake.plans.features.duckdb_sql import PRICED_TRADES
from perplake.plans.market import queries
from perplake.plans.market.duckdb_sql import RATIO_VALUES
from tests.comparison import connect, collect_sorted_rows


def assert_percentiles(estimates, groups, percentiles, rank_error):
    """Assert that each estimated percentile is within ``rank_error`` of its target rank.

    ``groups`` rows are ``(*key, values)``; ``estimates`` rows are ``(*key, percentile, n, value)``.
    """
    actual = {row[:-2]: row[-2:] for row in collect_sorted_rows(estimates)}
    assert len(actual) == len(groups) * len(percentiles) > 0
    for *key, values in groups:
        group_estimates = [actual[*key, percentile] for percentile in percentiles]
        assert group_estimates == sorted(group_estimates)
        for percentile, (n, value) in zip(percentiles, group_estimates, strict=True):
            assert n == len(values) and value in values
            assert (
                np.less(values, value).sum() <= (percentile / 100 + rank_error) * n + 1
            )
            assert (
                np.less_equal(values, value).sum()
                >= (percentile / 100 - rank_error) * n - 1
            )


def test_feature_quantiles(spark, data_dir):
    groups = connect(data_dir).sql(
        f"""SELECT feature, epoch_ms(ts)::DATE, list(value) FROM ({RATIO_VALUES})
            WHERE value IS NOT NULL GROUP BY ALL"""
    )
    estimates = queries.approx_feature_quantiles(spark, data_dir)
    assert_percentiles(estimates, groups.fetchall(), (1, 5, 25, 50, 75, 95, 99), 0.001)


def test_trade_size_quantiles(spark, data_dir):
    sizes_sql = (
        f"SELECT symbol, list(price * qty) FROM ({PRICED_TRADES}) GROUP BY symbol"
    )
    groups = connect(data_dir).sql(sizes_sql)
    estimates = queries.approx_trade_size_quantiles(spark, data_dir)
    assert_percentiles(estimates, groups.fetchall(), (50, 90, 99), 0.005)


def test_busiest_symbols(spark, data_dir):
    exact_counts = connect(data_dir).sql(
        """SELECT ts, symbol, count(*), sum(count(*)) OVER (PARTITION BY ts)
           FROM (SELECT trade_time // 3600000 * 3600000 AS ts, symbol FROM trades) GROUP BY 1, 2"""
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_busiest_symbols(spark, data_dir))
    }
    for ts, symbol, count, total in exact_counts.fetchall():
        if (ts, symbol) in actual:
            estimate, hourly_total = actual.pop((ts, symbol))
            assert (
                hourly_total == total
                and abs(estimate - count) <= 0.005 * total <= count
            )
        else:
            assert count < 0.01 * total
    assert not actual
