import pytest
from pyspark.sql.functions import col

from perplake.feeds import (
    FEEDS,
    FUNDING,
    INDEX_KLINES,
    KLINES,
    OPEN_INTEREST,
    PERIODIC_FEEDS,
)
from perplake.operators.latest import upsert
from perplake.plans.features import matrix, queries
from perplake.plans.features.serving import ServedMatrix
from perplake.sources.data_folder import DataFolder
from perplake.sources.store import CURSOR_SCHEMA
from tests.builders import list_data_files, make_df, hour, make_page, pages, make_row
from tests.comparison import collect_sorted_rows

# symbol, hour, close, index close, volume, taker buy volume. Open interest is missing AAA's hour 16.
HOURLY_ROWS = [
    ("AAA", 7, 101, 100, 10, 4),
    ("AAA", 8, 100.5, 100, 10, 5),
    ("AAA", 9, 99, 100, 10, 10),
    ("AAA", 16, 100, 100, 10, 5),
    ("AAA", 17, 100, 100, 857, 57),
    ("AAA", 24, 100, 0, 0, 0),
    ("AAA", 9000, 100, 100, 10, 5),
    ("BBB", 9, 50, 40, 8, 2),
]
SETTLEMENTS = {
    hour(0) + 2: 1e-4,
    hour(8) + 3: 2e-4,
    hour(16) + 5: -3e-4,
    hour(24) + 1: 4e-4,
}


def make_example_tables(spark, lacking=OPEN_INTEREST, settlements=SETTLEMENTS):
    rows_by_feed = {
        FUNDING: [
            make_row(FUNDING, "AAA", ts, rate) for ts, rate in settlements.items()
        ]
    }
    for feed in PERIODIC_FEEDS:
        rows_by_feed[feed] = [
            make_row(
                feed,
                symbol,
                hour(hour_index),
                index_close if feed == INDEX_KLINES else close,
            )
            | {"volume": volume, "taker_buy_base": taker_buy_volume}
            for symbol, hour_index, close, index_close, volume, taker_buy_volume in HOURLY_ROWS
            if (feed, hour_index) != (lacking, 16)
        ]
    return {feed: make_df(spark, feed.schema, rows_by_feed[feed]) for feed in FEEDS}


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("Initial Plan")[0]


@pytest.mark.parametrize("lacking", PERIODIC_FEEDS, ids=lambda feed: feed.table)
def test_hourly_matrix_matches_hand_calculated_values(spark, lacking):
    features = ["taker_ls_ratio", "basis_rate", "funding_rate"]
    assert collect_sorted_rows(
        matrix.hourly_matrix(make_example_tables(spark, lacking), features)
    ) == [
        ("AAA", hour(7), 0.6667, 0.01, None),
        ("AAA", hour(8), 1.0, 0.005, 0.0002),
        ("AAA", hour(9), None, -0.01, 0.0002),
        ("AAA", hour(17), 0.0712, 0.0, 0.0002),
        ("AAA", hour(24), None, None, 0.0004),
        ("AAA", hour(9000), 1.0, 0.0, 0.0004),
        ("BBB", hour(9), 0.3333, 0.25, None),
    ]


def test_last_settlement_is_forward_filled_even_from_dropped_hour(spark):
    rows = collect_sorted_rows(
        matrix.matrix_with_last_settlement(make_example_tables(spark))
    )
    assert [row[-2] for row in rows] == [
        0.0001,
        0.0002,
        0.0002,
        -0.0003,
        0.0004,
        0.0004,
        None,
    ]


def test_time_range_keeps_earlier_funding_and_excludes_later_hours(spark):
    tables = make_example_tables(spark)
    expected_df = matrix.hourly_matrix(tables).filter(
        col("ts").between(hour(9), hour(24))
    )
    assert collect_sorted_rows(
        matrix.matrix_between(tables, hour(9), hour(24) + 1)
    ) == collect_sorted_rows(expected_df)


def test_plan_scans_each_table_once_without_python_udfs(spark, sample_dir, capsys):
    plan = get_executed_plan(
        matrix.hourly_matrix(DataFolder(spark, sample_dir).tables()), capsys
    )
    assert plan.count("FileScan") == len(FEEDS)
    assert plan.count("EqualTo(period,1h)") == len(PERIODIC_FEEDS)
    assert not any(
        fragment in plan
        for fragment in ("Python", "SinglePartition", "Join", "quote_volume")
    )


def test_feature_subset_prunes_unused_columns(spark, sample_dir, capsys):
    close_df = matrix.hourly_matrix(DataFolder(spark, sample_dir).tables(), ["close"])
    plan = get_executed_plan(close_df, capsys)
    assert not any(
        column in plan for column in ("fundingrate", "longshortratio", "volume")
    )


def test_symbol_filter_is_pushed_down_to_every_scan(spark, sample_dir, capsys):
    tables = DataFolder(spark, sample_dir).tables()
    filtered_df = matrix.hourly_matrix(tables).filter("symbol = '007'")
    assert get_executed_plan(filtered_df, capsys).count("EqualTo(symbol,007)") == len(
        FEEDS
    )


def test_refresh_merges_changes_without_rewriting_other_partitions(spark, tmp_path):
    served_matrix = ServedMatrix(spark, f"{tmp_path}/matrix")
    served_matrix.build(make_example_tables(spark, lacking=KLINES))
    unaffected_files = {
        path
        for path in list_data_files(tmp_path)
        if "BBB" in str(path) or "year=2025" in str(path)
    }
    backfilled_tables = make_example_tables(spark, lacking=None)
    stale_df = make_df(
        spark, "symbol string, since bigint", [("AAA", hour(9)), ("BBB", hour(0))]
    )

    changes_df = served_matrix.refresh(backfilled_tables, stale_df).select(
        "ts", "funding_rate", "change"
    )
    assert collect_sorted_rows(changes_df) == [
        (hour(16), -0.0003, "insert"),
        (hour(17), -0.0003, "update"),
    ]
    assert collect_sorted_rows(served_matrix.read()) == collect_sorted_rows(
        matrix.hourly_matrix(backfilled_tables)
    )
    files = list_data_files(tmp_path)
    assert len(unaffected_files) == 2 and unaffected_files < files

    assert served_matrix.refresh(backfilled_tables, stale_df).isEmpty()
    assert list_data_files(tmp_path) == files


def test_refresh_limits_upsert_target_to_stale_rows(spark, tmp_path, monkeypatch):
    input_tables = {feed.table: df for feed, df in make_example_tables(spark).items()}
    input_tables["api_pages"] = pages(spark, make_page("AAA", {24: 7.0}))
    input_tables["series_cursors"] = make_df(
        spark, CURSOR_SCHEMA, [("AAA", "1h", "klines", 0, 0, "")]
    )
    for name, df in input_tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    upsert_targets = []

    def upsert_spy(target_df, *args):
        upsert_targets.append(target_df)
        return upsert(target_df, *args)

    monkeypatch.setattr("perplake.plans.ingest.loader.upsert", upsert_spy)
    changes_df = queries.feature_matrix_refresh(spark, str(tmp_path))
    assert collect_sorted_rows(changes_df.select("ts", "close", "change")) == [
        (hour(24), 7.0, "update")
    ]
    candles_df = upsert_targets[FEEDS.index(KLINES)].select("symbol", "open_time")
    assert collect_sorted_rows(candles_df) == [("AAA", hour(24)), ("AAA", hour(9000))]
