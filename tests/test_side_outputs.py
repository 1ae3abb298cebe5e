"""Tests for the side output tables that some queries write in addition to their result."""

import pytest

from perplake.feeds import CANDLE_FEEDS, SERIES_KEYS, SNAPSHOT_FEEDS
from perplake.operators.frames import union_feed_tables
from perplake.plans.ingest.queries import bad_page_report, failed_fetch_gate
from perplake.plans.quality.queries import candle_validation, snapshot_validation
from perplake.sources.data_folder import DataFolder
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "query, feeds",
    [(candle_validation, CANDLE_FEEDS), (snapshot_validation, SNAPSHOT_FEEDS)],
)
def test_valid_and_quarantined_rows_reconcile_with_input(
    spark, odd_dir, tmp_path, query, feeds
):
    violations_df = query(spark, odd_dir, quarantine_path=f"{tmp_path}/checked")
    output_df = spark.read.parquet(f"{tmp_path}/checked")
    input_df = union_feed_tables(DataFolder(spark, odd_dir).tables(feeds))
    assert_same_rows(
        collect_sorted_rows(output_df.select(*input_df.columns)),
        collect_sorted_rows(input_df),
    )
    key_columns = [*SERIES_KEYS, feeds[0].time]
    quarantined_keys = collect_sorted_rows(
        output_df.filter("verdict = 'quarantined'").select(*key_columns)
    )
    assert quarantined_keys and quarantined_keys == collect_sorted_rows(
        violations_df.select(*key_columns).distinct()
    )


def test_bad_pages_are_written_to_report_path(spark, odd_dir, tmp_path):
    failed_fetch_gate(spark, odd_dir, report_path=f"{tmp_path}/bad")
    report_df = spark.read.parquet(f"{tmp_path}/bad")
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        bad_page_report(spark, odd_dir)
    )
