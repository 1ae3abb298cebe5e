"""Tests for how much data RecordedSource reads per request, using synthetic records."""

import pyarrow.parquet as pq

from perplake.sources import recorded
from perplake.sources.paging import PageRequest
from tests.builders import make_df


def make_recorded_source(spark, output_dir, symbols, timestamps):
    rows = [
        ("klines", symbol, "1h", ts, f"[{ts}]")
        for symbol in symbols
        for ts in timestamps
    ]
    records_df = make_df(spark, recorded.RECORD_SCHEMA, rows)
    return recorded.RecordedSource.write(records_df, f"file:{output_dir}")


def test_short_series_are_stored_in_files_with_bounded_row_count(spark, tmp_path):
    source = make_recorded_source(
        spark, tmp_path, [f"S{index}" for index in range(1000)], range(10)
    )
    assert (
        source(PageRequest("klines", "S7", "1h", 3, 500, end_time=4)).body
        == "[[3],[4]]"
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.glob("*/*.parquet"))
        < 1000
    )


def test_long_series_read_prunes_files_by_time_range_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recorded, "_RECORDS_PER_FILE", 10)
    source = make_recorded_source(spark, tmp_path, ["A"], range(150))
    decoded_row_counts = []
    original_matching = recorded._matching

    def matching_spy(rows, request):
        decoded_row_counts.append(len(rows))
        return original_matching(rows, request)

    monkeypatch.setattr(recorded, "_matching", matching_spy)
    body = source(PageRequest("klines", "A", "1h", 89, 500, end_time=110)).body
    assert body == f"[{','.join(f'[{ts}]' for ts in range(89, 111))}]"
    assert decoded_row_counts == [10] * 4
