import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from perplake import folders
from perplake.feeds import FUNDING, KLINES
from perplake.functions.times import utc_year
from perplake.sources import table
from perplake.sources.catalog import generate_database_name
from perplake.sources.data_folder import DataFolder
from perplake.sources.store import MarketStore
from tests.builders import list_data_files, make_df, hour, make_row
from tests.comparison import collect_sorted_rows

LOADED_SCHEMA = "endpoint string, symbol string, period string, time_ms bigint"
STORED_ROWS = [
    ("007", hour(-1), 1.0),
    ("007", hour(1), 1.0),
    ("007", hour(2), 1.0),
    ("7", hour(1), 1.0),
]


def candles(spark, rows, **overrides):
    return {
        KLINES: make_df(
            spark, KLINES.schema, [make_row(KLINES, *row, **overrides) for row in rows]
        )
    }


def collect_hourly_closes(df):
    return collect_sorted_rows(
        df.filter("period = '1h'").select("symbol", "open_time", "close")
    )


def corrupt_files(files):
    for path in files:
        path.write_bytes(b"made-up damage")


@pytest.fixture
def store(spark, tmp_path):
    store = MarketStore(spark, f"{tmp_path}/store", [KLINES, FUNDING])
    store.replace(candles(spark, STORED_ROWS[::-1]))
    return store


def test_missing_table_is_empty_and_corrupt_table_raises(store):
    assert store.read(FUNDING).isEmpty() and store.cursors().isEmpty()
    corrupt_files(list_data_files(store.root))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read(KLINES).collect()


def test_upsert_rewrites_only_changed_partitions(spark, store):
    store.upsert(candles(spark, [("007", hour(4), 4.0)], period="4h"))
    files_before = list_data_files(store.root)
    store.upsert(
        candles(spark, [("007", hour(2), None), ("007", hour(0), 3.0), STORED_ROWS[3]])
    )

    (rewritten_file,) = list_data_files(store.root) - files_before
    assert [path.parent for path in files_before - list_data_files(store.root)] == [
        rewritten_file.parent
    ]
    assert rewritten_file.match("endpoint=klines/symbol=007/period=1h/year=2024/*")
    file_data = pq.ParquetFile(rewritten_file).read(["open_time", "close"]).to_pydict()
    assert file_data == {
        "open_time": [hour(0), hour(1), hour(2)],
        "close": [3.0, 1.0, None],
    }


def test_replace_writes_one_time_sorted_file_per_partition(spark, odd_dir, tmp_path):
    store = MarketStore(spark, str(tmp_path), [KLINES])
    klines_df = DataFolder(spark, odd_dir).table(KLINES)
    by_partition = klines_df.groupBy("symbol", "period", utc_year("open_time"))
    expected = sorted(
        sorted(row[-1])
        for row in by_partition.agg({"open_time": "collect_list"}).collect()
    )
    for _write in ("first", "replacing"):
        store.replace({KLINES: klines_df})
        files = [
            pq.ParquetFile(path).read().to_pydict()
            for path in list_data_files(tmp_path)
        ]
        assert len(files) > 10
        assert sorted(file["open_time"] for file in files) == expected


def test_append_avoids_rewriting_files_and_listing_other_symbols(spark, store):
    store.replace(
        candles(spark, [("007", hour(offset), 1.0) for offset in range(8760)])
    )
    # Add an invalid partition layout so that any scan listing it fails.
    invalid_file = Path(store.root, "endpoint=klines/symbol=7/odd=1/stray.parquet")
    invalid_file.parent.mkdir()
    corrupt_files([invalid_file])
    files_before = list_data_files(store.root)
    store.upsert(
        candles(spark, [("007", hour(8760 + offset), 2.0) for offset in range(24)])
    )
    (new_file,) = list_data_files(store.root) - files_before
    assert (
        files_before < list_data_files(store.root)
        and pq.ParquetFile(new_file).metadata.num_rows == 24
    )
    store.upsert(candles(spark, [("007", hour(5), 2.0)]))
    filtered_df = store.read(
        KLINES, symbols=make_df(spark, "symbol string", [("007",)])
    )
    assert filtered_df.filter("close = 2").count() == 25


def test_upsert_handles_appends_and_merges_in_one_batch(spark, store):
    store.replace(candles(spark, [(f"S{n}", hour(1), 1.0) for n in range(20)]))
    store.upsert(
        candles(spark, [(f"S{n}", hour(1 + (n % 7 > 0)), 2.0) for n in range(20)])
    )
    counts_df = store.read(KLINES).filter("symbol LIKE 'S%'").groupBy("close").count()
    assert collect_sorted_rows(counts_df) == [(1.0, 17), (2.0, 20)]


def test_replace_drops_all_years_of_series_and_preserves_other_periods(spark, store):
    store.upsert(candles(spark, [("007", hour(-4), 4.0)], period="4h"))
    other_files = {
        path
        for path in list_data_files(store.root)
        if not path.match("*=007/period=1h/*/*")
    }
    store.replace(candles(spark, [("007", hour(5), 5.0)]))
    assert collect_hourly_closes(store.read(KLINES)) == [
        ("007", hour(5), 5.0),
        STORED_ROWS[3],
    ]
    assert len(other_files) == 2 and other_files < list_data_files(store.root)


def test_recover_completes_interrupted_replace(spark, store, monkeypatch):
    def failing_move(*_args):
        raise OSError("made-up crash before the old years are set aside")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders.Folder, "move", failing_move)
        store.replace(candles(spark, [("007", hour(5), 5.0)]))
    store.recover()
    assert collect_hourly_closes(store.read(KLINES)) == [
        ("007", hour(5), 5.0),
        STORED_ROWS[3],
    ]


def test_compaction_merges_only_fragmented_partitions_and_recovers_from_crash(
    spark, store, monkeypatch
):
    def delete_partition_then_crash(*_args):
        shutil.rmtree(f"{store.root}/endpoint=klines/symbol=007/period=1h/year=2024")
        raise OSError(
            "made-up crash between removing the old folder and moving in the new"
        )

    for offset in (3, 4):
        store.upsert(
            candles(spark, [("007", hour(offset), None), ("", hour(offset), 2.0)])
        )
    rows_before = collect_sorted_rows(store.read(KLINES))
    files_before = list_data_files(store.root)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table.KeyedTable, "_save", delete_partition_then_crash)
        store.compact()
    store.compact()
    files_after = list_data_files(store.root)
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        7,
        4,
        2,
    )
    assert collect_sorted_rows(store.read(KLINES)) == rows_before
    store.compact()
    assert list_data_files(store.root) == files_after


def test_upsert_and_read_prune_other_symbols(spark, store):
    corrupt_files(list_data_files(store.root, "7"))
    store.upsert(candles(spark, [("007", hour(3), 3.0)]))
    symbols_df = make_df(spark, "symbol string", [("007",), ("007",), ("ABSENT",)])
    assert collect_hourly_closes(store.read(KLINES, symbols=symbols_df)) == [
        *STORED_ROWS[:3],
        ("007", hour(3), 3.0),
    ]


def test_oversized_partition_is_split_into_multiple_files(spark, store, monkeypatch):
    monkeypatch.setattr(table, "ROWS_PER_FILE", 100)
    store.upsert(candles(spark, [("HOT", hour(offset), 1.0) for offset in range(400)]))
    paths = list_data_files(store.root, "HOT")
    times_per_file = [
        pq.ParquetFile(path).read()["open_time"].to_pylist() for path in paths
    ]
    assert len(times_per_file) == 4
    assert sum(sorted(times_per_file), []) == [hour(offset) for offset in range(400)]


def test_next_writer_completes_interrupted_overwrite(spark, store, monkeypatch):
    def delete_partition_then_crash(*_args):
        shutil.rmtree(f"{store.root}/endpoint=klines/symbol=007/period=1h/year=2024")
        raise OSError(
            "made-up crash between removing the old folder and moving in the new"
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table.KeyedTable, "_save", delete_partition_then_crash)
        store.upsert(candles(spark, [("007", hour(0), 3.0)]))

    restarted_store = MarketStore(spark, store.root, [KLINES])
    restarted_store.upsert(candles(spark, [("007", hour(4), 4.0)]))
    restarted_store.recover()
    new_rows = [("007", hour(0), 3.0), ("007", hour(4), 4.0)]
    assert collect_hourly_closes(restarted_store.read(KLINES)) == sorted(
        STORED_ROWS + new_rows
    )


def test_uncommitted_append_files_do_not_create_duplicates(spark, store):
    # Simulate a task that finished but whose job was killed before committing.
    staging_store = MarketStore(spark, f"{store.root}-elsewhere", [KLINES])
    new_rows = [("7", hour(2), 2.0)]
    staging_store.replace(candles(spark, new_rows))
    task_dir = (
        f"{store.root}/endpoint=klines/_temporary/0/task_202401010000_0001_m_000000"
    )
    shutil.copytree(f"{staging_store.root}/endpoint=klines", task_dir)
    store.upsert(candles(spark, new_rows))
    assert collect_hourly_closes(store.read(KLINES)) == STORED_ROWS + new_rows


def test_cursors_are_stored_as_json_and_advance_monotonically(spark, store):
    for time_ms, now_ms in [(5, 1000), (9, 1709776800123), (7, 3000)]:
        store.advance_cursors(
            make_df(spark, LOADED_SCHEMA, [("fundingRate", "007", None, time_ms)]),
            now_ms,
        )
    (cursor_file,) = Path(store.root).glob("_meta/cursors/*/*.json")
    assert json.loads(cursor_file.read_text()) == {
        "symbol": "007",
        "period": None,
        "endpoint": "fundingRate",
        "last_startTime": 9,
        "update_time": 1709776800123,
        "update_time_UTC": "2024-03-07T02:00:00.123000+00:00",
    }


def test_corrupt_cursors_raise_instead_of_triggering_backfill(spark, store):
    store.advance_cursors(make_df(spark, LOADED_SCHEMA, [("klines", "007", "1h", 5)]))
    corrupt_files([Path(store.root, "_meta/cursors/feed=klines/more.json")])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.cursors().collect()


def test_catalog_tables_include_new_partitions_and_registration_is_idempotent(
    spark, store
):
    database = generate_database_name()
    store.declare(database)
    assert collect_hourly_closes(spark.table(f"{database}.klines")) == STORED_ROWS
    new_rows = [("7", hour(2), 2.0), ("7", hour(9000), 2.0), ("NEW", hour(1), 2.0)]
    new_rows.append(("Z ${env:HOME}\\*[]", hour(1), 2.0))
    store.upsert(candles(spark, new_rows))
    assert (
        collect_hourly_closes(spark.table(f"{database}.klines"))
        == STORED_ROWS + new_rows
    )
    files_before = list_data_files(store.root)
    store.upsert(candles(spark, new_rows))
    store.declare(database)
    assert (
        collect_hourly_closes(spark.table(f"{database}.klines"))
        == STORED_ROWS + new_rows
    )
    assert list_data_files(store.root) == files_before


def test_scratch_space_uses_checkpoint_dir_and_is_removed_on_exit(spark):
    with folders.ScratchSpace(spark) as scratch:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
        assert scratch.path.startswith(folders.Folder(spark, checkpoint_dir).path)
        assert scratch.save(spark.range(3)).count() == 3
    assert not scratch.exists()


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.ScratchSpace(SimpleNamespace(sparkContext=context, conf={}))


def test_upsert_skips_entire_series_when_one_year_is_corrupt(spark, store):
    (prior_year_file,) = [
        path for path in list_data_files(store.root, "007") if "year=2023" in path.parts
    ]
    # Corrupt only the row data, so the error surfaces only when the rows are read.
    prior_year_file.write_bytes(b"PAR1" + bytes(60) + prior_year_file.read_bytes()[64:])
    files_before = list_data_files(store.root, "007")
    incoming_rows = [("007", hour(-1), 2.0), ("007", hour(3), 2.0), ("7", hour(2), 2.0)]
    assert collect_sorted_rows(
        store.upsert(candles(spark, incoming_rows)).select("symbol")
    ) == [("007",)]
    assert list_data_files(store.root, "007") == files_before
    assert len(list_data_files(store.root, "7")) == 2
