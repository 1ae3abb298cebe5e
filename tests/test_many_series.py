"""Tests for stores with many small series, where per-file overhead dominates job cost."""

import math
import uuid
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from perplake import session
from perplake.feeds import KLINES
from perplake.plans.ingest.history import apply_runs
from perplake.sources import small_files, table
from perplake.sources.catalog import temporary_database
from perplake.sources.objects import OBJECT_SCHEMA, list_objects, write_objects
from perplake.sources.store import MarketStore
from tests.builders import list_data_files, make_df, hour, make_page, pages, make_row
from tests.comparison import collect_sorted_rows

SYMBOLS = ["", "007", "A/B=%41 *", "Ø+", *[f"S{index}" for index in range(1500)]]


def candles(spark, hours, value=1.0, symbols=SYMBOLS, **overrides):
    rows = [
        make_row(KLINES, symbol, hour(n), value, **overrides)
        for symbol in symbols
        for n in hours
    ]
    return {KLINES: make_df(spark, KLINES.schema, rows)}


def get_parquet_writers(files):
    return {pq.read_metadata(path).created_by.split()[0] for path in files}


@contextmanager
def stage_sizes(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts += [
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        ]


def max_expected_tasks(spark):
    return max(16, 2 * spark.sparkContext.defaultParallelism)


@pytest.fixture
def store(spark, tmp_path):
    return MarketStore(spark, f"{tmp_path}/store", [KLINES])


def test_read_and_write_task_count_does_not_grow_with_series_count(spark, store):
    with stage_sizes(spark) as task_counts:
        store.replace(candles(spark, [1, 0]))
        store.upsert(candles(spark, [2]))
        actual_rows = collect_sorted_rows(
            store.tables()[KLINES].select(*KLINES.columns)
        )
    assert actual_rows == collect_sorted_rows(candles(spark, [0, 1, 2])[KLINES])
    assert max(task_counts) <= max_expected_tasks(spark)
    assert get_parquet_writers(list_data_files(store.root)) == {"parquet-cpp-arrow"}


def test_multi_batch_series_is_written_to_one_file_and_both_readers_match(spark, store):
    rows = [
        make_row(KLINES, "A", hour(0) + offset, float(offset))
        for offset in range(25_000)
    ]
    rows.append(make_row(KLINES, "A", hour(1), math.nan))
    store.replace({KLINES: make_df(spark, KLINES.schema, rows)})
    assert len(list_data_files(store.root)) == 1
    assert store.read(KLINES).filter("close > 1e9").count() == 1
    assert store.read(KLINES).intersectAll(store.tables()[KLINES]).count() == len(rows)


def test_tables_prune_by_period_and_snapshot_the_file_listing(spark, store):
    store.replace(candles(spark, [0], symbols=["A"], period="4h"))
    (other_period_file,) = list_data_files(store.root)
    other_period_file.write_bytes(b"made-up damage")
    store.upsert(candles(spark, [0], symbols=["A"]))
    hourly_df = store.tables("1h")[KLINES]
    store.upsert(candles(spark, [1], symbols=["A"]))
    assert collect_sorted_rows(hourly_df.select(*KLINES.key)) == [("A", "1h", hour(0))]
    with pytest.raises(Exception, match="unreadable file"):
        store.tables()[KLINES].collect()


def test_upsert_task_count_does_not_grow_with_series_count(spark, store):
    store.replace(candles(spark, [0, 2]))
    with stage_sizes(spark) as task_counts:
        store.upsert(candles(spark, [1, 2], 2.0))
    counts_df = store.tables()[KLINES].groupBy("open_time", "close").count()
    assert collect_sorted_rows(counts_df) == [
        (hour(n), close, len(SYMBOLS)) for n, close in enumerate([1.0, 2.0, 2.0])
    ]
    assert max(task_counts) <= max_expected_tasks(spark)
    assert len(list_data_files(store.root)) == len(SYMBOLS)


def test_files_from_previous_run_are_overwritten_only_by_spark_writer(
    spark, store, monkeypatch
):
    store.replace(candles(spark, [0], symbols=["", "OLD"]))
    monkeypatch.setattr(small_files, "_RUN", uuid.uuid4())
    symbols = ["", "NEW", "OLD"]
    store.upsert(candles(spark, [1], symbols=symbols))
    updates = candles(spark, [0, 1], 2.0, symbols)
    store.upsert(updates)
    assert collect_sorted_rows(
        store.tables()[KLINES].select(*KLINES.columns)
    ) == collect_sorted_rows(updates[KLINES])
    assert get_parquet_writers(list_data_files(store.root, "OLD")) == {"parquet-mr"}
    assert get_parquet_writers(list_data_files(store.root, "NEW")) == {
        "parquet-cpp-arrow"
    }


def test_replaying_rows_from_interrupted_load_skips_overwrite(
    spark, store, monkeypatch
):
    batch = candles(spark, [0, 1], symbols=SYMBOLS[:5])
    store.replace(batch)
    save_calls = []
    monkeypatch.setattr(
        table.KeyedTable, "_save", lambda *args: save_calls.append(args)
    )
    store.upsert(batch)
    assert not save_calls


def test_run_log_scans_store_once(spark, store, monkeypatch):
    store.replace(candles(spark, [0, 1], symbols=["A"]))
    rows_scanned = spark.sparkContext.accumulator(0)
    stored_df = store.tables()[KLINES]

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_tables = {KLINES: stored_df.mapInArrow(count_rows, stored_df.schema)}
    monkeypatch.setattr(store, "tables", lambda: instrumented_tables)
    run_log_df = apply_runs(store, pages(spark, make_page("A", {1: 2.0, 2: 2.0})))
    assert collect_sorted_rows(run_log_df.select("new_rows", "total_rows")) == [(2, 3)]
    assert rows_scanned.value == 2


def test_incremental_read_opens_only_new_files_with_bounded_task_count(spark, store):
    store.replace(candles(spark, [0]))
    new_batch = candles(spark, [1], 2.0)
    store.upsert(new_batch)
    start_times = [(symbol, "1h", hour(1)) for symbol in SYMBOLS]
    start_times_df = make_df(
        spark, "symbol string, period string, since bigint", start_times
    )
    with stage_sizes(spark) as task_counts:
        tables, corrupt_df = store.tables_since(start_times_df)
        actual_rows = collect_sorted_rows(tables[KLINES].select(*KLINES.columns))
    assert (
        actual_rows == collect_sorted_rows(new_batch[KLINES]) and corrupt_df.isEmpty()
    )
    assert max(task_counts) <= max_expected_tasks(spark)
    assert store.tables_since(start_times_df.limit(0))[0][KLINES].isEmpty()


def test_compaction_task_count_does_not_grow_with_series_count(spark, store):
    for hour_index in (0, 24):
        store.upsert(candles(spark, [hour_index]))
    with stage_sizes(spark) as task_counts:
        store.compact()
    compacted_df = store.tables()[KLINES].select(*KLINES.columns)
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(
        candles(spark, [0, 24])[KLINES]
    )
    assert len(list_data_files(store.root)) == len(SYMBOLS)
    assert max(task_counts) <= max_expected_tasks(spark)


def test_listing_catalog_table_on_cluster_avoids_one_task_per_directory(
    spark, store, monkeypatch
):
    store.replace(candles(spark, [0], symbols=SYMBOLS[:300]))
    reader_session = spark.newSession()
    with temporary_database(reader_session) as database, stage_sizes(
        spark
    ) as task_counts:
        monkeypatch.setattr(session, "is_local", lambda _spark: False)
        MarketStore(reader_session, store.root, [KLINES]).declare(database)
        assert reader_session.table(f"{database}.klines").count() == 300
    assert max(task_counts) <= 2 * max_expected_tasks(spark)


def test_small_file_packing_reduces_scan_tasks_only_inside_context(spark, store):
    store.replace(candles(spark, [0]))
    reader_store = MarketStore(spark.newSession(), store.root, [KLINES])

    def count_scan_tasks():
        return reader_store.read(KLINES).rdd.getNumPartitions()

    default_task_count = count_scan_tasks()
    with session.packing_small_files(reader_store.spark):
        assert count_scan_tasks() <= max_expected_tasks(spark)
    assert count_scan_tasks() == default_task_count >= len(SYMBOLS) // 32


def test_replace_overwrites_entire_series_with_pyarrow_in_tasks(spark, store):
    symbols = SYMBOLS[:10]
    store.replace(candles(spark, [-1, 0], symbols=symbols))
    new_batch = candles(spark, [1], 2.0, symbols)
    store.replace(new_batch)
    assert collect_sorted_rows(
        store.tables()[KLINES].select(*KLINES.columns)
    ) == collect_sorted_rows(new_batch[KLINES])
    assert get_parquet_writers(list_data_files(store.root)) == {"parquet-cpp-arrow"}


def test_write_task_count_does_not_grow_with_shuffle_partitions(spark, store):
    high_partition_session = spark.newSession()
    high_partition_session.conf.set(
        "spark.sql.shuffle.partitions", 10 * max_expected_tasks(spark)
    )
    batch = candles(high_partition_session, [0], symbols=SYMBOLS[:50])
    with stage_sizes(spark) as task_counts:
        MarketStore(high_partition_session, store.root, [KLINES]).replace(batch)
    assert collect_sorted_rows(
        store.read(KLINES).select(*KLINES.columns)
    ) == collect_sorted_rows(batch[KLINES])
    assert max(task_counts) <= max_expected_tasks(spark)


def test_main_values_prunes_other_value_columns(spark, store):
    store.replace(candles(spark, [0], 2.0, symbols=["A"]))
    (path,) = list_data_files(store.root)
    footer = pq.read_metadata(path)
    content = path.read_bytes()
    page_offset = (
        footer.row_group(0).column(footer.schema.names.index("high")).data_page_offset
    )
    # Simulate corruption in a single column.
    path.write_bytes(content[:page_offset] + bytes(8) + content[page_offset + 8 :])
    assert collect_sorted_rows(store.main_values("page_id")) == [
        ("klines", "A", "1h", hour(0), 2.0, None)
    ]


def test_registering_table_runs_no_job_to_compute_partition_sizes(spark, store):
    store.replace(candles(spark, [0], symbols=SYMBOLS[:50]))
    with temporary_database(spark) as database:
        with stage_sizes(spark) as task_counts:
            store.declare(database)
        assert spark.table(f"{database}.klines").count() == 50
    assert not task_counts


def test_listing_task_count_does_not_grow_with_shuffle_partitions(spark, tmp_path):
    keys = sorted(f"lake/feed/S{index}/data.bin" for index in range(50))
    root = f"{tmp_path}/old"
    write_objects(make_df(spark, OBJECT_SCHEMA, [(key, b"") for key in keys]), root)
    high_partition_session = spark.newSession()
    high_partition_session.conf.set(
        "spark.sql.shuffle.partitions", 10 * max_expected_tasks(spark)
    )
    with stage_sizes(spark) as task_counts:
        listed_objects = list_objects(
            high_partition_session, root, "lake", "*.bin"
        ).collect()
    assert sorted(key for (key,) in listed_objects) == keys
    assert max(task_counts) <= max_expected_tasks(spark)
