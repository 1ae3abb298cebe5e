"""Test streaming queries with synthetic batches, restarting from the checkpoint between batches."""

import pytest
from pyspark.errors import StreamingQueryException

from perplake.feeds import INDEX_KLINES, KLINES
from perplake.sources.trades import TRADE_SCHEMA
from perplake.streaming.basis import basis_table, start_basis
from perplake.streaming.health import SeriesHealth
from perplake.streaming.runtime import Inbox
from perplake.streaming.trades import bar_table, start_bars
from tests.builders import make_df, hour, make_page, pages
from tests.comparison import collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    source = Inbox(spark, f"{tmp_path}/inbox", f"{tmp_path}/checkpoint")

    def run_batch(batch_df, start_query, *args, **kwargs):
        batch_df.coalesce(1).write.parquet(source.path, mode="append")
        start_query(source, *args, **kwargs).awaitTermination()

    return run_batch


def trades(spark, *rows):
    trade_rows = [
        (trade_id, "A", time, price, 1.0, False, 0) for trade_id, time, price in rows
    ]
    return make_df(spark, TRADE_SCHEMA, trade_rows)


def test_crash_after_write_does_not_lose_or_duplicate_trades(
    spark, tmp_path, deliver, monkeypatch
):
    table = bar_table(spark, f"{tmp_path}/bars")
    original_upsert = table.upsert

    def write_then_crash(df):
        original_upsert(df)
        raise OSError("made-up crash before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "upsert", write_then_crash)
        deliver(
            trades(spark, (2, hour(0) + 5, 10.0), (9, hour(999), 7.0)),
            start_bars,
            table,
        )
    deliver(
        trades(spark, (2, hour(0) + 5, 10.0), (1, hour(0) + 5, 12.0)), start_bars, table
    )
    bars_df = table.read().select("open_time", "open", "close", "num_trades")
    assert collect_sorted_rows(bars_df) == [
        (hour(0), 12.0, 10.0, 2),
        (hour(999), 7.0, 7.0, 1),
    ]


def test_late_arriving_trades_are_not_dropped(spark, tmp_path, deliver):
    table = bar_table(spark, f"{tmp_path}/bars")
    for batch in ([(1, hour(999), 1.0)], [(2, hour(1), 1.0), (3, hour(9), 1.0)]):
        deliver(trades(spark, *batch), start_bars, table)
    assert collect_sorted_rows(table.read().select("open_time")) == [
        (hour(1),),
        (hour(9),),
        (hour(999),),
    ]


def test_basis_requires_both_feeds_and_updates_on_revision(spark, tmp_path, deliver):
    table = basis_table(spark, f"{tmp_path}/basis")
    rates_per_batch = []
    for feed, close in ((KLINES, 101.0), (INDEX_KLINES, 100.0), (KLINES, 102.0)):
        page = make_page("A", {0: close}, feed)
        deliver(pages(spark, page), start_basis, table)
        rates_per_batch.append([row.basis_rate for row in table.read().collect()])
    assert rates_per_batch == [[], [0.01], [0.02]]


def test_late_arriving_success_reduces_consecutive_failures(spark, tmp_path, deliver):
    health = SeriesHealth(spark, f"{tmp_path}/health")
    failed_pages = [
        make_page("A", {}, status=429, fetched_at=hour(n)) for n in (1, 3, 4)
    ]
    deliver(pages(spark, *failed_pages), health.start)
    assert collect_sorted_rows(health.read()) == [
        ("klines", "A", "1h", 3, 3, 3, None, 3, 429)
    ]
    deliver(
        pages(spark, make_page("A", {}, fetched_at=hour(2)), failed_pages[2]),
        health.start,
    )
    assert collect_sorted_rows(health.read()) == [
        ("klines", "A", "1h", 4, 3, 3, hour(2), 2, 429)
    ]
