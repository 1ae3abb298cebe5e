import itertools
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perplake.feeds import FUNDING, KLINES, MARKET_LAUNCH_MS, OPEN_INTEREST, Feed, Field
from perplake.folders import Folder, ScratchSpace
from perplake.functions.times import HOUR_MS
from perplake.plans.ingest.history import apply_runs
from perplake.plans.ingest.loader import decode_batch, load, load_rows
from perplake.plans.ingest.repair import repair_gaps
from perplake.sources import replies
from perplake.sources.paging import Reply
from perplake.sources.store import CURSOR_SCHEMA, MarketStore
from tests.builders import (
    START,
    list_data_files,
    make_df,
    hour,
    make_page,
    pages,
    record,
)
from tests.comparison import connect, collect_sorted_rows

DATASET_KEYS = {
    "openInterestHist": "open_interest",
    "globalLongShortAccountRatio": "global_long_short",
    "topLongShortAccountRatio": "top_trader_accounts",
    "topLongShortPositionRatio": "top_trader_positions",
    "fundingRate": "fundingrate",
    "klines": "klines",
    "indexPriceKlines": "indexprice",
}


def values_by_hour(df, feed=KLINES):
    rows = collect_sorted_rows(df.select("symbol", feed.time, feed.main_value))
    return sorted(
        (symbol, (time - START) // HOUR_MS, value) for symbol, time, value in rows
    )


def decode_pages(spark, page_rows, feed=KLINES, cursor=None, **options):
    cursor_rows = [] if cursor is None else [page_rows[0] | {"last_starttime": cursor}]
    cursors = make_df(spark, CURSOR_SCHEMA, cursor_rows)
    batch = decode_batch(pages(spark, *page_rows), [feed], cursors, **options)
    return values_by_hour(batch.tables()[feed], feed)


@pytest.fixture
def store(spark, tmp_path):
    return MarketStore(spark, f"{tmp_path}/store", [KLINES])


def test_loads_only_records_after_cursor_unless_lookback_is_set(spark):
    page_rows = [make_page("A", {1: 1.0, 2: 2.0, 3: 3.0}, FUNDING)]
    assert decode_pages(spark, page_rows, FUNDING, hour(2)) == [("A", 3, 3.0)]
    replayed = decode_pages(spark, page_rows, FUNDING, hour(2), lookback_ms=HOUR_MS)
    assert replayed == [("A", 2, 2.0), ("A", 3, 3.0)]


@pytest.mark.parametrize("feed, kept", [(FUNDING, 1), (OPEN_INTEREST, 2)])
def test_initial_load_starts_at_market_launch_only_for_paginated_feeds(
    spark, feed, kept
):
    launch_hour = (MARKET_LAUNCH_MS - START) // HOUR_MS
    assert (
        len(
            decode_pages(
                spark,
                [make_page("A", {launch_hour - 1: 1.0, launch_hour: 2.0}, feed)],
                feed,
            )
        )
        == kept
    )


def test_duplicate_timestamp_keeps_last_record_including_nulls(spark):
    assert decode_pages(spark, [make_page("A", [(1, 5.0), (1, None)])]) == [
        ("A", 1, None)
    ]


def test_incomplete_candle_is_deferred_to_later_run(spark, store):
    load(store, pages(spark, make_page("A", {0: 1.0, 1: 2.0}, fetched_at=hour(2) - 2)))
    assert store.cursors().first().last_starttime == hour(0)
    load(
        store, pages(spark, make_page("A", {1: 2.5}, fetched_at=hour(2) - 1, run_id=2))
    )
    assert values_by_hour(store.read(KLINES)) == [("A", 0, 1.0), ("A", 1, 2.5)]


def test_failed_fetch_is_reported_without_blocking_others(spark, store):
    # The failures are simulated.
    pages_df = pages(
        spark,
        make_page("GOOD", {0: 1.0}),
        make_page("EMPTY", {}),
        make_page("LIMITED", {0: 1.0}),
        make_page("LIMITED", {}, page_no=2, status=429, body='{"msg":"slow down"}'),
        make_page("GATEWAY", {}, status=502, body="<html>"),
        make_page("SILENT", {}, status=None, body=None, error="timed out"),
    )
    load(store, pages_df)
    assert values_by_hour(store.read(KLINES)) == [("GOOD", 0, 1.0)]
    assert collect_sorted_rows(store.cursors().select("symbol")) == [("GOOD",)]
    assert collect_sorted_rows(
        store.reports("discarded_fetches").select("symbol", "verdict", "error")
    ) == [
        ("GATEWAY", "error", "status 502: no message"),
        ("LIMITED", "fetch_failed", "status 429: slow down"),
        ("SILENT", "error", "no reply: timed out"),
    ]
    report = replies.bad_pages(replies.classify_pages(pages_df)).select(
        "status", "message"
    )
    assert collect_sorted_rows(report) == [
        (429, "slow down"),
        (502, "no message"),
        (None, "timed out"),
    ]


def test_cursors_do_not_advance_when_upsert_fails(spark, store, monkeypatch):
    def failing_upsert(_tables):
        raise OSError("made-up full disk")

    monkeypatch.setattr(store, "upsert", failing_upsert)
    with pytest.raises(OSError):
        load(store, pages(spark, make_page("A", {0: 1.0})))
    assert store.cursors().isEmpty()


def test_json_array_with_trailing_content_is_classified_as_error(spark):
    pages_df = pages(
        spark, make_page("A", {}, body='[1],"x":2'), make_page("B", {}, body="[1],[2]")
    )
    fetches = replies.classify_fetches(replies.classify_pages(pages_df))
    assert collect_sorted_rows(fetches.select("verdict")) == [("error",), ("error",)]


def test_second_repair_requests_only_remaining_gaps(spark, store):
    available = {
        hour(n): record(KLINES, hour(n), 2.0) for n in range(1700) if n != 1600
    }

    def fake_source(request):
        times = range(request.start_time - HOUR_MS, request.end_time + 1, HOUR_MS)
        return Reply(
            200, json.dumps([available[time] for time in times if time in available])
        )

    def run_repair():
        result = repair_gaps(store, fake_source, clock_ms=hour(2000))
        return collect_sorted_rows(
            result.select("start_time", "buckets", "new_rows", "total_rows")
        )

    load(store, pages(spark, make_page("A", {0: 1.0, 1700: 1.0})))
    assert run_repair() == [(hour(1), 1500, 1500, 1700), (hour(1501), 199, 198, 1700)]
    assert run_repair() == [(hour(1600), 1, 0, 1700)]
    assert store.read(KLINES).filter("close = 1").count() == 2
    assert store.cursors().first().last_starttime == hour(1700)


def test_replay_does_not_rewrite_files(spark, store):
    pages_df = pages(spark, make_page("A", {0: 1.0, 1: None}))
    load(store, pages_df)
    files_before = list_data_files(store.root)
    load(store, pages_df, lookback_ms=24 * HOUR_MS)
    assert list_data_files(store.root) == files_before


@settings(max_examples=2)
@given(
    splits=st.lists(st.integers(-5, 25), min_size=2, max_size=2),
    overlap=st.integers(1, 9),
)
def test_incremental_loads_match_single_backfill(
    spark, tmp_path_factory, splits, overlap
):
    boundaries = [-5, *sorted(splits), 25]
    runs = [
        make_page(
            "A",
            {n: float(n) for n in range(max(-5, start - overlap), end)},
            run_id=run_id,
        )
        for run_id, (start, end) in enumerate(itertools.pairwise(boundaries))
    ]
    folder = tmp_path_factory.mktemp("stores")
    incremental, backfilled = (
        MarketStore(spark, f"{folder}/{name}", [KLINES]) for name in "ab"
    )
    for run in runs:
        load(incremental, pages(spark, run))
    apply_runs(backfilled, pages(spark, *runs))
    for store in (incremental, backfilled):
        assert values_by_hour(store.read(KLINES)) == [
            ("A", n, float(n)) for n in range(-5, 25)
        ]
        assert store.cursors().first().last_starttime == hour(24)


def test_custom_positional_feed_allows_timestamp_at_any_index(spark, tmp_path):
    feed = Feed(
        "depth",
        "depth",
        (Field("At", "bigint", slot=2), Field("Order", slot=0)),
        "order",
    )
    store = MarketStore(spark, str(tmp_path), [feed])
    load(
        store,
        pages(
            spark, make_page("A", {}, endpoint="depth", body=f'[["2.5","x",{hour(1)}]]')
        ),
    )
    assert values_by_hour(store.read(feed), feed) == [("A", 1, 2.5)]


def test_predecoded_rows_load_incrementally(spark, tmp_path):
    feed = Feed(
        "depth",
        "depth",
        (Field("at", "bigint"), Field("size")),
        "size",
        period="absent",
    )
    store = MarketStore(spark, str(tmp_path), [feed])
    schema = "symbol string, at bigint, size int, line int"
    first_batch = [("A", hour(1), 1, 1), ("A", hour(1), 2, 2), ("A", None, 3, 3)]
    second_batch = [("A", hour(1), 9, 1), ("A", hour(2), 4, 2), ("B", hour(0), 5, 3)]
    for rows in (first_batch, second_batch):
        load_rows(store, feed, make_df(spark, schema, rows), arrival=["line"])
    assert values_by_hour(store.read(feed), feed) == [
        ("A", 1, 2.0),
        ("A", 2, 4.0),
        ("B", 0, 5.0),
    ]
