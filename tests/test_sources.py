"""Tests for pagination and the HTTP source, using stubbed responses and no network access."""

import io
import json
from email.message import Message
from types import SimpleNamespace
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest
from perplake.sources import exchange, paging
from perplake.sources.exchange import ExchangeSource, Response
from perplake.sources.paging import (
    RateLimitedSource,
    PageRequest,
    Reply,
    describe_pages,
    land_pages,
)
from perplake.sources.recorded import RecordedSource
from tests.builders import make_df
from tests.comparison import collect_sorted_rows

REQUESTS_SCHEMA = "endpoint string, symbol string, period string, start_time bigint, page_size int, max_pages int"
BASE_URL = "https://exchange.invalid"
SAMPLE_REQUEST = PageRequest("klines", "A", "1h", 5, 1500)


def land_and_describe_pages(
    spark, tmp_path, symbols, source, max_pages=None, **options
):
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [("klines", symbol, "1h", 0, 3, max_pages) for symbol in symbols],
    )
    return describe_pages(
        land_pages(requests_df, source, str(tmp_path), run_id=1, **options)
    )


@pytest.fixture
def counting_source():
    """Return a fake source where a symbol such as "7" has that many candles, at times 0, 10, 20, etc."""

    def source(request):
        timestamps = [
            ts
            for ts in range(0, 10 * int(request.symbol), 10)
            if ts >= request.start_time
        ]
        return Reply(
            200, json.dumps([[str(ts)] for ts in timestamps[: request.page_size]])
        )

    return source


def test_pagination_stops_at_first_partial_or_empty_page(
    spark, tmp_path, counting_source
):
    pages_df = land_and_describe_pages(
        spark, tmp_path, ["0", "6", "7"], counting_source
    )
    pagination_df = pages_df.select(
        "symbol", "page_no", "start_time", "record_count", "last_time"
    )
    assert collect_sorted_rows(pagination_df) == [
        ("0", 1, 0, 0, None),
        ("6", 1, 0, 3, 20),
        ("6", 2, 21, 3, 50),
        ("6", 3, 51, 0, None),
        ("7", 1, 0, 3, 20),
        ("7", 2, 21, 3, 50),
        ("7", 3, 51, 1, 60),
    ]
    assert pages_df.select("page_id").distinct().count() == 7


def test_single_page_feed_defers_remaining_records_to_next_run(
    spark, tmp_path, counting_source
):
    pages_df = land_and_describe_pages(
        spark, tmp_path, ["7"], counting_source, max_pages=1
    )
    assert collect_sorted_rows(pages_df.select("record_count", "next_start")) == [
        (3, 21)
    ]


def test_requests_respect_rate_limit(spark, tmp_path, counting_source):
    rate_limits = {"max_concurrent": 2, "requests_per_second": 20}
    pages_df = land_and_describe_pages(
        spark, tmp_path, ["10"], counting_source, **rate_limits
    )
    request_times = sorted(row.fetched_at for row in pages_df.collect())
    assert (
        len(request_times) == 4 and request_times[-1] - request_times[0] >= 3 * 100 - 5
    )


def test_failures_are_recorded_as_pages_and_stop_only_the_affected_fetch(
    spark, tmp_path
):
    def source(request):
        if request.start_time == 0 or request.symbol == "stuck":
            return Reply(200, "[[1],[2],[3]]")
        if request.symbol == "raises":
            raise TimeoutError("too slow")
        return (
            Reply(429, "{}")
            if request.symbol == "refused"
            else Reply(200, "[[4],[5],[")
        )

    pages_df = land_and_describe_pages(
        spark, tmp_path, ["cut", "raises", "refused", "stuck"], source
    )
    later_pages_df = pages_df.filter("page_no > 1")
    assert collect_sorted_rows(
        later_pages_df.select("symbol", "status", "record_count", "error")
    ) == [
        ("cut", 200, None, None),
        ("raises", None, None, "TimeoutError: too slow"),
        ("refused", 429, None, None),
        ("stuck", 200, 3, None),
    ]


def test_index_prices_are_requested_by_pair():
    url = ExchangeSource(BASE_URL).url(
        SAMPLE_REQUEST._replace(endpoint="indexPriceKlines")
    )
    assert (
        url
        == f"{BASE_URL}/fapi/v1/indexPriceKlines?pair=A&interval=1h&startTime=5&limit=1500"
    )


def test_custom_feed_uses_configured_route():
    source = ExchangeSource(
        BASE_URL, routes={"depth": exchange.Route("books", "market")}
    )
    url = source.url(PageRequest("depth", "A", None, None, 9))
    assert url == f"{BASE_URL}/books/depth?market=A&limit=9"


@pytest.fixture
def scripted(monkeypatch):
    """Return a helper that replays stubbed outcomes through a rate-limited source on a fake clock.

    Requests are at least 0.2 s apart by default. The helper returns the replies and request times.
    """
    clock = SimpleNamespace(now=0.0, monotonic=lambda: clock.now)
    clock.sleep = lambda seconds: setattr(clock, "now", clock.now + seconds)
    monkeypatch.setattr(paging, "time", clock)

    def send_requests(outcomes, requests=1, interval_s=0.2):
        request_times = []

        def fake_get(_url, _timeout):
            request_times.append(clock.now)
            if isinstance(outcome := outcomes[len(request_times) - 1], Exception):
                raise outcome
            return outcome

        source = RateLimitedSource(
            ExchangeSource(BASE_URL, get=fake_get), interval_s, attempts=3
        )
        return [source(SAMPLE_REQUEST)[1] for _ in range(requests)], request_times

    return send_requests


@pytest.mark.parametrize(
    "outcomes, times, reply",
    [
        (
            [Response(429, "{}", 7.0), TimeoutError(), Response(200, "")],
            [0, 7, 9],
            Reply(200, ""),
        ),
        ([Response(503, "")] * 3, [0, 1, 3], Reply(503, "")),
        (
            [Response(429, "{}", 3600.0), Response(200, "[]")],
            [0, 3600],
            Reply(200, "[]"),
        ),
        ([Response(400, "{}")], [0], Reply(400, "{}")),
        (
            [TimeoutError("slow")] * 3,
            [0, 1, 3],
            Reply(None, None, "TimeoutError: slow"),
        ),
    ],
)
def test_only_transient_failures_are_retried(scripted, outcomes, times, reply):
    assert scripted(outcomes) == ([reply], times)


def test_retry_after_also_delays_subsequent_series(scripted):
    outcomes = [Response(418, "{}", 600.0), Response(200, "[]"), Response(200, "[]")]
    assert scripted(outcomes, requests=3)[1] == [0, 600, 600.2]


def test_retries_count_against_rate_limit(scripted):
    assert scripted([Response(503, "")] * 6, requests=2, interval_s=5)[1] == [
        0,
        5,
        10,
        15,
        20,
        25,
    ]


def test_recorded_source_paginates_each_series_from_its_partition(spark, tmp_path):
    records_df = spark.range(12_000).selectExpr(
        "'klines' AS endpoint",
        "string(id % 4) AS symbol",
        "if(id % 4 = 3, NULL, '1h') AS period",
        "id div 4 AS time_ms",
        "concat('[', id div 4, ']') AS record",
    )
    source = RecordedSource.write(records_df, f"file:{tmp_path}/records")
    request_specs = [
        ("0", "1h", 0, 1500, None),
        ("3", None, 2990, 4, 1),
        ("NONE", "1h", 0, 5, None),
    ]
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [("klines", *spec) for spec in [*request_specs, ("1", "1h", None, 5, 1)]],
    )
    pages_df = describe_pages(land_pages(requests_df, source, str(tmp_path), run_id=1))
    assert collect_sorted_rows(
        pages_df.select("symbol", "page_no", "first_time", "last_time")
    ) == [
        ("0", 1, 0, 1499),
        ("0", 2, 1500, 2999),
        ("0", 3, None, None),
        ("1", 1, 2995, 2999),
        ("3", 1, 2990, 2993),
        ("NONE", 1, None, None),
    ]
    for path in tmp_path.glob("records/*/*.parquet"):
        if "0" not in pq.ParquetFile(path).read()["symbol"].to_pylist():
            path.write_bytes(b"made-up damage")
    assert (
        source(PageRequest("klines", "0", "1h", 5, 2, end_time=7)).body
        == "[[5],[6],[7]]"
    )


def test_http_error_is_returned_as_response_with_body(monkeypatch):
    def raise_http_error(url, timeout):
        headers = Message()
        headers["Retry-After"] = str(timeout)
        raise HTTPError(url, 429, "made up", headers, io.BytesIO(b'{"msg":"wait"}'))

    monkeypatch.setattr(exchange, "urlopen", raise_http_error)
    assert exchange.http_get(BASE_URL, 10) == Response(429, '{"msg":"wait"}', 10.0)
