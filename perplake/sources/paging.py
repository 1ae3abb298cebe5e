"""Fetch series in parallel from a paginated source and write raw responses to the landing zone."""

import hashlib
import itertools
import json
import time
from collections.abc import Callable, Iterator, Sequence
from http import HTTPStatus
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perplake.feeds import FEEDS, SERIES_KEYS, Feed
from perplake.functions.times import now_ms
from perplake.sources.replies import PAGE_SCHEMA, per_feed, record_count, record_times

_PAGES_PER_BATCH = 64
_FIRST_WAIT_S = 1.0
_LANDED_SCHEMA = f"{PAGE_SCHEMA}, end_time bigint"


class PageRequest(NamedTuple):
    """A request for a series' earliest rows from ``start_time``, or its latest if that is None.

    ``end_time`` is an optional inclusive upper bound, in milliseconds.
    """

    endpoint: str
    symbol: str
    period: str | None
    start_time: int | None
    page_size: int
    end_time: int | None = None


class Reply(NamedTuple):
    """An HTTP status and body, or an ``error`` if no response was received.

    ``retry_after_s`` is the delay the source requires before the next request.
    """

    status: int | None
    body: str | None
    error: str | None = None
    retry_after_s: float | None = None


PageSource = Callable[[PageRequest], Reply]


class RateLimitedSource:
    """Per-task source wrapper that spaces attempts at least ``interval_s`` seconds apart.

    Timeouts, rate limit responses and server errors are retried with exponential backoff, and the
    result of the last attempt is returned. A Retry-After delay is honored in full and applies to
    the next request, whether or not it is a retry.
    """

    def __init__(self, source: PageSource, interval_s: float, attempts: int):
        self._source = source
        self._interval_s = interval_s
        self._attempts = attempts
        self._not_before = time.monotonic()

    def __call__(self, request: PageRequest) -> tuple[int, Reply]:
        """Send a request with retries and return the last attempt's request time and response."""
        requested_at, response = self._attempt(request)
        for retry in range(self._attempts - 1):
            if not _is_transient(response.status):
                break
            self._hold(_FIRST_WAIT_S * 2**retry)
            requested_at, response = self._attempt(request)
        return requested_at, response

    def _attempt(self, request: PageRequest) -> tuple[int, Reply]:
        time.sleep(max(0.0, self._not_before - time.monotonic()))
        self._hold(self._interval_s)
        # Take the timestamp first: a candle that closes mid-request may be returned incomplete.
        requested_at = now_ms()
        try:
            response = self._source(request)
        except Exception as error:
            response = Reply(None, None, f"{type(error).__name__}: {error}")
        self._hold(response.retry_after_s or 0.0)
        return requested_at, response

    def _hold(self, seconds: float) -> None:
        self._not_before = max(self._not_before, time.monotonic() + seconds)


def land_pages(
    requests: DataFrame,
    source: PageSource,
    landing: str,
    *,
    run_id: int,
    collector_id: int = 0,
    feeds: Sequence[Feed] = FEEDS,
    max_concurrent: int = 8,
    requests_per_second: float | None = None,
    attempts: int = 1,
) -> DataFrame:
    """Paginate through each requested series on the executors and return the landed pages.

    Responses are written to ``<landing>/run-<run_id>`` before any downstream processing, so later
    actions do not refetch them. A fetch is one sequence of requests and is written to a single
    file. Failures are also recorded as pages and stop only their own fetch. A retried task simply
    repeats its requests.

    Args:
        requests: One row per series, with ``start_time``, ``page_size`` and ``max_pages``. A series
            may be requested for multiple ranges if each has an ``end_time``.
        source: Callable that handles one request. It is pickled and called on the executors.
        max_concurrent: The number of tasks, each with one request in flight.
        requests_per_second: The combined rate limit across all tasks; None for no limit.
        attempts: The maximum number of attempts per request on transient failures.
    """
    feeds_by_endpoint = {feed.endpoint: feed for feed in feeds}
    interval_s = max_concurrent / requests_per_second if requests_per_second else 0.0
    arrow_schema = to_arrow_schema(StructType.fromDDL(_LANDED_SCHEMA))
    if "end_time" not in requests.columns:
        requests = requests.withColumn("end_time", lit(None).cast("bigint"))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedSource(source, interval_s, attempts)
        pages = (
            page
            | {
                "run_id": run_id,
                "collector_id": collector_id,
                "page_id": _make_page_id(run_id, page),
            }
            for batch in batches
            for series in batch.to_pylist()
            for page in _paginate_series(
                client, feeds_by_endpoint[series["endpoint"]], series
            )
        )
        while page_batch := list(itertools.islice(pages, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(page_batch, arrow_schema)

    path = f"{landing}/run-{run_id}"
    # Partitioning directly on the series columns would let Spark merge this with an earlier shuffle
    # on the same keys, and then coalesce the few small rows into a single task.
    partitioned_df = requests.repartition(
        max_concurrent, xxhash64(*SERIES_KEYS)
    ).sortWithinPartitions(*SERIES_KEYS)
    pages_df = partitioned_df.select(*PageRequest._fields, "max_pages").mapInArrow(
        fetch_partition, _LANDED_SCHEMA
    )
    pages_df.write.parquet(path)
    return requests.sparkSession.read.schema(_LANDED_SCHEMA).parquet(path)


def describe_pages(pages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Replace each page's body with its record count, time range and pagination state."""
    stats_df = pages.withColumns(
        {"record_count": record_count(), "times": record_times(feeds)}
    )
    last_time = array_max("times")
    return stats_df.withColumns(
        {
            "first_time": array_min("times"),
            "last_time": last_time,
            "page_full": col("record_count")
            >= per_feed(feeds, lambda feed: feed.page_size),
            "next_start": coalesce(last_time + 1, "start_time"),
        }
    ).drop("body", "times")


def _paginate_series(
    client: RateLimitedSource, feed: Feed, series: dict
) -> Iterator[dict]:
    request = PageRequest(*[series[name] for name in PageRequest._fields])
    for page_no in itertools.islice(itertools.count(1), series["max_pages"]):
        fetched_at, response = client(request)
        yield request._asdict() | response._asdict() | {
            "page_no": page_no,
            "fetched_at": fetched_at,
        }
        next_start = _next_start_time(feed, request, response)
        if next_start is None:
            return
        request = request._replace(start_time=next_start)


def _next_start_time(feed: Feed, request: PageRequest, response: Reply) -> int | None:
    """Return the max timestamp + 1, or None if the page is invalid, partial or does not advance."""
    try:
        records = json.loads(response.body) if response.status == 200 else None
    except (TypeError, ValueError):
        return None
    if not isinstance(records, list) or len(records) < request.page_size:
        return None
    timestamps = {_record_time(feed, record) for record in records} - {None}
    if not timestamps or (
        request.start_time is not None and max(timestamps) < request.start_time
    ):
        return None
    return max(timestamps) + 1


def _record_time(feed: Feed, record: list | dict) -> int | None:
    time_field = feed.fields[0]
    try:
        return int(
            str(record[time_field.slot if feed.positional else time_field.source_name])
        )
    except (LookupError, TypeError, ValueError):
        return None


def _is_transient(status: int | None) -> bool:
    return (
        status is None
        or status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


def _make_page_id(run_id: int, page: dict) -> int:
    """Return a deterministic page ID that is stable across task retries."""
    page_key = json.dumps(
        [run_id, *[page[column] for column in (*SERIES_KEYS, "start_time", "page_no")]]
    )
    return (
        int.from_bytes(hashlib.blake2b(page_key.encode(), digest_size=8).digest()) >> 1
    )
