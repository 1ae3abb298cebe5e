"""A page source backed by the exchange's REST API."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

from perplake.sources.paging import PageRequest, Reply

# Well below the exchange's per-IP rate limit.
DEFAULT_REQUESTS_PER_SECOND = 3.0


class Route(NamedTuple):
    """An endpoint's URL path prefix and its query parameter names for symbol and period."""

    folder: str
    symbol_parameter: str = "symbol"
    period_parameter: str = "period"


# API routes by endpoint. Unlisted endpoints are treated as snapshot feeds.
ROUTES = {
    "klines": Route("fapi/v1", period_parameter="interval"),
    "indexPriceKlines": Route(
        "fapi/v1", symbol_parameter="pair", period_parameter="interval"
    ),
    "fundingRate": Route("fapi/v1"),
}
SNAPSHOT_ROUTE = Route("futures/data")


class Response(NamedTuple):
    status: int
    body: str
    retry_after_s: float | None = None


def http_get(url: str, timeout_s: float) -> Response:
    """Send a GET request. HTTP errors are returned as responses; only transport failures raise."""
    try:
        response = urlopen(url, timeout=timeout_s)
    except HTTPError as http_error:
        response = http_error
    with response:
        retry_after = response.headers.get("Retry-After", "")
        body = response.read().decode(errors="replace")
        return Response(
            response.status,
            body,
            float(retry_after) if retry_after.isdecimal() else None,
        )


@dataclass(frozen=True)
class ExchangeSource:
    """Page source that fetches from the exchange API at ``base_url``.

    Each call makes a single attempt; ``RateLimitedSource`` handles rate limiting and retries.
    Use ``routes`` to add endpoints for custom feeds.
    """

    base_url: str
    timeout_s: float = 10.0
    routes: Mapping[str, Route] = field(default_factory=dict)
    get: Callable[[str, float], Response] = http_get

    def url(self, request: PageRequest) -> str:
        route = {**ROUTES, **self.routes}.get(request.endpoint, SNAPSHOT_ROUTE)
        parameters = {
            route.symbol_parameter: request.symbol,
            route.period_parameter: request.period,
            "startTime": request.start_time,
            "endTime": request.end_time,
            "limit": request.page_size,
        }
        query = urlencode(
            {name: value for name, value in parameters.items() if value is not None}
        )
        return f"{self.base_url.rstrip('/')}/{route.folder}/{request.endpoint}?{query}"

    def __call__(self, request: PageRequest) -> Reply:
        response = self.get(self.url(request), self.timeout_s)
        return Reply(
            response.status, response.body, retry_after_s=response.retry_after_s
        )
