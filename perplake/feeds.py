"""Declarative definitions of the collected datasets, so a single loader can handle all of them.

A *series* is keyed by (endpoint, symbol, period). Funding series have a null period.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

SERIES_KEYS = ("endpoint", "symbol", "period")

# 2019-09-05 UTC, when the futures market opened; the initial load backfills from here.
MARKET_LAUNCH_MS = 1567641600000


@dataclass(frozen=True)
class Field:
    """A numeric record field. ``slot`` is its index when records are arrays rather than objects."""

    source_name: str
    sql_type: Literal["double", "bigint"] = "double"
    slot: int | None = None

    @property
    def name(self) -> str:
        return self.source_name.lower()


@dataclass(frozen=True)
class Feed:
    """Configuration for requesting, parsing and storing one endpoint's data.

    Attributes:
        endpoint: Name of the feed in the source API.
        table: Name of the table that serves the feed.
        fields: Numeric record fields. The first is the timestamp in epoch milliseconds.
        main_value: Representative value column, used in cross-feed listings.
        period: Whether a period is required, absent or optional for this feed's series.
        closes_at: Column holding the time a record becomes final, if records can be incomplete.
        history_start: Start time for a series without a cursor; None uses the source's default.
        page_size: Number of records in a full page.
        max_pages: Maximum requests per series per run; None fetches all pages.
    """

    endpoint: str
    table: str
    fields: tuple[Field, ...]
    main_value: str
    period: Literal["required", "absent", "optional"] = "required"
    closes_at: str | None = None
    history_start: int | None = None
    page_size: int = 500
    max_pages: int | None = 1

    def __post_init__(self) -> None:
        for name in (
            self.endpoint,
            self.table,
            *[field.source_name for field in self.fields],
        ):
            if not re.fullmatch(r"[\w-]+", name):
                raise ValueError(
                    f"{name!r} cannot be used in a path or as a column name"
                )
        if not self.fields or self.fields[0].sql_type != "bigint":
            raise ValueError(
                f"{self.endpoint}: the first field must be the time, a bigint"
            )
        if len({field.slot is None for field in self.fields}) > 1:
            raise ValueError(
                f"{self.endpoint}: give a slot for every field or for none"
            )
        for column in (self.main_value, self.closes_at):
            if column is not None and column not in self.values:
                raise ValueError(
                    f"{self.endpoint}: {column!r} is not one of {self.values}"
                )

    @property
    def time(self) -> str:
        return self.fields[0].name

    @property
    def values(self) -> list[str]:
        return [field.name for field in self.fields[1:]]

    @property
    def positional(self) -> bool:
        return self.fields[0].slot is not None

    @property
    def series_columns(self) -> list[str]:
        return ["symbol"] if self.period == "absent" else ["symbol", "period"]

    @property
    def key(self) -> list[str]:
        return [*self.series_columns, self.time]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.values]

    @property
    def schema(self) -> str:
        string_columns = [f"`{name}` string" for name in self.series_columns]
        numeric_columns = [f"`{field.name}` {field.sql_type}" for field in self.fields]
        return ", ".join(string_columns + numeric_columns)


# Maps each feed to a DataFrame with that feed's columns.
Tables = Mapping[Feed, DataFrame]

KLINES = Feed(
    endpoint="klines",
    table="klines",
    fields=(
        Field("open_time", "bigint", slot=0),
        Field("open", slot=1),
        Field("high", slot=2),
        Field("low", slot=3),
        Field("close", slot=4),
        Field("volume", slot=5),
        Field("close_time", "bigint", slot=6),
        Field("quote_volume", slot=7),
        Field("num_trades", "bigint", slot=8),
        Field("taker_buy_base", slot=9),
        Field("taker_buy_quote", slot=10),
    ),
    main_value="close",
    closes_at="close_time",
    history_start=MARKET_LAUNCH_MS,
    page_size=1500,
    max_pages=None,
)

INDEX_KLINES = Feed(
    endpoint="indexPriceKlines",
    table="index_price_klines",
    fields=(
        Field("open_time", "bigint", slot=0),
        Field("open", slot=1),
        Field("high", slot=2),
        Field("low", slot=3),
        Field("close", slot=4),
        Field("close_time", "bigint", slot=6),
    ),
    main_value="close",
    closes_at="close_time",
    history_start=MARKET_LAUNCH_MS,
    page_size=1500,
    max_pages=None,
)

FUNDING = Feed(
    endpoint="fundingRate",
    table="funding_rate",
    fields=(Field("fundingTime", "bigint"), Field("fundingRate"), Field("markPrice")),
    main_value="fundingrate",
    period="absent",
    history_start=MARKET_LAUNCH_MS,
    page_size=1000,
    max_pages=None,
)

OPEN_INTEREST = Feed(
    endpoint="openInterestHist",
    table="open_interest",
    fields=(
        Field("timestamp", "bigint"),
        Field("sumOpenInterest"),
        Field("sumOpenInterestValue"),
        Field("CMCCirculatingSupply"),
    ),
    main_value="sumopeninterest",
)


def _build_long_short_feed(endpoint: str, table: str) -> Feed:
    fields = (
        Field("timestamp", "bigint"),
        Field("longAccount"),
        Field("longShortRatio"),
        Field("shortAccount"),
    )
    return Feed(endpoint, table, fields, main_value="longshortratio")


GLOBAL_ACCOUNTS = _build_long_short_feed(
    "globalLongShortAccountRatio", "global_ls_account_ratio"
)
TOP_ACCOUNTS = _build_long_short_feed(
    "topLongShortAccountRatio", "top_ls_account_ratio"
)
TOP_POSITIONS = _build_long_short_feed(
    "topLongShortPositionRatio", "top_ls_position_ratio"
)

CANDLE_FEEDS = (KLINES, INDEX_KLINES)
PAGED_FEEDS = (*CANDLE_FEEDS, FUNDING)
RATIO_FEEDS = (GLOBAL_ACCOUNTS, TOP_ACCOUNTS, TOP_POSITIONS)
SNAPSHOT_FEEDS = (OPEN_INTEREST, *RATIO_FEEDS)
PERIODIC_FEEDS = (*CANDLE_FEEDS, *SNAPSHOT_FEEDS)
FEEDS = (*PAGED_FEEDS, *SNAPSHOT_FEEDS)
