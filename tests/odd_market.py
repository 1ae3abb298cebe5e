"""Generate a small edge-case dataset. All data, including corrupted responses, is synthetic."""

import itertools
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from perplake.feeds import FEEDS, FUNDING, INDEX_KLINES, KLINES, PERIODIC_FEEDS, Feed
from perplake.functions.times import DAY_MS, HOUR_MS, PERIOD_WIDTHS, epoch_ms
from perplake.plans.features.serving import MATRIX_SCHEMA
from perplake.plans.ingest.queries import LIQUIDATIONS
from perplake.sources.data_folder import CONFIG_SCHEMA
from perplake.sources.objects import OBJECT_SCHEMA
from perplake.sources.recorded import RECORD_SCHEMA
from perplake.sources.replies import PAGE_SCHEMA
from perplake.sources.store import CURSOR_SCHEMA
from perplake.sources.trades import TRADE_SCHEMA

STORED_UNTIL = epoch_ms("2024-03-04")

# (symbol, period, bar count). LONG spans a year boundary and several time blocks. The last two
# symbols sort differently by UTF-8 bytes than by UTF-16 code units.
SERIES = [
    ("LONG", "1h", 3600),
    ("long", "1h", 220),
    ("007", "1h", 260),
    ("007", "15m", 200),
    ("007", "4h", 40),
    ("7", "5m", 150),
    ("7", "1d", 80),
    ("ØRE/USD %20=:'", "1h", 200),
    ("ØRE/USD %20=:'", "60m", 10),
    ("", "1h", 60),
    ("ｚ", "1h", 180),
    ("😀", "1h", 180),
]
EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -1.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    "n/a",
    "1,5",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    " 1",
    "1e2",
    "+.5",
    True,
    {},
]
BAD_RESPONSES = [
    (429, '{"code":-1,"msg":"slow down"}'),
    (200, '{"code":-2}'),
    (502, "<html></html>"),
    (200, '[{"timestamp":1},{"time'),
    (200, "[] trailing"),
    (200, ""),
    (200, None),
    (500, "[]"),
    (None, None),
    (None, "{}"),
]
_ARROW_TYPES = {"bigint": "int64", "int": "int32"}


def write_edge_case_market(
    folder: Path, *, seed: int = 7, keep_rows: bool = True
) -> str:
    generator = _MarketDataGenerator(random.Random(seed))
    tables = {feed.table: (feed.schema, generator.stored(feed)) for feed in FEEDS}
    tables |= {
        "api_pages": (PAGE_SCHEMA, generator.pages()),
        "series_cursors": (CURSOR_SCHEMA, generator.cursors()),
        "collector_configs": (CONFIG_SCHEMA, _make_collector_configs()),
        "trades": (TRADE_SCHEMA, generator.trades()),
        "lake_objects": (OBJECT_SCHEMA, _make_cursor_objects()),
        "exchange_records": (RECORD_SCHEMA, generator.exchange_records()),
        "volatile_matrix": (MATRIX_SCHEMA, [{"symbol": "A", "ts": STORED_UNTIL}]),
    }
    for name, (ddl, rows) in tables.items():
        fields = [column.replace("`", "").split() for column in ddl.split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES.get(dtype, dtype)) for column, dtype in fields]
        )
        generator.dice.shuffle(rows)
        table = pa.Table.from_pylist(rows if keep_rows else [], schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class _MarketDataGenerator:
    def __init__(self, rng: random.Random):
        self.dice = rng

    def stored(self, feed: Feed) -> list[dict]:
        rows = []
        for symbol, period, width, num_bars in _get_feed_series(feed):
            for bars_ago in range(1, num_bars + 1):
                time = STORED_UNTIL - bars_ago * width
                hours_ago = bars_ago * width // HOUR_MS
                # LONG has a gap longer than a time block, and an even longer gap in funding data.
                if (
                    symbol == "LONG"
                    and (300 if feed == FUNDING else 1200) < hours_ago < 3300
                ):
                    continue
                delays = self.dice.choices([[0], [], [3], [0, 1000]], [94, 2, 2, 2])[0]
                rows += [
                    self._spoiled(feed, symbol, period, time + delay, width)
                    for delay in delays
                ]
        return rows

    def cursors(self) -> list[dict]:
        return [
            {
                "endpoint": feed.endpoint,
                "symbol": symbol,
                "period": period,
                "last_starttime": STORED_UNTIL
                + width * self.dice.choice([-1, -1, -5, 3]),
                "update_time": STORED_UNTIL,
                "update_time_utc": "2024-03-04T00:00:00+00:00",
            }
            for feed in FEEDS
            for symbol, period, width, _ in _get_feed_series(feed, ("GONE", "1h", 0))
            if self.dice.random() < 0.8
        ]

    def pages(self) -> list[dict]:
        pages = []
        for run_id, feed in itertools.product(range(1, 5), (*FEEDS, LIQUIDATIONS)):
            invalid_series = ("007", "1h" if feed == FUNDING else None, HOUR_MS, 0)
            for symbol, period, width, _ in [
                *_get_feed_series(feed, ("NEW", "1h", 0)),
                invalid_series,
            ]:
                metadata = {
                    "endpoint": feed.endpoint,
                    "symbol": symbol,
                    "period": period,
                }
                metadata |= {"run_id": run_id, "collector_id": self.dice.randrange(3)}
                pages += [
                    metadata | page for page in self._fetch(feed, symbol, width, run_id)
                ]
        bad_request = {
            "endpoint": "klines",
            "symbol": "NO SUCH",
            "period": "1h",
            "status": 400,
        }
        pages.append(pages[0] | bad_request | {"body": '{"msg":""}', "error": None})
        self.dice.shuffle(pages)
        pages = [page | {"page_id": page_id} for page_id, page in enumerate(pages)]
        return pages + self.dice.sample(pages, 40)

    def exchange_records(self) -> list[dict]:
        records = []
        for feed in PERIODIC_FEEDS:
            for symbol, period, width, num_bars in _get_feed_series(feed):
                metadata = {
                    "endpoint": feed.endpoint,
                    "symbol": symbol,
                    "period": period,
                }
                for bars_ago in range(1, num_bars + 1):
                    for delay in self.dice.choices(
                        [[0], [], [3], [0, 9]], [7, 1, 1, 1]
                    )[0]:
                        time = STORED_UNTIL - bars_ago * width + delay
                        payload_time = self._sometimes(
                            time, [time - width, time + width], 0.1
                        )
                        text = json.dumps(
                            self._record(feed, symbol, payload_time, width)
                        )
                        record = self._sometimes(
                            text, [text[:-9]], 0.1 if bars_ago < 200 else 0
                        )
                        records.append(metadata | {"time_ms": time, "record": record})
        return records

    def trades(self) -> list[dict]:
        trades = []
        for trade_id in self.dice.sample(range(-500, 5000), 1500):
            time = (
                STORED_UNTIL
                + self.dice.randrange(-150, 150) * 60_000
                - self.dice.randrange(2)
            )
            trades.append(
                {
                    "trade_id": trade_id,
                    "symbol": self.dice.choice(["LONG", self.dice.choice(SERIES)[0]]),
                    "trade_time": time,
                    "price": self._sometimes(
                        self.dice.uniform(90, 110), EDGE_CASE_NUMBERS, 0.05
                    ),
                    "qty": self._sometimes(
                        self.dice.expovariate(1), EDGE_CASE_NUMBERS, 0.05
                    ),
                    "is_buyer_maker": self.dice.choice([True, False, False, None]),
                    "received_at": time + self.dice.choice([0, 0, 0, 6 * HOUR_MS]),
                }
            )
        return trades + self.dice.sample(trades, 100) + [trades[0]] * 200

    def _fetch(self, feed: Feed, symbol: str, width: int, run_id: int) -> list[dict]:
        fetched_at = STORED_UNTIL + DAY_MS * self.dice.choice([run_id, run_id, 2]) - 1
        start = STORED_UNTIL + width * self.dice.choice([-30, -3, 0, 5 * run_id])
        pages = []
        for page_no in self.dice.choice(
            [[1], [1], [1, 2], [1, 2], [1, 3], [2], [1, 1]]
        ):
            times = [
                start + width * step
                for step in range(self.dice.choice([0, 12, 20, 20]))
            ]
            records = [
                self._record(feed, symbol, time, width) for time in times + times[3:5]
            ]
            if self.dice.random() < 0.15:
                records[1:1] = [
                    None,
                    5,
                    "text",
                    [],
                    {},
                    self._record(feed, symbol, 10**12, width),
                ]
            status, body = self._sometimes(
                (200, json.dumps(records)), BAD_RESPONSES, 0.12
            )
            pages.append(
                {"page_no": page_no, "start_time": start, "fetched_at": fetched_at}
            )
            pages[-1] |= {
                "status": status,
                "body": body,
                "error": None if status else "timed out",
            }
            start = max(times, default=start) + self.dice.choice([1, width])
        return pages

    def _record(self, feed: Feed, symbol: str, time: int, width: int) -> list | dict:
        row = self._row(feed, symbol, time, width)
        values = {
            field: self._sometimes(self._maybe_quoted(row[field.name]), EDGE_CASE_TEXTS)
            for field in feed.fields
        }
        if feed.positional:
            by_slot = {field.slot: value for field, value in values.items()}
            return [
                by_slot.get(slot, "0") for slot in range(self._sometimes(12, [5, 9]))
            ]
        by_name = {field.source_name: value for field, value in values.items()}
        return {
            self._sometimes(name, [name.upper()]): value
            for name, value in by_name.items()
        }

    def _spoiled(
        self, feed: Feed, symbol: str, period: str | None, time: int, width: int
    ) -> dict:
        row = self._row(feed, symbol, time, width) | {
            "symbol": symbol,
            "period": period,
        }
        double_cols = [
            field.name for field in feed.fields if field.sql_type == "double"
        ]
        return row | {
            name: self._sometimes(row[name], EDGE_CASE_NUMBERS) for name in double_cols
        }

    def _row(self, feed: Feed, symbol: str, time: int, width: int) -> dict:
        # Symbols of equal length have correlated prices. Integer closes produce tied peaks.
        price_offset = random.Random(f"{len(symbol)} {time // HOUR_MS}").gauss(0, 8)
        close = round(
            1000 + price_offset + self.dice.gauss(0, 2), 0 if feed == KLINES else 3
        )
        long_share = self.dice.choice(
            [0.5, round(self.dice.uniform(0.3, 0.7), 4), 0.45, 0.6]
        )
        volume = float(self.dice.randrange(20, 90))
        defaults = {field.name: self.dice.randrange(50, 56) for field in feed.fields}
        return defaults | {
            feed.time: time,
            "close_time": time + width - 1,
            "open": close + self.dice.choice([-2, 0, 3]),
            "high": close + self.dice.randrange(2, 12),
            "low": close - self.dice.randrange(1, 12),
            "close": 1000.0 if feed == INDEX_KLINES and symbol == "" else close,
            "volume": volume,
            "num_trades": self._sometimes(7, [None, -1]),
            "taker_buy_base": self._sometimes(
                float(self.dice.randrange(20)), [volume, 2 * volume]
            ),
            "fundingrate": self.dice.choice(
                [0.0001, round(self.dice.gauss(0, 0.0003), 8)]
            ),
            "longaccount": long_share,
            "shortaccount": 1 - long_share,
            "longshortratio": round(long_share / (1 - long_share), 4),
        }

    def _maybe_quoted(self, number: float | None) -> object:
        return self.dice.choice([str(number), number])

    def _sometimes(
        self, default: object, alternatives: list, probability: float = 0.02
    ) -> object:
        return (
            self.dice.choice(alternatives)
            if self.dice.random() < probability
            else default
        )


def _get_feed_series(feed: Feed, *extra_series: tuple) -> list[tuple]:
    """Return (symbol, period, width in ms, row count) for each series in the feed."""
    all_series = [*SERIES, *extra_series]
    if feed == FUNDING:
        bar_counts = {
            symbol: count
            for symbol, _, count in reversed(all_series)
            if symbol != "long"
        }
        return [
            (symbol, None, 8 * HOUR_MS, count // 8 + 2)
            for symbol, count in bar_counts.items()
        ]
    return [
        (symbol, period, PERIOD_WIDTHS.get(period, HOUR_MS), count)
        for symbol, period, count in all_series
    ]


def _make_collector_configs() -> list[dict]:
    configs = [
        ("LONG, 007\t, ,NEW\n,LONG,　😀,NO SUCH", "1h"),
        ('long,LONG,ØRE/USD %20=:\',ｚ,say "hi"\\', None),
        ("007,7", "15m"),
        ("ØRE/USD %20=:'", "60m"),
        (" , ", "1h"),
        ("", "1d"),
    ]
    return [
        {"collector_id": collector_id, "symbols": symbols, "period": period}
        for collector_id, (symbols, period) in enumerate(configs)
    ]


def _make_cursor_objects() -> list[dict]:
    contents = {
        "007-klines-period=1h.json": b'{"last_startTime": 5, "update_time_UTC": "2024-01-01"}',
        "Ø +%41-fundingRate-period=None.json": b'{\n "last_startTime": 6,\n "update_time": 7\n}\n',
        "A-B/C-klines-period=4h.json": b'{"last_startTime": 8, "update_time": "soon"}',
        "CUT-klines-period=1h.json": b'{"last_startTime": 5, "upd',
        "EMPTY-klines-period=1h.json": b"",
        "CASE-klines-period=1h.json": b'{"last_starttime": 5}',
        "TEXT-klines-period=1h.json": b'{"last_startTime": "soon", "update_time": 1}',
        "LIST-klines-period=1h.json": b'[{"last_startTime": 5}]',
        "TWO-klines-period=1h.json": b'{"last_startTime": 5}{"last_startTime": 6}',
        "BYTES-klines-period=1h.json": b'{"last_startTime": 5, "x": "\xff"}',
        "A-unknownFeed-period=1h.json": b'{"last_startTime": 5}',
        "A-klines-period=1h.json.bak": b'{"last_startTime": 5}',
    }
    return [
        {"object_key": f"market-lake/_watermark/{name}", "content": content}
        for name, content in contents.items()
    ]
