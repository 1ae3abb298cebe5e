"""Fault injection to verify on real data that an interrupted load can be safely rerun."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, max_by

from perplake.feeds import SERIES_KEYS, Feed, Tables
from perplake.operators.frames import main_values
from perplake.plans.ingest.loader import load
from perplake.plans.ingest.planning import with_cursor
from perplake.sources.store import MarketStore


class SimulatedCrash(Exception):
    """Raised to abort a load at an injected failure point."""


class FaultInjectingStore(MarketStore):
    """A store that writes the given feeds' tables, then crashes before any cursor is updated."""

    def __init__(self, store: MarketStore, feeds_to_write: Sequence[Feed]):
        super().__init__(store.spark, store.root, store.feeds)
        self._written = feeds_to_write

    def upsert(self, tables: Tables) -> DataFrame:
        super().upsert({feed: tables[feed] for feed in self._written})
        raise SimulatedCrash


def load_with_simulated_crashes(store: MarketStore, pages: DataFrame) -> None:
    """Crash a load between table writes, again before the cursor update, then run it to completion.

    Attempts share no state other than what is persisted on disk.
    """
    for feeds_to_write in (store.feeds[: len(store.feeds) // 2], store.feeds):
        with suppress(SimulatedCrash):
            load(FaultInjectingStore(store, feeds_to_write), pages)
    load(store, pages)


def summarize_series_state(store: MarketStore) -> DataFrame:
    """Return each series' row counts, latest row and cursor, to detect missing or duplicate rows."""
    by_series = main_values(store.tables()).groupBy(*SERIES_KEYS)
    summary_df = by_series.agg(
        count("*").alias("total_rows"),
        count_distinct("time_ms").alias("distinct_times"),
        F.max("time_ms").alias("last_time"),
        max_by("main_value", "time_ms").alias("last_value"),
    )
    return with_cursor(summary_df, store.cursors())
