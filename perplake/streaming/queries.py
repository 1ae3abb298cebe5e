"""Run each streaming job to completion on a replay of a data folder's pages or trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perplake.feeds import CANDLE_FEEDS
from perplake.folders import materialize, scratch_path
from perplake.functions.times import epoch_ms
from perplake.operators.frames import join_null_safe, union_all
from perplake.plans.features.serving import ServedMatrix
from perplake.plans.ingest.loader import upsert_rows
from perplake.session import packing_small_files
from perplake.sources.catalog import temporary_database
from perplake.sources.data_folder import DataFolder
from perplake.sources.replies import FETCH_KEY, matches_feed_endpoints
from perplake.streaming.basis import basis_table, start_basis
from perplake.streaming.health import SeriesHealth
from perplake.streaming.trades import (
    bar_table,
    start_bars,
    start_taker_flow,
    taker_flow_table,
)

PUBLISHED_MS = epoch_ms("2024-01-01")
STREAMED_FROM_MS = epoch_ms("2024-03-06")
