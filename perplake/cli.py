"""The command line: ``python -m perplake``, or ``spark-submit perplake/__main__.py``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from perplake.feeds import PERIODIC_FEEDS
from perplake.functions.times import HOUR_MS, HOURLY, PERIOD_WIDTHS, epoch_ms, now_ms
from perplake.plans.features import queries as feature_queries
from perplake.plans.features.serving import ServedMatrix
from perplake.plans.features.view import STORED_NAME, publish
from perplake.plans.ingest import queries as ingest_queries
from perplake.plans.ingest.collection import fetch_configured, run_collection
from perplake.plans.ingest.planning import build_collector_configs
from perplake.plans.ingest.repair import repair_gaps
from perplake.plans.ingest.reports import collector_reports
from perplake.plans.lake import legacy
from perplake.plans.lake import queries as lake_queries
from perplake.plans.lake.export import export_with_source_names
from perplake.plans.market import queries as market_queries
from perplake.plans.models import queries as model_queries
from perplake.plans.quality import queries as quality_queries
from perplake.session import CHEAP_PROCESSES
from perplake.sources.data_folder import CONFIG_SCHEMA
from perplake.sources.exchange import DEFAULT_REQUESTS_PER_SECOND, ExchangeSource
from perplake.sources.replies import read_pages
from perplake.sources.store import MarketStore, landing_path
from perplake.streaming import queries as stream_queries
from perplake.streaming.ingest import start_ingest
from perplake.streaming.runtime import Inbox

_QUERY_MODULES = (
    ingest_queries,
    lake_queries,
    feature_queries,
    quality_queries,
    market_queries,
    model_queries,
    stream_queries,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the ``queries`` modules."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("perplake")
    builder.config("spark.driver.defaultJavaOptions", CHEAP_PROCESSES)
    # Recording the call site of every column expression triples the time to build a plan.
    builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    # One load compiles more classes than the default cache holds, so every trigger would recompile.
    return builder.config("spark.sql.codegen.cache.maxEntries", "2000").getOrCreate()


def _collect(options: argparse.Namespace) -> None:
    """Fetch or read replies, load them into the store, and report."""
    spark = _get_spark_session()
    store = MarketStore(spark, options.store)
    lookback_ms = options.lookback_hours * HOUR_MS
    if options.configs:
        configs = spark.read.schema(CONFIG_SCHEMA).parquet(options.configs)
    else:
        configs = build_collector_configs(spark, options.symbols, options.period)

    store.recover()
    if options.pages:
        pages = read_pages(spark, options.pages)
    else:
        pages = fetch_configured(
            configs,
            store.cursors(),
            ExchangeSource(options.exchange_url),
            landing_path(store.root),
            lookback_ms=lookback_ms,
            max_concurrent=options.max_concurrent,
            requests_per_second=options.requests_per_second,
        )
    summary = run_collection(store, configs, pages, lookback_ms=lookback_ms)
    store.add_report("collector_reports", collector_reports(configs, summary))
    if options.database and not spark.catalog.tableExists(
        f"{options.database}.{STORED_NAME}"
    ):
        publish(spark, store.root, options.database)
    totals = [count("*").alias("series"), F.sum("new_rows").alias("new_rows")]
    summary.groupBy("status").agg(*totals).show()


def _stream(options: argparse.Namespace) -> None:
    """Ingest the page files that land in a folder."""
    spark = _get_spark_session()
    store = MarketStore(spark, options.store)
    matrix = ServedMatrix(spark, options.matrix) if options.matrix else None
    if matrix and matrix.read().isEmpty():
        matrix.build(store.tables(HOURLY))
    inbox = Inbox(
        spark,
        options.landing,
        options.checkpoint,
        options.files_per_trigger,
        options.interval,
    )
    start_ingest(inbox, store, matrix).awaitTermination()


def _repair(options: argparse.Namespace) -> None:
    """Fetch and load what is missing inside the stored series."""
    outcomes = repair_gaps(
        MarketStore(_get_spark_session(), options.store, PERIODIC_FEEDS),
        ExchangeSource(options.exchange_url),
        clock_ms=now_ms(),
        max_concurrent=options.max_concurrent,
        requests_per_second=options.requests_per_second,
    )
    outcomes.groupBy("status").sum("new_rows", "still_missing").show()


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files that loads leave."""
    MarketStore(_get_spark_session(), options.store).compact()


def _import(options: argparse.Namespace) -> None:
    """Import a one-file-per-series lake and its cursors."""
    store = MarketStore(_get_spark_session(), options.store)
    unreadable = legacy.import_series_files(store, options.lake, options.prefix)
    cursors = legacy.import_cursor_files(
        store, options.lake, options.prefix, without=unreadable
    )
    print(f"unreadable data files: {unreadable.count()}")
    print(f"unreadable cursor files: {cursors.filter('NOT readable').count()}")


def _export(options: argparse.Namespace) -> None:
    """Copy the store into a new lake whose files carry the exchange's field names."""
    files = export_with_source_names(
        MarketStore(_get_spark_session(), options.store).tables(), options.lake
    )
    print(f"files written: {files}")


def _publish(options: argparse.Namespace) -> None:
    """Declare the store's tables and its matrix in the catalog; loads then keep them current."""
    publish(_get_spark_session(), options.store, options.database)


def _run(options: argparse.Namespace) -> None:
    """Run a query over a data folder or a store."""
    result = discover_queries()[options.query](
        _get_spark_session(), options.data, **dict(options.set)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list(_options: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _setting(text: str) -> tuple[str, int | str]:
    """``name=value``. A name ending in ``_ms`` also takes an ISO 8601 time, or ``now``."""
    name, value = text.split("=", 1)
    if value.isdecimal():
        return name, int(value)
    if name.endswith("_ms"):
        return name, now_ms() if value == "now" else epoch_ms(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="perplake", description="Futures market data on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(handler: Callable, *, store: bool = True) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if store:
            subparser.add_argument(
                "--store", required=True, help="the root of the store"
            )
        return subparser

    collect = command(_collect)
    settings = collect.add_mutually_exclusive_group(required=True)
    settings.add_argument(
        "--symbols", action="append", help="one collector's list, with commas"
    )
    settings.add_argument("--configs", help="a Parquet table of collector settings")
    collect.add_argument("--period", choices=PERIOD_WIDTHS, default=HOURLY)
    replies = collect.add_mutually_exclusive_group(required=True)
    replies.add_argument(
        "--exchange-url", help="fetch from the exchange at this address"
    )
    replies.add_argument("--pages", help="load the replies already landed here")
    collect.add_argument(
        "--lookback-hours", type=int, default=0, help="reach behind the cursors"
    )
    collect.add_argument(
        "--database", help="publish the store here, unless it already is"
    )

    repair = command(_repair)
    repair.add_argument("--exchange-url", required=True)
    for fetch in (collect, repair):
        fetch.add_argument("--max-concurrent", type=int, default=8)
        fetch.add_argument(
            "--requests-per-second", type=float, default=DEFAULT_REQUESTS_PER_SECOND
        )
    command(_compact)

    stream = command(_stream)
    stream.add_argument(
        "--landing", required=True, help="the folder that page files land in"
    )
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument(
        "--matrix", help="also keep a copy of the feature matrix current here"
    )
    stream.add_argument("--files-per-trigger", type=int)
    stream.add_argument("--interval", help="keep running, with a trigger this often")

    lake = command(_import)
    lake.add_argument("--lake", required=True, help="the folder that holds the prefix")
    lake.add_argument("--prefix", default=legacy.DEFAULT_PREFIX)

    command(_export).add_argument(
        "--lake", required=True, help="a folder that does not exist yet"
    )
    command(_publish).add_argument("--database", required=True)

    run = command(_run, store=False)
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument(
        "--data", required=True, help="a data folder or the root of a store"
    )
    run.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    run.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword argument of the query, such as clock_ms=now or cutoff_ms=2024-03-01",
    )

    command(_list, store=False)
    return parser
