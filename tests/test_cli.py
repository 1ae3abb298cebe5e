import json

from perplake.cli import main, discover_queries
from perplake.feeds import FEEDS, KLINES
from perplake.sources.catalog import generate_database_name
from perplake.sources.store import MarketStore
from tests.builders import list_data_files, hour, make_page, pages
from tests.comparison import collect_sorted_rows


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_keyword_arguments_to_query(spark, odd_dir, tmp_path):
    settings = "--set limit=1 --set start_ms=2024-03-03T12:00"
    main(
        f"run series_limit_from_start --data {odd_dir} --output {tmp_path}/out {settings}".split()
    )
    result = spark.read.parquet(f"{tmp_path}/out").selectExpr(
        "max(position)", "min(timestamp)"
    )
    assert collect_sorted_rows(result) == [(1, 1709467200000)]


def test_collect_publish_stream_and_query_end_to_end(spark, tmp_path):
    root = f"{tmp_path}/store"
    database = generate_database_name()
    responses = [
        make_page(symbol, {0: 2.0, 1: 3.0}, feed)
        for feed in FEEDS
        for symbol in ("007", "OTHER")
    ]
    pages(spark, *responses).write.parquet(f"{tmp_path}/pages")
    options = f"--symbols 007,NONE --pages {tmp_path}/pages --database {database}"
    main(f"collect --store {root} {options}".split())

    published = spark.sql(f"SELECT symbol, ts, close FROM {database}.feature_matrix")
    assert collect_sorted_rows(published) == [
        ("007", hour(0), 2.0),
        ("007", hour(1), 3.0),
    ]
    report_row = MarketStore(spark, root).reports("collector_reports").first()
    summary = json.loads(report_row.body)["summary"]
    assert summary["007"]["klines"] == {
        "new_rows": 2,
        "total_rows": 2,
        "last_startTime": hour(1),
    }
    assert summary["NONE"]["klines"] == "OK — no new data"

    pages(spark, make_page("007", {1: 4.0}, KLINES, run_id=2)).write.parquet(
        f"{tmp_path}/inbox"
    )
    path_args = f"--landing {tmp_path}/inbox --checkpoint {tmp_path}/seen --matrix {tmp_path}/matrix"
    main(f"stream --store {root} {path_args}".split())
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/matrix").select("close")
    ) == [(2.0,), (4.0,)]
    stored = spark.table(f"{database}.feature_matrix_stored")
    assert collect_sorted_rows(stored.select("close")) == [(2.0,), (4.0,)]

    files_before = list_data_files(root)
    main(f"compact --store {root}".split())
    # The store has no gaps, so this placeholder URL is never requested.
    main(f"repair --store {root} --exchange-url https://exchange.invalid".split())
    assert list_data_files(root) == files_before

    main(f"run latest_features --data {root} --output {tmp_path}/latest".split())
    latest = spark.read.parquet(f"{tmp_path}/latest")
    assert collect_sorted_rows(latest.select("symbol", "close")) == [("007", 4.0)]
