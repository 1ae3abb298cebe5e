"""Test that decoding API responses avoids extra shuffles and parsing. Responses are synthetic."""

from pyspark.sql.functions import col, raise_error

from perplake.feeds import FUNDING, KLINES
from perplake.functions import payloads
from perplake.operators.latest import keep_latest_per_key
from perplake.plans.ingest import loader
from perplake.sources.replies import ARRIVAL_ORDER, to_typed_rows
from tests.builders import make_df, hour, make_page, pages
from tests.comparison import collect_sorted_rows


def test_deduplication_does_not_shuffle_decoded_records(spark, capsys):
    pages_df = pages(
        spark, make_page("A", {0: 1.0, 1: 1.0}), make_page("A", {1: 2.0}, run_id=2)
    )
    fetches = loader.validate_fetches(pages_df, [KLINES], None)
    latest_df = keep_latest_per_key(
        loader.extract_eligible_records(pages_df, [KLINES], fetches),
        loader.RECORD_KEY,
        ARRIVAL_ORDER,
    )
    latest_df.explain()
    plan_after_decoding, _ = capsys.readouterr().out.split("Generate")
    assert "Exchange" not in plan_after_decoding
    closes = to_typed_rows(latest_df, KLINES).select("open_time", "close")
    assert collect_sorted_rows(closes) == [(hour(0), 1.0), (hour(1), 2.0)]


def test_typical_body_skips_trailing_member_check(spark, monkeypatch):
    monkeypatch.setattr(
        payloads, "_is_alone", lambda text: raise_error(col(text)).isNull()
    )
    pages_df = pages(
        spark, *[make_page("A", {0: 1.0, 1: 1.0}, feed) for feed in (KLINES, FUNDING)]
    )
    assert collect_sorted_rows(pages_df.select(payloads.json_array_size("body"))) == [
        (2,),
        (2,),
    ]


def test_json_array_size_rejects_trailing_content(spark):
    suffixes = [
        ',"a":1',
        ' \n,\t"a":[2]',
        ",'a':1",
        ",a:1",
        ",[2]",
        "[2]",
        "]",
        "}",
        ",",
        " x",
    ]
    expected = {f"[1]{suffix}": None for suffix in suffixes} | {
        '[[1],"a"]': 2,
        " [1] \n": 1,
    }
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(df.select("text", payloads.json_array_size("text")).collect()) == expected
    )


def test_reading_decoded_batch_does_not_reparse_numbers(spark, capsys):
    pages_df = pages(spark, make_page("A", {0: 1.5}), make_page("A", {0: 2.5}, FUNDING))
    tables = loader.decode_batch(pages_df, [KLINES, FUNDING], None).tables()
    tables[KLINES].explain()
    assert "RLIKE" not in capsys.readouterr().out
    assert collect_sorted_rows(tables[KLINES].select("close", "num_trades")) == [
        (1.5, 3)
    ]
    assert collect_sorted_rows(tables[FUNDING].select(*FUNDING.columns)) == [
        ("A", hour(0), 2.5, 2.5)
    ]
