import pyarrow.parquet as pq

from perplake.llm.duckdb_sql import URL_VERDICTS
from perplake.llm.queries import url_verdicts
from perplake.llm.url_filters import Rule, index_rules, apply_url_rules, create_rules_df
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns

# All URLs in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://a.net?x=/",
    "HTTP://WWW.Example.NET/en/x?y#z",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://example.net:80/en/",
    "http://example.net.example/de/",
    "http://x.example/example.com/de/",
    "http://x.example/?to=http://example.com/de/",
    "http://É.example.org/fr/é\n",
    "http://casino.example.org/fr/",
    "http://poker-pills.example",
    "http://occasinos.example/casino",
    "http://" + "a." * 50_000 + "example.com/de/" + "b/" * 50_000,
]


def test_edge_case_urls_match_reference_sql(spark, tmp_path):
    pages = make_df(
        spark, "page_id long, url string", list(enumerate(EDGE_CASE_URLS * 2))
    )
    pq.write_table(
        with_conflicting_columns(pages).toArrow(), tmp_path / "pages.parquet"
    )
    assert_matches_sql(url_verdicts(spark, str(tmp_path)), URL_VERDICTS, str(tmp_path))


def test_sample_matches_reference_sql_and_prunes_html_column(spark, sample_dir):
    result = url_verdicts(spark, sample_dir)
    assert assert_matches_sql(result, URL_VERDICTS, sample_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "html" not in plan and "Python" not in plan


def test_wildcards_priorities_and_ties(spark):
    rules = [
        Rule("block", "*", "/*/ads^"),
        Rule("block", "track*.example"),
        Rule("block", "a.example", "/x+(y"),
        Rule("block", "*zz*"),
        Rule("allow", "tie.example"),
        Rule("block", "tie.example"),
        Rule("allow", "ok.example", priority=1),
        Rule("block", "long.ok.example", "/"),
        Rule("block", None, "/anywhere", None),
    ]
    expected = [
        ("s://b.example/x/ads/1", "*/*/ads^", "block"),
        ("s://b.example/x/adsorb", None, "unknown"),
        ("s://eu.tracker.example", "track*.example", "block"),
        ("s://track/er.example", None, "unknown"),
        ("s://a.example/x+(yz", "a.example/x+(y", "block"),
        ("s://a.example/xx(y", None, "unknown"),
        ("s://fuzzy.example/", "*zz*", "block"),
        ("s://tie.example", "tie.example", "block"),
        ("s://tie.example", "tie.example", "block"),
        ("s://long.ok.example/", "ok.example", "allow"),
        ("s://c.example/anywhere-else", "*/anywhere", "block"),
    ]
    urls = with_conflicting_columns(
        make_df(spark, "url string", [row[:1] for row in expected])
    )
    result = apply_url_rules(urls, create_rules_df(spark, rules), default="unknown")
    assert_same_rows(
        collect_sorted_rows(result.select("url", "rule", "verdict")), expected
    )
    assert preserves_conflicting_columns(result)


def test_rule_is_indexed_by_least_frequent_complete_token(spark):
    tokens = make_df(
        spark, "token string", [("example",)] * 5 + [("shop",)] * 3 + [("cart",)]
    )
    rules = [Rule("block", "shop.example", path) for path in ("/cart/", "/cart")]
    index = index_rules(
        create_rules_df(spark, [*rules, Rule("block", "*shop*")]), tokens
    )
    expected = [
        ("*shop*", ""),
        ("shop.example/cart", "shop"),
        ("shop.example/cart/", "cart"),
    ]
    assert_same_rows(collect_sorted_rows(index.select("rule", "token")), expected)


def test_handles_empty_rules_and_empty_input(spark):
    urls = make_df(spark, "url string", [("s://a.example/",)])
    assert collect_sorted_rows(
        apply_url_rules(urls, create_rules_df(spark, [])).select("verdict")
    ) == [("allow",)]
    assert (
        apply_url_rules(
            urls.limit(0), create_rules_df(spark, [Rule("block", "a")])
        ).collect()
        == []
    )
