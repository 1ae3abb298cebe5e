import itertools
import random

import numpy as np
import pytest

from perplake.llm.extraction import extract_main_text, train_extractor
from perplake.llm.outline import parse_pages
from perplake.llm.tree_model import FRAME, edge_marginals
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "html string, text string"


def labelled_page(seed):
    """Return synthetic HTML and its main text. Even seeds omit semantic tags and class names."""
    rng = random.Random(seed)

    def random_text(max_words):
        return generate_text(rng.random(), rng.randint(1, max_words))

    def wrap(tag, css_class, content):
        return (
            f'<{tag} class="{css_class}">{content}</{tag}>'
            if seed % 2
            else f"<div>{content}</div>"
        )

    headline = random_text(8)
    paragraphs = [random_text(rng.choice([3, 90])) for _ in range(rng.randint(1, 7))]
    menu = wrap(
        "nav", "menu", "".join(f'<a href="/">{random_text(2)}</a> ' for _ in range(4))
    )
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    comments = "".join(
        f"<div><div>{random_text(2)}</div><p>{random_text(90)}</p></div>"
        for _ in range(3)
    )
    article = wrap(
        "article", "story", f"<h1>{headline}</h1>{body}{menu * rng.randint(0, 1)}"
    )
    boilerplate = wrap("section", "comments", comments) * rng.randint(0, 1) + wrap(
        "footer", "", random_text(20)
    )
    return menu + article + boilerplate, "\n".join([headline, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_page, range(120)), (None, "text"), ("<p>html</p>", None)]
    return train_extractor(make_df(spark, LABELLED_SCHEMA, rows))


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;&#32;b&nbsp;\n c<b>d</b><p> &lt;e&gt; ", ["a & b cd", "<e>"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->a",
            ["a"],
        ),
        ("<p><b>a<br><p>b<br>c<br> <br>d<hr>e", ["a", "b c", "d", "e"]),
        ("<div>a<p>b</p>c</div></div></span>d", ["a", "b", "c", "d"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e", list("abcde")),
        ("<p hidden>a</p><p style='display: none'>b<p>c<button>d</button>", ["c"]),
        ("<![odd]><P>1 < 2 &amp", ["1 < 2 &"]),
        pytest.param(f"<p>a &#{'9' * 5000};", ["a \ufffd"], id="endless number"),
        ("<a name=top><p>a <a href=/>b</a> c", ["a b c"]),
        ("<p>cut off <a href='", ["cut off"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for text in parse_pages([html]).texts if text] == blocks


def test_edge_marginals_match_brute_force():
    forest = parse_pages(["<div><p>a</p>b</div><p>c</p>"])
    nodes = np.arange(len(forest.parent))
    potentials = np.random.default_rng(0).normal(size=(len(nodes), 3, 3))
    expected = np.zeros_like(potentials)
    for states in map(np.array, itertools.product(range(3), repeat=len(nodes))):
        edges = nodes, np.where(forest.parent < 0, FRAME, states[forest.parent]), states
        expected[edges] += np.exp(potentials[edges].sum())
    assert np.allclose(edge_marginals(forest, potentials), expected / expected[0].sum())


def test_exact_match_rate_on_held_out_pages(spark, model):
    pages = make_df(
        spark, "html string, wanted string", list(map(labelled_page, range(500, 700)))
    )
    assert extract_main_text(pages, model).filter("text = wanted").count() >= 195


def test_handles_edge_case_pages(spark, model):
    lines = [generate_text(seed, 30) for seed in range(10_000)]
    long_html = f"<article><h1>Title</h1>{''.join(f'<p>{line}' for line in lines)}"
    rows = [
        (None, ""),
        ("", ""),
        ("<div>" * 3000, ""),
        (long_html, "\n".join(["Title", *lines])),
    ]
    rows += [labelled_page(1)] * 2
    pages = with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, [(html, "stale") for html, _ in rows])
    )
    result = extract_main_text(pages, model)
    assert_same_rows(collect_sorted_rows(result.select("html", "text")), rows)
    assert preserves_conflicting_columns(result)
    assert extract_main_text(pages.limit(0), model).collect() == []


def test_training_requires_a_labelled_page(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(make_df(spark, LABELLED_SCHEMA, [(None, None)]))
