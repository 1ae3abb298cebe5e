import os
import random
from collections import defaultdict

import pytest

from perplake.folders import ScratchSpace
from perplake.llm import line_dedup, suffix_array
from perplake.llm.line_dedup import remove_repeated_lines
from perplake.llm.queries import deduplicated_lines
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    make_edge_case_rows,
    load_sample_texts,
)

LONG = "a line that is long enough by itself"


def index_short_runs(texts, min_chars):
    doc_ids_by_run = defaultdict(set)
    for doc_id, text in texts.items():
        lines = text.split("\n")
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                if len(run := "\n".join(lines[start:end])) >= min_chars:
                    break
                doc_ids_by_run[run].add(doc_id)
    return doc_ids_by_run


def brute_force_dedup(texts, min_chars, min_documents=3):
    """Deduplicate lines by comparing each line-level suffix with every earlier suffix."""

    def is_long_or_common(run):
        return len(run) >= min_chars or (
            run.strip() and len(doc_ids_by_run[run]) >= min_documents
        )

    seen_suffixes = defaultdict(list)
    result = []
    doc_ids_by_run = index_short_runs(texts, min_chars)
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        for start, line in enumerate(lines):
            prefixes = (
                os.path.commonprefix([lines[start:], suffix])
                for suffix in seen_suffixes[line]
            )
            run = max(prefixes, key=len, default=[])
            while run and not is_long_or_common("\n".join(run)):
                run = run[:-1]
            removed_indices.update(range(start, start + len(run)))
            seen_suffixes[line].append(lines[start:])
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        result.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return result


def test_suffix_array_matches_naive_suffix_sort(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "_BLOCK_BITS", 3)
    strings = [random.Random(n).choices([0, 0, 5, 99], k=n % 17 + 1) for n in range(60)]
    rows, positions_by_suffix = [], defaultdict(list)
    for string in [*strings, *strings[:9], [0] * 16, [0] * 8, [0, 5] * 9]:
        for start, symbol in enumerate(string):
            positions_by_suffix[tuple(string[start:])].append(len(rows))
            rows.append((len(rows), symbol, len(string), len(string) - start))
    expected, rank, previous = [], 0, ()
    for suffix, positions in sorted(positions_by_suffix.items()):
        expected.append(
            (
                rank,
                positions[0],
                len(positions),
                len(os.path.commonprefix([previous, suffix])),
            )
        )
        rank, previous = rank + len(positions), suffix

    symbols = make_df(
        spark, "place long, symbol long, length long, remaining long", rows
    )
    with ScratchSpace(spark) as scratch:
        entries = suffix_array.build_suffix_array(symbols, scratch).entries
        assert_same_rows(collect_sorted_rows(entries), expected)


# No run appears in 1,000 documents, so those cases rely only on the suffix array to find duplicates.
@pytest.mark.parametrize("min_documents", [3, 1000])
@pytest.mark.parametrize("min_chars", [0, 9, 30])
def test_line_dedup_matches_brute_force(spark, min_chars, min_documents):
    rng = random.Random(min_chars)
    choices = ["", "a", "bb", "é🙂", "four", "twelve chars", LONG, *map(str, range(6))]
    texts = {
        doc_id: "\n".join(rng.choices(choices, k=rng.randint(1, 14)))
        for doc_id in range(150)
    }
    texts |= {
        -1: "\n".join(["ab"] * 16),
        200: texts[3],
        201: f"unique\n{texts[4]}\nalso unique",
    }
    docs = documents(spark, list(texts.items()))
    result = remove_repeated_lines(
        docs, min_chars=min_chars, min_documents=min_documents
    )
    expected = [row[:2] for row in brute_force_dedup(texts, min_chars, min_documents)]
    assert_same_rows(collect_sorted_rows(result.select("doc_id", "text")), expected)


def test_removes_short_boilerplate_and_keeps_incidental_duplicates(spark):
    # Synthetic boilerplate.
    footer = "All rights reserved."
    menu = "Home\n\nAbout"
    originals = [(None, f"top\n{footer}\nbottom"), (50, f"top 50\n{menu}\nbottom 50")]
    boilerplate_by_doc = dict.fromkeys(range(40), footer) | dict.fromkeys(
        [51, 52], menu
    )
    duplicates = [
        (doc_id, f"top {doc_id}\n{run}\nbottom {doc_id}")
        for doc_id, run in boilerplate_by_doc.items()
    ]
    in_two_documents = [
        (60, "Yes.\nfirst\nYes.\nsecond\nYes."),
        *[(61, "third\nYes.")] * 3,
    ]
    with_blank_lines = [
        (doc_id, f"top {doc_id}\n\n \u00a0\nbottom {doc_id}")
        for doc_id in range(70, 80)
    ]
    unchanged = [*originals, *in_two_documents, *with_blank_lines]
    result = remove_repeated_lines(documents(spark, [*duplicates, *unchanged]))
    deduplicated = [
        (doc_id, f"top {doc_id}\nbottom {doc_id}") for doc_id in boilerplate_by_doc
    ]
    assert_same_rows(
        collect_sorted_rows(result.select("doc_id", "text")),
        [*deduplicated, *unchanged],
    )


def test_sample_matches_brute_force_without_python_udfs(spark, sample_dir):
    result = deduplicated_lines(spark, sample_dir).drop("removed_runs")
    assert_same_rows(
        collect_sorted_rows(result),
        brute_force_dedup(load_sample_texts(sample_dir), 30),
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_preserves_edge_case_rows_and_removes_later_duplicates_as_maximal_runs(spark):
    many_lines = "\n".join(map(str, range(50_000)))
    unchanged = [
        *make_edge_case_rows(),
        (None, f"x\n{LONG}\ny"),
        (None, f"x\n{LONG}\ny"),
    ]
    duplicates = [(50, f"own\nx\n{LONG}\ny\nown\n{LONG}")] * 2 + [(51, LONG)]
    docs = documents(spark, [*unchanged, *duplicates, (52, f"{many_lines}\n{LONG}")])
    result = remove_repeated_lines(docs)
    actual = [
        (row.doc_id, row.text, [*map(tuple, row.removed_runs)])
        for row in result.collect()
    ]
    deduplicated = [(50, "own\nown", [(1, 3), (5, 1)])] * 2 + [(51, "", [(0, 1)])]
    expected = [
        *[(*row, []) for row in unchanged],
        *deduplicated,
        (52, many_lines, [(50_000, 1)]),
    ]
    assert_same_rows(actual, expected)
    assert preserves_conflicting_columns(result)


def test_suffix_array_input_deduplicates_identical_but_not_reordered_runs(
    spark, monkeypatch
):
    def spy_build_suffix_array(symbols, scratch):
        symbol_counts.append(symbols.count())
        return suffix_array.build_suffix_array(symbols, scratch)

    symbol_counts = []
    lines = ["the first line", "the second line", "the third line"]
    monkeypatch.setattr(line_dedup, "build_suffix_array", spy_build_suffix_array)
    texts = {doc_id: "\n".join([f"own {doc_id}", *lines]) for doc_id in range(500)}
    texts[500] = "\n".join(reversed(lines))
    result = remove_repeated_lines(documents(spark, list(texts.items())))
    expected = [row[:2] for row in brute_force_dedup(texts, 30)]
    assert_same_rows(collect_sorted_rows(result.select("doc_id", "text")), expected)
    assert symbol_counts == [2 * len(lines)]


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
