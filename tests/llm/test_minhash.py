import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from perplake.llm.duckdb_sql import DOCUMENT_DUPLICATES
from perplake.llm.minhash import (
    drop_near_duplicates,
    min_max_signatures,
    find_near_duplicate_documents,
)
from perplake.llm.queries import document_duplicates
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
)


def mutate_text(text, seed, num_edits):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_min_max_signatures_estimate_jaccard_without_bias_or_added_variance():
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=(4000, 10), dtype=np.uint64
    )
    offsets = np.arange(0, 4000 * 9 + 1, 9)
    subsets = hashes[:, 1:], hashes[:, :-1]
    signatures_a, signatures_b = (
        min_max_signatures(subset.ravel(), offsets, 80) for subset in subsets
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.002)
    assert estimates.var() < 0.8 * 0.2 / 160


@pytest.mark.parametrize("block_shingles", [1 << 20, 8000])
def test_clusters_match_brute_force(spark, tmp_path, block_shingles):
    original = generate_text(1, 150)
    passage = generate_text(2, 80)
    long_text = generate_text(3, 60_000)
    words = generate_text(4, 400).split()
    texts = [
        # Near-duplicates on both sides of the similarity threshold, so none matches all the others.
        *[mutate_text(original, seed, 2 + seed % 3) for seed in range(150)],
        *[
            f"{passage} {generate_text(seed, 5 + seed % 25)}"
            for seed in range(100, 200)
        ],
        *[" ".join(words[start : start + 100]) for start in range(0, 300, 10)],
        *[generate_text(5, 30)] * 40,
        generate_text(5, 30).upper().replace(" ", "\t\n"),
        *["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"],
        *["É a", "é a", "é  A"],
        *[long_text, mutate_text(long_text, 0, 500)],
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    docs = documents(spark, list(enumerate(texts)))
    pq.write_table(
        docs.select("doc_id", "text").toArrow(), tmp_path / "documents.parquet"
    )
    result = find_near_duplicate_documents(
        docs, shingle_words=4, block_shingles=block_shingles
    )
    assert_matches_sql(result, DOCUMENT_DUPLICATES, str(tmp_path))


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (1, text),
        (3, None),
        (4, ""),
        (5, ""),
        (2, generate_text(3, 9)),
        (None, other_text),
    ]
    duplicates = [
        (1, text),
        (2, mutate_text(text, 0, 1)),
        (None, text),
        (None, other_text),
    ]
    result = drop_near_duplicates(documents(spark, expected + duplicates))
    assert_same_rows(collect_sorted_rows(result.select("doc_id", "text")), expected)
    assert preserves_conflicting_columns(result)


def test_empty_input(spark):
    assert find_near_duplicate_documents(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    result = document_duplicates(spark, sample_dir)
    assert assert_matches_sql(result, DOCUMENT_DUPLICATES, sample_dir)
