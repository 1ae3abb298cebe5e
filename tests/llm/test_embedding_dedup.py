import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest

from perplake.llm import embedding_dedup
from perplake.llm.cap_filters import CapFilters, design_filters, list_decode
from perplake.llm.duckdb_sql import EMBEDDING_DUPLICATES
from perplake.llm.embedding_dedup import find_near_duplicate_vectors
from perplake.llm.links import compare_tiles
from perplake.llm.queries import embedding_duplicates
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_matches_brute_force():
    scores = np.random.default_rng(0).normal(size=(3, 20, 9))
    expected = [
        (row, filter_id)
        for row in range(20)
        for filter_id, block_scores in enumerate(itertools.product(*scores[:, row]))
        if sum(block_scores) >= 3
    ]
    assert list(zip(*list_decode(scores, 3), strict=True)) == expected


@pytest.mark.parametrize(
    "length, vectors", [(3, 100), (64, 50_000), (200, 10**6), (200, 10**9)]
)
def test_pairs_at_the_threshold_share_a_filter(length, vectors):
    rng = np.random.default_rng(5)
    originals = l2_normalize(rng.normal(size=(500, length)))
    cap_filters = CapFilters(
        design_filters(length, vectors, threshold=0.95, miss_rate=1e-4)
    )
    filter_ids, offsets = cap_filters.passed(
        np.concatenate([originals, rotate_vectors(rng, originals, 0.95)])
    )
    filter_sets = [set(ids) for ids in np.split(filter_ids, offsets[1:-1])]
    assert sum(map(set.isdisjoint, filter_sets[:500], filter_sets[500:])) <= 2


@pytest.mark.parametrize("block_rows", [1024, 40])
def test_neighbor_counts_and_clusters_match_brute_force(spark, tmp_path, block_rows):
    rng = np.random.default_rng(1)
    seeds = l2_normalize(rng.normal(size=(200, 64)))
    chain = itertools.accumulate(
        range(12), lambda v, _: rotate_vectors(rng, v, 0.97), initial=seeds[0]
    )
    cluster = rotate_vectors(rng, np.tile(seeds[1], (150, 1)), 0.975)
    above_threshold = rotate_vectors(rng, seeds[2:50], 0.951)
    below_threshold = rotate_vectors(rng, seeds[50:99], 0.949)
    valid = [
        *seeds,
        *chain,
        *cluster,
        *above_threshold,
        *below_threshold,
        *[seeds[2]] * 50,
        1e30 * seeds[3],
    ]
    invalid = [None, [], [0.0] * 64, [1.0, None], [1.0, np.nan], [1.0, np.inf]] * 2
    low_dim = [[1.0, 0.0], [1.0, 0.1], [-1.0, 0.0], [5.0]]
    vectors = [*[vector.tolist() for vector in valid], *invalid, *low_dim]
    ids = rng.permutation(len(vectors)).tolist()
    df = make_df(spark, VECTORS_SCHEMA, list(zip(ids, vectors, strict=True)))
    pq.write_table(df.toArrow(), tmp_path / "embeddings.parquet")
    result = find_near_duplicate_vectors(
        with_conflicting_columns(df), block_rows=block_rows
    )
    assert_matches_sql(result, EMBEDDING_DUPLICATES, str(tmp_path))


def test_dense_cluster_avoids_redundant_comparisons_across_filters(spark, monkeypatch):
    def spy_compare_tiles(members, *args):
        member_counts.append(members.count())
        return compare_tiles(members, *args)

    member_counts, rng = [], np.random.default_rng(2)
    monkeypatch.setattr(embedding_dedup, "compare_tiles", spy_compare_tiles)
    cluster = rotate_vectors(
        rng, np.tile(l2_normalize(rng.normal(size=64)), (300, 1)), 0.995
    )
    result = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, list(enumerate(cluster.tolist())))
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [(vec_id, 299, 0, vec_id == 0) for vec_id in range(300)],
    )
    assert member_counts[0] <= 2 * len(cluster)


def test_null_and_duplicate_ids(spark):
    unit_x, unit_y = [1.0, 0.0], [0.0, 1.0]
    df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(7, unit_x), (7, unit_x), (None, unit_x), (None, unit_y)],
    )
    expected = [
        (7, 2, 7, True),
        (7, 2, 7, True),
        (None, 2, 7, False),
        (None, 0, None, True),
    ]
    assert_same_rows(collect_sorted_rows(find_near_duplicate_vectors(df)), expected)


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [])).collect() == []
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    result = embedding_duplicates(spark, sample_dir)
    assert assert_matches_sql(result, EMBEDDING_DUPLICATES, sample_dir)
