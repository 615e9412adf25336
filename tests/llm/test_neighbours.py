"""Tests that LSH maximum inner product search achieves high recall and returns exact scores."""

import math
from dataclasses import replace
from itertools import islice

import numpy as np
import pytest

from pickcast.llm.neighbours import (
    SearchSettings,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from pickcast.llm.stable_hashing import StableHashes, perturbation_sets
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_close, create_df, collect_sorted

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_neighbours(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = [
            math.fsum(products)
            for products in vectors.astype(float) * vectors[query_id]
        ]
        top_k_ids = sorted(
            set(range(len(vectors))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, start=1)
        ]
    return rows


def assert_high_recall(
    actual: list[tuple], vectors: np.ndarray, expected: list[tuple]
) -> None:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            vectors[query_id].astype(float) @ vectors[vec_id], rel=1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def make_clustered_vectors(num_vectors: int, cluster_std: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(60, 24))[
        rng.integers(60, size=num_vectors)
    ] + cluster_std * rng.normal(size=(num_vectors, 24))


def test_high_recall_with_varying_norms_and_duplicate_vectors(spark):
    vectors = (
        make_clustered_vectors(3000, 0.5)
        * np.random.default_rng(1).lognormal(0, 0.3, (3000, 1))
    ).astype(np.float32)
    vectors[1::3] = 1.2 * vectors[1]
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    expected = reference_neighbours(vectors, range(0, 3000, 20), 10)
    approx_df = nearest_neighbours(
        vectors_df, queries_df, 10, SearchSettings(tuning_queries=50, cell_rows=400)
    )
    assert_high_recall(collect_sorted(approx_df), vectors, expected)
    exact_df = exact_neighbours(vectors_df, queries_df, 10, block_rows=700)
    assert_close(collect_sorted(exact_df), expected)
    assert recall(approx_df, exact_df) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [-5, 0]),
        (3, [2, 2]),
        (3, [2, 2]),
        (3, [0, 1]),
        (4, [2, -9]),
        (5, [3e38, 3e38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            VECTOR_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9, 9])],
        )
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id = 1 OR vec_id > 9"),
        20,
        SearchSettings(target_recall=0),
    )
    assert collect_sorted(neighbours_df) == [
        (1, 1, 5, float(np.float32(3e38))),
        (1, 2, 3, 2.0),
        (1, 3, 4, 2.0),
        (1, 4, 2, -5.0),
    ]


def test_early_probes_have_highest_hit_rate_and_probing_prunes_most_vectors():
    vectors = make_clustered_vectors(4000, 0.2)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = (vectors[:500] @ vectors.T).argsort(axis=1)[:, -2]
    hashes = replace(
        StableHashes.draw(24, 1.0, tables=1, hashes=12, probes=60, seed=0), width=1.2
    )
    probes = hashes.probes(0, vectors[:500])
    buckets = hashes.buckets(0, vectors)
    hits = (probes == buckets[nearest_ids, None]).sum(axis=0)
    assert hits[0] > hits[1:6].mean() > hits[6:20].mean() > hits[20:].mean() > 0
    assert (
        hits.sum() > 300
        and np.mean(
            [np.isin(buckets, probed_buckets).mean() for probed_buckets in probes]
        )
        < 0.05
    )


def test_perturbations_cover_each_neighbouring_bucket_once():
    assert len(set(perturbation_sets(4))) == len(list(perturbation_sets(4))) == 3**4
    assert list(islice(perturbation_sets(10), 5)) == [(), (0,), (1,), (0, 1), (2,)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = create_df(spark, VECTOR_SCHEMA, rows)
    assert nearest_neighbours(vectors_df, vectors_df, 5).collect() == []
