import math

import numpy as np
import pytest

from haulmail.llm import neighbours
from haulmail.llm.dimension_scan import PruningConfig
from haulmail.llm.neighbours import search
from haulmail.llm.queries import nearest_embeddings
from haulmail.llm.vector_index import build_index
from tests.helpers import assert_same_rows, collect_rows, sample
from tests.llm.corpus import create_df, read_sample_rows, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": int(ids[i]),
                "score": float(scores[i]),
            }
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def test_pruning_drops_most_distant_points_and_few_true_neighbours():
    points = np.random.default_rng(0).normal(size=(1100, 129)).astype(np.float32)
    queries, candidates = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [100]
    )
    distances = 2 - 2 * queries @ candidates.T
    radii = np.sort(distances, axis=1)[:, 9]
    retained = np.zeros(distances.shape, bool)
    pruning = PruningConfig()
    retained[
        pruning.survivors(
            pruning.column_blocks(queries), pruning.column_blocks(candidates), radii
        )
    ] = True
    assert retained[distances <= radii[:, None]].mean() > 0.98
    assert retained.mean() < 0.03


def test_sample_search_has_high_recall_and_exact_scores(spark, reports):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows("embeddings", "sf0.1")
    }
    expected = brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20)
    actual = collect_rows(nearest_embeddings(spark, sample("sf0.1")))
    assert sorted((r["query_id"], r["rank"]) for r in actual) == [
        (row["query_id"], row["rank"]) for row in expected
    ]
    dot_products = [
        np.dot(vectors[row["query_id"]], vectors[row["vec_id"]]) for row in actual
    ]
    assert [row["score"] for row in actual] == pytest.approx(dot_products, rel=1e-12)

    actual_pairs, expected_pairs = (
        {(r["query_id"], r["vec_id"]) for r in rows} for rows in (actual, expected)
    )
    assert (
        reports()["neighbour recall"]["recall"]
        == len(actual_pairs & expected_pairs) / len(expected_pairs)
        > 0.93
    )
    assert (
        reports()["neighbour search"]["probes"] < reports()["neighbour search"]["lists"]
    )


def test_probing_all_lists_is_exact_with_skewed_data_and_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_GROUP_ROWS", 40)
    rng = np.random.default_rng(1)
    matrix = rng.integers(-9, 10, (600, 24)) * rng.integers(1, 6, (600, 1))
    matrix[::3] = matrix[0] * 4
    vectors = dict(enumerate(matrix.astype(float).tolist()))
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    lossless_pruning = PruningConfig(block_dims=8, deviations=100)
    result_df = search(
        build_index(vectors_df),
        vectors_df.where("vec_id < 90"),
        5,
        probes=99,
        test=lossless_pruning,
    )
    assert_same_rows(result_df, brute_force_knn(vectors, range(90), 5))


def test_clustered_vectors_with_widely_varying_norms_need_few_probes(spark, reports):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(30, 96))[rng.integers(30, size=3000)]
    matrix = (centroids + 0.5 * rng.normal(size=centroids.shape)) * rng.lognormal(
        size=(3000, 1)
    )
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    actual = collect_rows(
        search(build_index(vectors_df), vectors_df.where("vec_id < 300"), 10)
    )
    expected = brute_force_knn(vectors, range(300), 10)
    actual_pairs, expected_pairs = (
        {(r["query_id"], r["vec_id"]) for r in rows} for rows in (actual, expected)
    )
    assert len(actual_pairs & expected_pairs) > 0.93 * len(expected_pairs)
    assert (
        reports()["neighbour search"]["probes"]
        < reports()["neighbour search"]["lists"] / 2
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-1, 0]),
        (3, [2]),
        (4, [2, 0]),
        (None, [5, 5]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA)
    )
    valid_vectors = {1: [1, 0], 2: [-1, 0], 3: [2, 0], 4: [2, 0]}
    assert_same_rows(
        search(build_index(vectors_df), vectors_df, 20),
        brute_force_knn(valid_vectors, valid_vectors, 20),
    )
