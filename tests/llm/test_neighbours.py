"""Tests for graph-based nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from loamlake.llm import queries
from loamlake.llm.neighbours import build_index, search_index
from loamlake.llm.proximity_graph import (
    NO_NODE,
    build_graph,
    robust_prune,
    search_graph,
)
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        scores = np.cumsum(vectors.astype(np.float64) * vectors[query_id], axis=1)[
            :, -1
        ]
        top_k = [
            neighbour_id
            for neighbour_id in np.argsort(-scores, kind="stable").tolist()
            if neighbour_id != query_id
        ][:k]
        expected += [
            (query_id, rank, neighbour_id, scores[neighbour_id].item())
            for rank, neighbour_id in enumerate(top_k, 1)
        ]
    return expected


def test_pruning_drops_occluded_neighbour_unless_relaxed():
    points = np.array([[0, 0], [1, 0], [1.1, 0.1], [-2, 0], [0.7, 2]], np.float32)
    candidates = np.array([[4, 2, NO_NODE, 3, 1]])
    assert robust_prune(
        points, np.array([0]), candidates, 4, relaxation=1
    ).tolist() == [[1, 3, NO_NODE, NO_NODE]]
    assert robust_prune(
        points, np.array([0]), candidates, 4, relaxation=1.2
    ).tolist() == [[1, 3, 4, NO_NODE]]


@pytest.mark.parametrize(
    "shape",
    ["even", "uneven lengths", "dense clump", "clusters", "off centre", "freaks"],
)
def test_graph_search_recall_is_at_least_90_percent(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 64))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.5, (3000, 1))
    elif shape == "dense clump":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    elif shape == "clusters":
        vectors = (
            rng.normal(size=(100, 64))[rng.integers(100, size=3000)] + 0.2 * vectors
        )
    elif shape == "off centre":
        vectors += 3
    elif shape == "freaks":
        vectors[:4] *= [[1e35], [1e9], [1e-9], [1e-35]]
    query_vectors = vectors[::20]
    results = search_graph(
        build_graph(vectors, degree=32, beam=48, relaxation=1.2),
        vectors,
        query_vectors,
        beam=128,
    )
    ground_truth = np.argsort(-query_vectors @ vectors.T, axis=1)
    assert (
        np.mean(
            [
                np.isin(expected[:20], actual[:20])
                for expected, actual in zip(ground_truth, results, strict=True)
            ]
        )
        >= 0.9
    )


def test_small_shards_return_exact_results_with_ties_broken_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = with_clashing_columns(
        create_df(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    )
    result_df = search_index(
        build_index(embeddings_df, shard_rows=70),
        embeddings_df.filter("vec_id % 20 = 0"),
        k=5,
        block_rows=6,
    )
    assert sorted(collect_rows(result_df)) == brute_force_knn(
        vectors, range(0, 300, 20), 5
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1.0, 0.0]),
        (11, [-2.0, 1.0]),
        (11, [-2.0, 1.0]),
    ]
    rows += [(12, [2.0**100, 0.0]), (12, [2.0**-100, 0.0]), (13, [1.0, 1.0, 1.0])]
    embeddings_df = create_df(spark, EMBEDDING_SCHEMA, rows)
    result_df = search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id NOT IN (11, 12)")
    )
    assert_same_rows(result_df, [(10, 1, 12, 2.0**100), (10, 2, 11, -2.0)])


def test_empty_index_or_queries(spark):
    empty_df = create_df(spark, EMBEDDING_SCHEMA, [])
    single_row_df = create_df(spark, EMBEDDING_SCHEMA, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).isEmpty()
    assert search_index(build_index(single_row_df), empty_df).isEmpty()


def test_query_meets_recall_target(spark, medium_snapshot):
    table = pq.read_table(f"{medium_snapshot}/embeddings.parquet").sort_by("vec_id")
    ground_truth = brute_force_knn(
        np.array(table["embedding"].to_pylist()), range(0, len(table), 20), 20
    )
    actual = set(
        collect_rows(queries.nearest_neighbours(spark, medium_snapshot).drop("rank"))
    )
    assert len(actual) == len(ground_truth)
    assert sum(
        (query_id, neighbour_id, score) in actual
        for query_id, _, neighbour_id, score in ground_truth
    ) >= 0.9 * len(ground_truth)
