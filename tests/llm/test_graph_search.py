"""Tests comparing NN-descent and greedy graph search with brute-force k-NN."""

import math

import numpy as np
import pytest

from swellmark.llm.graph_search import search_graph
from swellmark.llm.neighbour_graph import build_graph
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.fixture(scope="module")
def points():
    """Return random vectors with one dense cluster and a third of the rows duplicating a single vector."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16))
    vectors[1:300:3] = vectors[1] + 0.02 * rng.normal(size=(100, 16))
    vectors[::3] = vectors[0]
    return vectors


@pytest.fixture(scope="module")
def table(spark, points):
    return create_df(spark, SCHEMA, list(enumerate(points.tolist())))


@pytest.fixture(scope="module")
def graph(table):
    return build_graph(table, degree=10, settled_share=0.1)


def brute_force_knn(points, query_id, candidate_ids, k=5):
    similarities = (
        (points * points[query_id]).sum(axis=1)
        / np.linalg.norm(points, axis=1)
        / np.linalg.norm(points[query_id])
    )
    top_k = sorted(
        (vec_id for vec_id in candidate_ids if vec_id != query_id),
        key=lambda vec_id: (-similarities[vec_id], vec_id),
    )[:k]
    return [
        (query_id, rank, vec_id, similarities[vec_id])
        for rank, vec_id in enumerate(top_k, 1)
    ]


def test_nn_descent_has_high_recall_and_bounded_degree(graph, points):
    adjacency = dict(collect_rows(graph.adjacency.select("node", "members")))
    assert (
        len(adjacency) == graph.n_nodes == 1001
        and max(map(len, adjacency.values())) <= 20
    )
    hits = [
        row[2] in adjacency[node]
        for node in list(adjacency)[::5]
        for row in brute_force_knn(points, node, adjacency)
    ]
    assert np.mean(hits) > 0.8


def test_beam_width_grows_until_target_recall_is_met(graph, table, points):
    actual = collect_rows(
        search_graph(
            graph, table.filter("vec_id % 20 = 0"), beam_width=6, target_recall=1
        )
    )
    assert_same_rows(
        actual,
        [
            row
            for query_id in range(0, 1500, 20)
            for row in brute_force_knn(points, query_id, range(1500))
        ],
    )


def test_search_has_high_recall_for_unindexed_queries(spark, graph, points):
    all_vectors = np.vstack([points, np.random.default_rng(1).normal(size=(40, 16))])
    queries_df = create_df(spark, SCHEMA, list(enumerate(all_vectors.tolist()))[1500:])
    actual = set(
        collect_rows(
            search_graph(graph, queries_df, beam_width=64, audit_queries=0).select(
                "query_id", "vec_id"
            )
        )
    )
    expected = {
        (query_id, row[2])
        for query_id in range(1500, 1540)
        for row in brute_force_knn(all_vectors, query_id, range(1500))
    }
    assert len(actual & expected) >= 0.9 * len(expected)


def test_join_does_not_shuffle_bucketed_adjacency_table(spark, graph, capsys):
    graph.adjacency.join(
        spark.range(5).toDF("node").hint("shuffle_hash"), "node"
    ).explain()
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-310]),
        (1, [-3.0, 4.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    neighbours_df = search_graph(
        build_graph(vectors_df), vectors_df.filter("vec_id = 0 or vec_id >= 10")
    )
    assert_same_rows(
        collect_rows(neighbours_df), [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -0.6)]
    )


def test_single_vector_has_no_neighbours(spark):
    vectors_df = create_df(spark, SCHEMA, [(0, [1.0])])
    assert search_graph(build_graph(vectors_df), vectors_df).count() == 0
