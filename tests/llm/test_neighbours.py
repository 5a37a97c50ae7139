"""Tests for HNSW nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbflow.llm import hnsw, queries
from curbflow.llm.neighbours import build_index, exact_search, compute_recall, search
from curbflow.operators.frames import create_local_df
from tests.llm.rows import row_multiset, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, query_ids, k):
    for query_id, query in (row for row in rows if row[0] in query_ids):
        candidates = [
            (-np.dot(query, vector), i)
            for i, vector in rows
            if i != query_id and len(vector) == len(query)
        ]
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(candidates)[:k], start=1)
        )


def test_search_is_exact_on_small_input_and_skips_invalid_rows(spark):
    integer_vectors = (
        np.random.default_rng(0).integers(-2, 3, (60, 3)).astype(float).tolist()
    )
    valid_rows = [
        (i, vector)
        for i, vector in enumerate(integer_vectors + [[1.0, 1.0, 1.0]] * 90)
        if any(vector)
    ]
    valid_rows += [
        (200, [1.0]),
        (201, [-2.0]),
        (202, [1.0, 2.0]),
        (203, [2.0**200, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [math.inf, 1.0, 1.0],
    ]
    rows = (
        valid_rows
        + valid_rows[:3]
        + list(enumerate(invalid_vectors, start=300))
        + [(None, [9.0] * 3)]
    )
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, VECTOR_SCHEMA), "shard block dimensions score rank"
    )
    assert row_multiset(search(build_index(vectors_df), vectors_df, 5)) == row_multiset(
        brute_force_neighbours(valid_rows, range(400), 5)
    )


@pytest.mark.parametrize("shape", ["spread", "clustered", "of many lengths"])
def test_recall(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 32))
    if shape == "clustered":
        points = (
            0.2 * points
            + points[np.where(np.arange(6000) % 3, rng.integers(0, 40, 6000), 0)]
        )
    if shape == "of many lengths":
        points *= rng.lognormal(0, 1, (6000, 1))
    vectors_df = create_local_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index_df = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    assert index_df.selectExpr("sum(size(ids))").first()[0] == 6000
    assert (
        compute_recall(
            search(index_df, queries_df, 20, beam=64),
            exact_search(index_df, queries_df, 20),
        )
        >= 0.95
    )


def test_layers_shrink_and_have_no_duplicate_edges():
    graph = hnsw.build_graph(
        np.random.default_rng(2).normal(size=(700, 8)), degree=4, beam=20
    )
    assert [layer.shape for layer in graph.layers()] == [
        (700, 8),
        (175, 4),
        (43, 4),
        (10, 4),
        (2, 4),
    ]
    for layer in graph.layers():
        for node, row in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in row if neighbour != hnsw.NO_NODE]
            assert (
                neighbours
                and len(set(neighbours)) == len(neighbours)
                and node not in neighbours
                and max(neighbours) < len(layer)
            )


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = create_local_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_local_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(build_index(vectors_df), queries_df, 3).isEmpty()


def test_query_has_high_recall_and_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    rows = list(
        zip(table["vec_id"].to_pylist(), np.array(table["embedding"].to_pylist()))
    )
    expected = {
        (query_id, i): score
        for query_id, _, i, score in brute_force_neighbours(
            rows, range(0, 10**6, 20), 20
        )
    }
    actual = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(hits) >= 0.99 * len(expected)
    assert [row.score for row in hits] == pytest.approx(
        [expected[row.query_id, row.vec_id] for row in hits], rel=1e-12
    )
