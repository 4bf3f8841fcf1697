"""Tests for nearest neighbour search against a brute-force reference, and for Hilbert curve ordering."""

from collections import defaultdict

import numpy as np
import pytest

from hitloom.llm import queries
from hitloom.llm.hilbert import compute_hilbert_keys
from hitloom.llm.neighbours import find_nearest_neighbours
from tests.compare import sort_rows, collect_rows
from tests.llm.samples import EMBEDDINGS, make_dataframe, write_tables


def brute_force_neighbours(vectors, k=20):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = np.cumsum(matrix * matrix[query_idx], axis=1)[:, -1]
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        yield from (
            (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        )


def recall(actual, expected):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.indices([1 << bits] * axes, np.uint8).reshape(axes, -1)
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (
        np.abs(np.diff(cells[:, np.argsort(keys)].astype(int))).sum(axis=0) == 1
    ).all()


def test_recall_on_random_vectors_with_varying_norms(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            (rng.normal(size=(6_000, 32)) * rng.uniform(0.5, 2, (6_000, 1))).tolist()
        )
    )
    actual = collect_rows(
        queries.embedding_neighbours(
            spark, write_tables(tmp_path, embeddings=vectors.items())
        )
    )
    assert recall(actual, list(brute_force_neighbours(vectors))) >= 0.9
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in actual:
        neighbours_by_query[query_id].append((-score, vec_id, rank))
    assert len(neighbours_by_query) == 300
    assert all(
        [rank for *_, rank in sorted(neighbours)] == list(range(1, 21))
        for neighbours in neighbours_by_query.values()
    )


def test_recall_on_clustered_vectors_with_small_window_and_few_curves(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(101, 24))[np.arange(3_000) % 101] + 0.05 * rng.normal(
        size=(3_000, 24)
    )
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    corpus_df = make_dataframe(spark, vectors.items(), EMBEDDINGS)
    neighbours_df = find_nearest_neighbours(
        corpus_df.filter("vec_id % 20 = 0"), corpus_df, k=10, curves=4, window=30
    )
    assert (
        recall(collect_rows(neighbours_df), list(brute_force_neighbours(vectors, 10)))
        >= 0.95
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    valid_vectors = {0: [1, 0], 1: [2, 5], 2: [2, -1], 3: [-1, 0], -20: [0, 1]}
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [2, 5]),
        (2, [9, 9]),
        (4, [2]),
        (None, [7, 7]),
        *zip(range(20, 200, 20), invalid_vectors),
    ]
    neighbours_df = queries.embedding_neighbours(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert collect_rows(neighbours_df) == sort_rows(
        brute_force_neighbours(valid_vectors | {4: [2, 0]})
    )


def test_returns_smallest_ids_when_all_vectors_are_identical(spark, tmp_path):
    vectors = dict.fromkeys(range(3_000), [1.0, 2.0])
    neighbours_df = queries.embedding_neighbours(
        spark, write_tables(tmp_path, embeddings=vectors.items())
    )
    assert collect_rows(neighbours_df) == sort_rows(brute_force_neighbours(vectors))


def test_single_vector_has_no_neighbours(spark, tmp_path):
    assert queries.embedding_neighbours(
        spark, write_tables(tmp_path, embeddings=[(0, [1.0])])
    ).isEmpty()
