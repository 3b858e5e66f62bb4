"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.kmeans_tree import KMeansTree
from orderloom.llm.neighbours import TreeIndex
from tests.llm import corpus
from tests.support import assert_same_rows, frame

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int = 10) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            int(n) for n in np.argsort(distances, kind="stable") if n != query_id
        ][:k]
        neighbours += [
            (query_id, rank, n, float(distances[n]))
            for rank, n in enumerate(nearest_ids, 1)
        ]
    return neighbours


def compute_recall(actual: list, expected: list) -> float:
    true_positives = {(row[0], row[2]) for row in actual} & {
        (row[0], row[2]) for row in expected
    }
    return len(true_positives) / len(expected)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 3 * rng.normal(size=(20, 12))
    return centres[rng.integers(20, size=count)] + rng.normal(size=(count, 12))


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    vectors = generate_clustered_vectors(2000)
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=20)
    for vector, leaf in zip(vectors[:20], tree.leaves_of(vectors)):
        visit_order = list(tree.best_bin_first(vector))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaves)
        )


def test_calibrated_recall_holds_on_unseen_queries_with_few_leaf_visits(spark):
    vectors = generate_clustered_vectors(6000)
    embeddings = frame(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    index = TreeIndex.build(embeddings, sample_values=12 * 3000)
    assert index.leaf_rows.sum() == 6000
    calibration = index.calibrate(embeddings.where("vec_id % 20 = 1"), k=10)
    assert calibration.recall >= 0.95 and 1 < calibration.leaves < index.tree.leaves / 5
    actual = index.search(
        embeddings.where("vec_id % 20 = 0"), 10, calibration.leaves
    ).collect()
    assert (
        compute_recall(actual, brute_force_neighbours(vectors, range(0, 6000, 20)))
        >= 0.9
    )


def test_searching_all_leaves_is_exact_with_duplicate_vectors(spark, many_partitions):
    vectors = generate_clustered_vectors(900)
    vectors[::3] = vectors[0]
    embeddings = frame(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist())))
    index = TreeIndex.build(embeddings, block_rows=64)
    actual = index.search(embeddings.where("vec_id % 5 = 0"), 10, index.tree.leaves)
    assert_same_rows(actual, brute_force_neighbours(vectors, range(0, 900, 5)))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [9.0, 9.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, -3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0],
    ]
    embeddings = frame(
        spark,
        EMBEDDING_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])],
    )
    embeddings = corpus.with_clashing_columns(embeddings)
    index = TreeIndex.build(embeddings)
    actual = index.search(embeddings.where("vec_id not in (2, 3)"), k=10)
    assert_same_rows(actual, [(1, 1, 2, 3.0), (1, 2, 3, 3.0)])
    assert index.search(embeddings.limit(0), k=10).collect() == []
    assert TreeIndex.build(embeddings.limit(0)).search(embeddings, k=10).collect() == []


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_neighbours_query_has_high_recall_and_correct_distances(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    embeddings = corpus.open_corpus(data_dir).sql(
        "SELECT embedding FROM embeddings ORDER BY vec_id"
    )
    vectors = np.array([vector for (vector,) in embeddings.fetchall()])
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 100))
    actual = queries.nearest_neighbours(spark, data_dir).collect()
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    for row in actual:
        assert math.isclose(
            row.score, math.dist(vectors[row.query_id], vectors[row.vec_id])
        )
