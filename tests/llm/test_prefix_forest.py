import math

import numpy as np
import pytest

from eventweir.llm import queries, tables
from eventweir.llm.prefix_forest import (
    ForestSettings,
    PrefixForest,
    measured_recall,
    nearest_neighbours,
)
from tests.llm.corpora import add_conflicting_columns, make_df


def make_vectors(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>")


def make_clustered_points(rng, num_points: int) -> np.ndarray:
    centres = rng.normal(size=(40, 32))
    return centres[rng.integers(40, size=num_points)] + 0.2 * rng.normal(
        size=(num_points, 32)
    )


def recall_against_brute_force(neighbours_df, points: np.ndarray) -> float:
    hits, rows_by_query = [], {}
    for row in sorted(neighbours_df.collect()):
        rows_by_query.setdefault(row.query_id, []).append(row)
    assert list(rows_by_query) == list(range(0, len(points), 100))
    for query_id, rows in rows_by_query.items():
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert all(
            math.isclose(row.score, distances[row.vec_id], rel_tol=1e-12)
            for row in rows
        )
        nearest_ids = np.argsort(distances, kind="stable")[:10]
        hits += [row.vec_id in nearest_ids for row in rows]
    return np.mean(hits)


@pytest.mark.parametrize(
    "shape", ["clustered", "uniform", "uneven lengths", "far off", "copies"]
)
def test_recall_meets_target_across_data_distributions(spark, shape):
    rng = np.random.default_rng(7)
    gaussian = rng.normal(size=(6000, 32))
    points = {
        "clustered": make_clustered_points(rng, 6000),
        "uniform": gaussian,
        "uneven lengths": gaussian * np.exp(rng.normal(size=(6000, 1))),
        "far off": gaussian + 1000,
        "copies": np.where(np.arange(6000)[:, None] % 3 == 0, gaussian[0], gaussian),
    }[shape]
    vectors_df = make_vectors(spark, enumerate(points.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0")
    )
    assert recall_against_brute_force(neighbours_df, points) >= 0.9


def test_search_compares_few_candidates_on_clustered_data():
    points = make_clustered_points(np.random.default_rng(8), 20_000)
    forest = PrefixForest(np.arange(len(points)), points, ForestSettings())
    query_hashes = forest.hash_strings(points[:50])
    comparison_counts = [
        forest.search(i, points[i], query_hashes[i], 10)[2] for i in range(50)
    ]
    assert np.mean(comparison_counts) < 0.03 * len(points)


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *((0, [1.0, 0.0]), (0, [1.0, 0.0]), (None, [1.0, 0.0])),
        *(
            (5, [1.0, 1.0]),
            (3, [1.0, -1.0]),
            (4, [1.0, 0.0]),
            (6, [4.0, 4.0]),
            (6, [9.0, 9.0]),
        ),
        (100, [1.0, 0.0, 0.0]),
        *zip(range(200, 800, 100), invalid_vectors),
    ]
    vectors_df = add_conflicting_columns(make_vectors(spark, rows))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0")
    )
    expected = [(0, 1, 4, 0.0), (0, 2, 3, 1.0), (0, 3, 5, 1.0), (0, 4, 6, 5.0)]
    assert sorted(map(tuple, neighbours_df.collect())) == expected


def test_empty_vectors_or_queries_return_no_rows(spark):
    non_empty_df = make_vectors(spark, [(1, [1.0])])
    empty_df = make_vectors(spark, [])
    assert nearest_neighbours(empty_df, non_empty_df).isEmpty()
    assert nearest_neighbours(non_empty_df, empty_df).isEmpty()


def test_query_and_small_shard_search_meet_recall_target(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.1")
    vectors_df = tables.read_embeddings(spark, data_dir)
    points = np.array([row.embedding for row in vectors_df.orderBy("vec_id").collect()])
    recall = recall_against_brute_force(
        queries.embedding_neighbours(spark, data_dir), points
    )
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert (
        measured_recall(vectors_df, queries_df) == pytest.approx(recall)
        and recall >= 0.9
    )
    assert (
        measured_recall(
            vectors_df, queries_df, settings=ForestSettings(shard_bytes=200_000)
        )
        >= 0.9
    )
