"""Test the block matrix k-NN join against brute-force pairwise distances."""

import math

import numpy as np
import pytest

from riskloom.llm.nearest import Quantized, nearest_neighbors
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )


def brute_force_knn(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    def euclidean_distance(left: list, right: list) -> float:
        return math.sqrt(np.cumsum((np.array(left) - right) ** 2)[-1])

    results = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        }
        pairs = [
            (euclidean_distance(query, vector), vec_id)
            for vec_id, vector in candidates.items()
        ]
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(sorted(pairs)[:k], 1)
        ]
    return results


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Generate points with duplicates (one third), a grid with tied distances, a tight cluster and outliers."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 12))
    points[100:200] = rng.integers(1, 3, size=(100, 12))
    points[200:300] = 5 + 1e-5 * points[200:300]
    points[300:320] *= 10.0 ** np.arange(-30, 30, 3)[:, None]
    points[::3] = points[0]
    return points.astype(np.float32).astype(float)


def test_quantized_distance_bounds_are_valid_and_tight(points):
    exact_distances = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    quantized = Quantized.of(points)
    lower, upper = map(np.array, zip(*quantized.distance_bounds(quantized)))
    assert (
        quantized.codes.dtype == np.int8
        and (lower <= exact_distances).all()
        and (exact_distances <= upper).all()
    )
    assert (upper - lower)[400:, 400:].max() < 0.15


def test_nearest_neighbors_match_brute_force(in_small_pieces, points):
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(in_small_pieces, vectors.items())
    result_df = nearest_neighbors(vectors_df, vectors_df.filter("vec_id % 4 = 0"))
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        vectors, list(range(0, 600, 4)), 10
    )


def test_handles_edge_case_rows(spark):
    valid = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0],
        5: [1.0] * 5000,
        6: [2.0] * 5000,
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    df = table(
        spark,
        [*valid.items(), *enumerate(invalid, 10), (None, [1.0, 0.0]), (2, [0.0, 1.0])],
    )
    assert sorted(map(tuple, nearest_neighbors(df, df).collect())) == brute_force_knn(
        valid, list(valid), 10
    )
    assert (
        nearest_neighbors(df, table(spark, [])).count()
        == nearest_neighbors(table(spark, []), df).count()
        == 0
    )
