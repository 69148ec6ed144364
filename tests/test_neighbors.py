"""Tests for nearest-neighbor search and oversampling against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators.neighbors import CELL_POINTS_SETTING, nearest_neighbors
from riskloom.plans import sampling
from riskloom.plans.encoding_sql import standardize_sql
from riskloom.plans.inputs_sql import CLEANED_LOANS
from riskloom.sources.outputs import get_published
from tests.support import to_pandas_by_id, run_sql


def make_points_df(spark, points: np.ndarray):
    table = pa.table(
        {
            "application_id": np.arange(len(points)),
            "point": points.astype(float).tolist(),
        }
    )
    return spark.createDataFrame(table).selectExpr("*", "1 AS is_default")


def compute_pairwise_distances(points: np.ndarray) -> np.ndarray:
    distances = np.array(
        [np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def collect_sorted_neighbors(neighbors_df) -> pd.DataFrame:
    return (
        neighbors_df.toArrow()
        .to_pandas()
        .sort_values(["application_id", "neighbor_rank"], ignore_index=True)
    )


def test_exact_search_handles_ties_duplicates_and_outliers(cluster_like):
    points = np.random.default_rng(4).integers(6, size=(600, 4)).astype(float)
    points[::3] = points[0]
    points[[1, 2]] = [[1e9, 0, 0, 0], [1e9, 1, 0, 0]]
    neighbors = collect_sorted_neighbors(
        nearest_neighbors(make_points_df(cluster_like, points))
    )
    distances = compute_pairwise_distances(points)
    assert neighbors["neighbor_rank"].tolist() == [1, 2, 3, 4, 5] * 600
    np.testing.assert_array_equal(
        neighbors["neighbor_id"],
        distances.argsort(axis=1, kind="stable")[:, :5].ravel(),
    )
    np.testing.assert_array_equal(
        neighbors["distance"], np.sort(distances, axis=1)[:, :5].ravel()
    )


@pytest.mark.parametrize("points, pairs", [(1, 0), (3, 6)])
def test_fewer_points_than_neighbors(spark, points, pairs):
    assert nearest_neighbors(make_points_df(spark, np.eye(points))).count() == pairs


def test_approx_search_meets_recall_regardless_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set(CELL_POINTS_SETTING, "60")
    points = np.random.default_rng(5).normal(size=(3000, 20))
    df = make_points_df(session, points)
    distances = compute_pairwise_distances(points)
    neighbors = collect_sorted_neighbors(nearest_neighbors(df, recall=0.97))
    assert neighbors["neighbor_rank"].tolist() == [1, 2, 3, 4, 5] * 3000
    assert not neighbors.duplicated(["application_id", "neighbor_id"]).any()
    np.testing.assert_allclose(
        neighbors["distance"],
        distances[neighbors["application_id"], neighbors["neighbor_id"]],
    )
    assert (
        0.95
        <= (
            neighbors["distance"] <= np.sort(distances, axis=1)[:, 4].repeat(5) + 1e-9
        ).mean()
        < 1
    )
    assert neighbors.equals(
        collect_sorted_neighbors(nearest_neighbors(df.repartition(5), recall=0.97))
    )


def test_approx_minority_neighbors_reaches_90_percent_recall(spark, large_tables):
    exact = collect_sorted_neighbors(sampling.minority_neighbors(spark, large_tables))
    approx = collect_sorted_neighbors(
        sampling.approx_minority_neighbors(spark, large_tables)
    )
    keys = ["application_id", "neighbor_rank"]
    assert approx[keys].equals(exact[keys])
    assert (
        0.9
        <= (
            approx["distance"]
            <= exact.groupby("application_id")["distance"].transform("max") + 1e-9
        ).mean()
        < 1
    )


def test_approx_search_returns_k_neighbors_for_outliers(cluster_like):
    rng = np.random.default_rng(6)
    points = np.r_[
        np.arange(30).repeat(6)[:, None] * 1e3 + np.zeros(3),
        1e7 * rng.normal(size=(3, 3)),
    ]
    neighbors = collect_sorted_neighbors(
        nearest_neighbors(make_points_df(cluster_like, points), recall=0.9)
    )
    assert neighbors["neighbor_rank"].tolist() == [1, 2, 3, 4, 5] * len(points)


def test_oversampling_interpolates_between_nearest_neighbors(
    spark, awkward_tables, tmp_path
):
    defaults = to_pandas_by_id(
        run_sql(
            "FROM " + standardize_sql(f"(FROM {CLEANED_LOANS} WHERE is_default = 1)"),
            awkward_tables,
        )
    )
    synthetic = (
        sampling.oversample_defaults(spark, awkward_tables, str(tmp_path))
        .orderBy("sample_no")
        .toPandas()
    )
    target_count = 3 * (1000 - len(defaults)) // 10
    assert synthetic["sample_no"].tolist() == list(
        range(1, target_count - len(defaults) + 1)
    )

    points = defaults.to_numpy()
    distances = compute_pairwise_distances(defaults.to_numpy())
    base_idx, neighbor_idx = (
        defaults.index.get_indexer(synthetic[name])
        for name in ("base_id", "neighbor_id")
    )
    assert min(base_idx.min(), neighbor_idx.min()) >= 0
    assert (
        distances[base_idx, neighbor_idx]
        <= np.sort(distances, axis=1)[base_idx, 4] + 1e-9
    ).all()
    assert synthetic["gap"].between(0, 1, inclusive="left").all() and synthetic[
        "gap"
    ].mean() == pytest.approx(0.5, abs=0.08)
    interpolated = points[base_idx] + synthetic[["gap"]].to_numpy() * (
        points[neighbor_idx] - points[base_idx]
    )
    np.testing.assert_allclose(synthetic[defaults.columns], interpolated, atol=1e-8)

    balanced = get_published(spark, str(tmp_path)).read("balanced").toPandas()
    assert (len(balanced), *balanced[["is_default", "is_synthetic"]].sum()) == (
        1000 + len(synthetic),
        target_count,
        len(synthetic),
    )
