"""Tests for the shuffle volume of nearest-neighbor search on synthetic data."""

import numpy as np
import pytest

from riskloom.operators.lookup import BROADCAST_BYTES_SETTING
from riskloom.operators.neighbors import CELL_POINTS_SETTING, nearest_neighbors
from riskloom.operators.tiles import probe_cells
from tests.test_neighbors import (
    compute_pairwise_distances,
    make_points_df,
    collect_sorted_neighbors,
)


@pytest.fixture
def shuffled(spark, monkeypatch) -> list[int]:
    """Record the row count of each repartitioned DataFrame that has a `point` column."""
    row_counts, df_class = [], type(spark.range(0))

    def make_spy(repartition):
        def spy(df, *args):
            if "point" in df.columns:
                row_counts.append(df.count())
            return repartition(df, *args)

        return spy

    for name in ("repartition", "repartitionById"):
        monkeypatch.setattr(df_class, name, make_spy(getattr(df_class, name)))
    return row_counts


def make_points_df_with_cell_size(spark, cell_size: int, points: np.ndarray):
    session = spark.newSession()
    session.conf.set(CELL_POINTS_SETTING, str(cell_size))
    return make_points_df(session, points)


def test_exact_search_does_not_replicate_points_per_tile(spark, shuffled, monkeypatch):
    monkeypatch.setattr(
        "riskloom.operators.neighbors._CELLS_PER_BLOCK", 2, raising=False
    )
    points = np.random.default_rng(1).normal(size=(400, 20))
    neighbors = collect_sorted_neighbors(
        nearest_neighbors(make_points_df_with_cell_size(spark, 45, points))
    )
    np.testing.assert_array_equal(
        neighbors["neighbor_id"],
        compute_pairwise_distances(points).argsort(axis=1)[:, :5].ravel(),
    )
    assert sum(shuffled) == 2 * len(points)


def test_approx_search_shuffles_point_once_for_multiple_cells(spark, shuffled):
    df = make_points_df_with_cell_size(
        spark, 30, np.random.default_rng(2).normal(size=(1000, 20))
    )
    neighbors = collect_sorted_neighbors(nearest_neighbors(df, recall=0.97))
    assert 0 < sum(shuffled) <= 14 * 1000

    df.sparkSession.conf.set(BROADCAST_BYTES_SETTING, "2000")
    assert neighbors.equals(
        collect_sorted_neighbors(nearest_neighbors(df, recall=0.97))
    )


def test_approx_search_shuffles_point_once_for_multiple_regions(
    spark, shuffled, monkeypatch
):
    df = make_points_df_with_cell_size(
        spark, 30, np.random.default_rng(4).normal(size=(1000, 20))
    )
    neighbors = collect_sorted_neighbors(nearest_neighbors(df, recall=0.97))
    assert shuffled[-2] <= 2 * 1000

    monkeypatch.setattr("riskloom.operators.neighbors._VALUES_PER_TILE", 200 * 20)
    assert neighbors.equals(
        collect_sorted_neighbors(nearest_neighbors(df, recall=0.97))
    )


def test_probe_cells_adds_partitions_for_large_tiles_and_searches_only_requested_cells(
    spark,
):
    points_df = make_points_df(spark, np.arange(12)[:, None]).selectExpr(
        "*", "application_id % 6 AS cell", "1E9D AS reach"
    )
    queries_df = points_df.filter("application_id = 0").selectExpr(
        "*", "array(5L, 9L, 1L, 4L) AS cells"
    )
    result_df = probe_cells(
        queries_df, points_df, 5, tile_points=2**17, district_cells=3
    )
    assert sorted(
        [pair.neighbor_id for pair in row.found] for row in result_df.collect()
    ) == [[1, 7], [4, 5, 10, 11]]
    assert result_df.rdd.getNumPartitions() > 2
