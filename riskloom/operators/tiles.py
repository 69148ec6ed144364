"""Nearest neighbor search over the cells that each query point probes, in tiles of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from riskloom.operators.frames import (
    aggregate,
    with_expressions,
    select_columns,
    totals,
)
from riskloom.operators.lookup import Lookup
from riskloom.schema import ID

NEIGHBOR_RESULT_SCHEMA = (
    f"{ID} long, found array<struct<distance: double, neighbor_id: long>>"
)

_MAX_TASKS = 2**18
_MAX_DISTANCES_PER_CHUNK = 2**19
_MAX_REFERENCES_PER_CHUNK = 2**11
_MIN_POINTS_PER_TASK = 2**14
# Tiles are hash-partitioned, so extra tasks are needed to keep large tiles from sharing a partition.
_MAX_TASKS_PER_TILE = 4
# Within a district (a group of consecutive cells), reference points are bucketed by `shelf` and queries by `lane`.
# A tile pairs one reference bucket with one query bucket.
_TILE_KEYS = ("district", "shelf", "lane")


def points_to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of points to a matrix with one row per point."""
    flattened = (
        points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    ).flatten()
    return flattened.to_numpy().reshape(len(points), -1)


def iter_squared_distances(
    queries: np.ndarray, references: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (slice, squared distances to the reference points, error bound) for each chunk of queries."""
    ref_sq_norms = (references**2).sum(axis=1)
    scaled_refs = -2 * references.T
    chunk_size = max(1, _MAX_DISTANCES_PER_CHUNK // len(references))
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        query_sq_norms = (queries[chunk] ** 2).sum(axis=1, keepdims=True)
        sq_distances = queries[chunk] @ scaled_refs
        sq_distances += ref_sq_norms
        sq_distances += query_sq_norms
        yield chunk, sq_distances, 1e-13 * (query_sq_norms + ref_sq_norms.max())


def _iter_candidate_pairs(
    k: int, queries: np.ndarray, references: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (query, reference) indices that include each query's `k` + 1 nearest within its radius."""
    query_sq_norms = np.vecdot(queries, queries)
    ref_sq_norms = np.vecdot(references, references)
    # The product of these matrices is the squared distance minus the query's squared norm.
    left = np.c_[queries, np.ones(len(queries))]
    right = np.c_[-2 * references, ref_sq_norms].T
    thresholds = radii**2 - query_sq_norms
    tolerances = 4e-13 * (query_sq_norms + ref_sq_norms.max())
    chunk_size = _MAX_DISTANCES_PER_CHUNK // len(references)
    kth = min(k, len(references) - 1)
    buffer = np.empty((min(chunk_size, len(queries)), len(references)))
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        partial_distances = np.matmul(
            left[chunk], right, out=buffer[: len(queries) - start]
        )
        active_idx = np.flatnonzero(
            partial_distances.min(axis=1) <= thresholds[chunk] + tolerances[chunk]
        )
        if len(active_idx):
            partial_distances = partial_distances[active_idx]
            cutoffs = thresholds[chunk][active_idx, None]
            needs_pruning = (
                np.count_nonzero(partial_distances <= cutoffs, axis=1) > 2 * k
            )
            cutoffs[needs_pruning, 0] = np.partition(
                partial_distances[needs_pruning], kth, axis=1
            )[:, kth]
            query_idx, ref_idx = np.divmod(
                np.flatnonzero(
                    partial_distances <= cutoffs + tolerances[chunk][active_idx, None]
                ),
                len(references),
            )
            yield start + active_idx[query_idx], ref_idx


def _select_top_k_pairs(
    k: int, query_idx: np.ndarray, neighbor_ids: np.ndarray, distances: np.ndarray
) -> list[np.ndarray]:
    """Return each query's `k` nearest pairs, sorted, as query index, neighbor id, distance and 0-based rank arrays."""
    order = np.lexsort((neighbor_ids, distances, query_idx))
    query_idx = query_idx[order]
    ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    return [
        column[ranks < k]
        for column in (query_idx, neighbor_ids[order], distances[order], ranks)
    ]


def _iter_cell_positions(
    k: int,
    queries: pa.Table,
    references: pa.Table,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Return each query's `k` nearest neighbors within its search radius (`reach`).

    Each block holds the row indices of the queries and reference points to compare. A matrix product
    selects candidates, whose distances are then recomputed from coordinate differences so that
    duplicates have a distance of exactly 0 and ties are exact.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    query_ids = queries[ID].to_numpy()
    ref_ids = references[ID].to_numpy()
    if len(queries) and len(references):
        query_points = points_to_matrix(queries["point"])
        ref_points = points_to_matrix(references["point"])
        radii = queries["reach"].to_numpy().copy()
        for query_rows, ref_rows in blocks:
            block_queries = query_points[query_rows]
            for start in range(0, len(ref_rows), _MAX_REFERENCES_PER_CHUNK):
                ref_chunk = ref_rows[start : start + _MAX_REFERENCES_PER_CHUNK]
                for local_query_idx, local_ref_idx in _iter_candidate_pairs(
                    k, block_queries, ref_points[ref_chunk], radii[query_rows]
                ):
                    query_idx = query_rows[local_query_idx]
                    ref_idx = ref_chunk[local_ref_idx]
                    distances = np.sqrt(
                        ((query_points[query_idx] - ref_points[ref_idx]) ** 2).sum(
                            axis=1
                        )
                    )
                    is_neighbor = (distances <= radii[query_idx]) & (
                        query_ids[query_idx] != ref_ids[ref_idx]
                    )
                    query_idx, neighbor_ids, distances, ranks = _select_top_k_pairs(
                        k,
                        query_idx[is_neighbor],
                        ref_ids[ref_idx[is_neighbor]],
                        distances[is_neighbor],
                    )
                    radii[query_idx[ranks == k - 1]] = distances[ranks == k - 1]
                    results.append((query_idx, neighbor_ids, distances))
    query_idx, neighbor_ids, distances, _ = _select_top_k_pairs(
        k, *map(np.concatenate, zip(*results))
    )
    neighbors = pa.StructArray.from_arrays(
        [distances, neighbor_ids], ["distance", "neighbor_id"]
    )
    offsets = np.searchsorted(query_idx, np.arange(len(query_ids) + 1)).astype(np.int32)
    return pa.table(
        {ID: query_ids, "found": pa.ListArray.from_arrays(offsets, neighbors)}
    )


def _places(cells: np.ndarray, cell_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices at which each of `cells` occurs in `cell_ids`, using a single sort."""
    order = cell_ids.argsort(kind="stable")
    starts, ends = (
        cell_ids.searchsorted(cells, side, order) for side in ("left", "right")
    )
    return (order[start:end] for start, end in zip(starts, ends))


def _search_district(k: int, queries: pa.Table, references: pa.Table) -> pa.Table:
    """Search one tile, comparing each query with the reference points in the `cells` that it probes."""
    probe_lists = queries["cells"].combine_chunks()
    ref_cells = references["cell"].to_numpy()
    query_rows = probe_lists.value_parent_indices().to_numpy()
    probed_cells = probe_lists.flatten().to_numpy()
    cells = np.unique(ref_cells)
    blocks = (
        (query_rows[probe_idx], ref_rows)
        for probe_idx, ref_rows in zip(
            _places(cells, probed_cells), _places(cells, ref_cells)
        )
    )
    return _iter_cell_positions(k, queries, references, blocks)


def _group_probes_by_district(queries_df: DataFrame, district_cells: int) -> DataFrame:
    """Return one row per query and district, with the `cells` that it probes in that district."""
    if district_cells == 1:
        return with_expressions(
            select_columns(queries_df, ID, "point", "reach", district="explode(cells)"),
            cells="array(district)",
        )
    district_expr = (
        f"explode(array_distinct(transform(cells, one -> one div {district_cells})))"
    )
    probes_df = select_columns(
        queries_df, ID, "point", "reach", "cells", district=district_expr
    )
    return with_expressions(
        probes_df, cells=f"filter(cells, one -> one div {district_cells} = district)"
    )


def probe_cells(
    queries_df: DataFrame,
    references_df: DataFrame,
    k: int,
    tile_points: int,
    district_cells: int = 1,
) -> DataFrame:
    """Compare queries (id, point, reach, cells) with the reference points (id, point, cell) in their probed cells.

    Returns one row per query and tile, with the `k` nearest in `found`, an array of (distance, neighbor_id).
    Every `district_cells` consecutive cells form a district, so a query is shuffled per district, not per cell.
    Large districts are split into tiles of about `tile_points` queries and `tile_points` reference points.
    """
    probes_df = _group_probes_by_district(queries_df, district_cells)
    references_df = select_columns(
        references_df, ID, "point", "cell", district=f"cell div {district_cells}"
    )
    combined_df = select_columns(probes_df, "district", visits="true").union(
        select_columns(references_df, "district", visits="false")
    )
    count_exprs = {
        "lane_count": "count_if(visits)",
        "shelf_count": "count_if(NOT visits)",
    }
    bucket_counts_df = aggregate(
        combined_df,
        ["district"],
        **{
            name: f"int(ceil({expr} / {tile_points}))"
            for name, expr in count_exprs.items()
        },
    )
    tiling_lookup = Lookup.of(
        bucket_counts_df.filter("lane_count > 0 AND shelf_count > 0")
    )
    # Tiles are compute-heavy relative to their size in bytes, so set the partition count explicitly.
    num_tiles = (
        totals(tiling_lookup.table, {"tiles": "sum(bigint(lane_count) * shelf_count)"})[
            "tiles"
        ]
        or 1
    )
    parallelism = probes_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(parallelism, num_tiles * tile_points // _MIN_POINTS_PER_TASK),
        _MAX_TASKS_PER_TILE * num_tiles,
        _MAX_TASKS,
    )

    def group_by_tile(
        df: DataFrame, bucket_key: str, replication_key: str
    ) -> GroupedData:
        tile_key_exprs = {
            bucket_key: f"pmod(hash({ID}), {bucket_key}_count)",
            replication_key: f"explode(sequence(0, {replication_key}_count - 1))",
        }
        tiled_df = select_columns(
            tiling_lookup.join_to(df, ["district"]),
            **{name: name for name in df.columns},
            **tile_key_exprs,
        )
        return tiled_df.repartition(num_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    cogrouped = group_by_tile(probes_df, "lane", "shelf").cogroup(
        group_by_tile(references_df, "shelf", "lane")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _search_district(k, left, right), NEIGHBOR_RESULT_SCHEMA
    )
