"""Euclidean k-nearest-neighbour search, exact or with a measured recall. Each mode uses one algorithm at any scale.

Points are partitioned by two-level k-means: first into regions, then each region into a number of cells
proportional to its size. The number of regions roughly equals the number of cells per region. Region centres
are always broadcast (about 44,000 for a trillion points); cell centres only when there are few enough.

* Approximate search: each query point ranks the cells in its nearest regions and probes the closest ones.
  The probe count is calibrated beforehand with an exact search on a sample. A query is shuffled once per
  district (a range of regions or cells that roughly fills a tile), however many cells it probes there.
* Exact search: regions are packed into blocks of bounded size. Each query first searches its own block to get
  an upper bound on its neighbour distances, then searches the blocks that this bound cannot prune. With dozens
  of dimensions few are pruned, so the runtime is quadratic, though evenly distributed. Blocks are stored once
  and re-read for every pair, so disk usage is not quadratic.

Duplicates of a point beyond the first few are excluded from the search, because their neighbours are already known.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import INFINITY, literal
from riskloom.operators.frames import (
    aggregate,
    with_expressions,
    select_columns,
    create_small_dataframe,
    totals,
)
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import ordered_list_expr, top_n_per_group
from riskloom.operators.sampling import SEED, random_hash_expr, uniform
from riskloom.operators.tiles import (
    NEIGHBOR_RESULT_SCHEMA,
    points_to_matrix,
    _iter_cell_positions,
    iter_squared_distances,
    probe_cells,
)
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.schema import ID

NUM_NEIGHBORS = 5
CELL_POINTS_SETTING = "spark.riskloom.cellPoints"

_SAMPLE_PER_CENTRE = 64
_KMEANS_ITERATIONS = 6
_CELLS_PER_TILE = 128
_MIN_CELLS_PER_TILE = 64
_CELLS_PER_DIRECTORY_TILE = 8
_CELLS_PER_BLOCK = 64
_MAX_CANDIDATES_PER_CHUNK = 2**20
# Maximum number of coordinates on each side of a tile in the approximate search (48 MiB).
_VALUES_PER_TILE = 6 * 2**20
# Leave headroom: regions vary in size, and queries are shuffled twice if a district overflows its tile.
_DISTRICT_FILL_FACTOR = 0.75
_IDS_PER_REGION = 2**32
# Self-matches are excluded by id, so offset the cell ids to avoid collisions with application ids.
_CELL_ID_OFFSET = 0x5CE11 << 44
# A sample of 1,000 points estimates recall to about half a percent, regardless of dataset size.
_RECALL_SAMPLE_SIZE = 1000
_INITIAL_PROBE_REGIONS = 8
_CELLS_PER_PROBED_REGION = 4


def _k_means(sample: pa.Table) -> np.ndarray:
    """Fit centres to a (drawn, point) sample, initialised from the lowest `drawn` rows. Empty clusters are dropped."""
    points = points_to_matrix(sample.sort_by("drawn")["point"])
    centres = points[: math.ceil(len(points) / _SAMPLE_PER_CENTRE)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                sq_dists.argmin(axis=1)
                for _, sq_dists, _ in iter_squared_distances(points, centres)
            ]
        )
        _, starts, sizes = np.unique(
            np.sort(labels), return_index=True, return_counts=True
        )
        centres = (
            np.add.reduceat(points[np.argsort(labels, kind="stable")], starts)
            / sizes[:, None]
        )
    return centres


def _with_cells(
    batch: pa.RecordBatch, cells: np.ndarray, mask: np.ndarray
) -> pa.RecordBatch:
    offsets = np.r_[0, mask.sum(axis=1).cumsum()].astype(np.int32)
    return batch.append_column(
        "cells", pa.ListArray.from_arrays(offsets, cells[mask].astype(np.int64))
    )


def _assign_nearest_regions(
    count: int, centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each point's `count` nearest regions as the `cells` column."""
    for batch in filter(len, batches):
        for chunk, sq_dists, _ in iter_squared_distances(
            points_to_matrix(batch["point"]), centres.value
        ):
            nearest = sq_dists.argpartition(min(count, sq_dists.shape[1]) - 1, axis=1)[
                :, :count
            ]
            yield _with_cells(batch[chunk], nearest, np.ones(nearest.shape, bool))


def _assign_nearest_cells(
    regions: int,
    listed: int,
    centres: Broadcast,
    directory: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append each point's `listed` nearest cells within its nearest regions, ordered by distance."""
    cell_ids = directory.value[ID].to_numpy()
    cell_centres = points_to_matrix(directory.value["point"])
    region_starts = np.searchsorted(
        directory.value["cell"].to_numpy(), np.arange(len(centres.value) + 1)
    )
    batch_size = max(
        1, _MAX_CANDIDATES_PER_CHUNK // (regions * np.diff(region_starts).max())
    )
    for queries in _assign_nearest_regions(regions, centres, batches):
        for batch in (
            queries.slice(start, batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            points = points_to_matrix(batch["point"])
            probed_regions = np.sort(points_to_matrix(batch["cells"]))
            cell_counts = np.diff(region_starts)[probed_regions]
            offsets = cell_counts.cumsum(axis=1) - cell_counts
            candidate_dists = np.full(
                (len(batch), cell_counts.sum(axis=1).max()), np.inf
            )
            candidate_ids = np.zeros(candidate_dists.shape, np.int64)
            for region in np.unique(probed_regions[cell_counts > 0]):
                (query_idx, probe_idx), region_slice = np.nonzero(
                    probed_regions == region
                ), slice(region_starts[region], region_starts[region + 1])
                for chunk, sq_dists, _ in iter_squared_distances(
                    points[query_idx], cell_centres[region_slice]
                ):
                    idx = query_idx[chunk, None], offsets[
                        query_idx[chunk], probe_idx[chunk], None
                    ] + np.arange(sq_dists.shape[1])
                    candidate_dists[idx], candidate_ids[idx] = (
                        sq_dists,
                        cell_ids[region_slice],
                    )
            nearest = (
                np.arange(len(batch))[:, None],
                candidate_dists.argsort(axis=1)[:, :listed],
            )
            yield _with_cells(
                batch.drop_columns("cells"),
                candidate_ids[nearest],
                candidate_dists[nearest] < np.inf,
            )


def _filter_queries_near_boundary(
    queries: pa.Table, query_centre: np.ndarray, candidate_centre: np.ndarray
) -> np.ndarray:
    """Return the indices of queries whose search radius (`reach`) extends to the hyperplane between the centres."""
    points = points_to_matrix(queries["point"])
    radii = queries["reach"].to_numpy()
    centre_distance = np.linalg.norm(query_centre - candidate_centre) * (1 + 1e-9)
    masks = [
        sq_dists[:, 1] - sq_dists[:, 0]
        <= 2 * radii[chunk] * (centre_distance + 1e-9) + 8 * error[:, 0]
        for chunk, sq_dists, error in iter_squared_distances(
            points, np.stack([query_centre, candidate_centre])
        )
    ]
    return np.flatnonzero(np.concatenate(masks))


def _search_blocks(
    count: int, centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each block pair: queries (`visitors`, region `home`) against candidates (`residents`, region `away`)."""
    for batch in batches:
        for pair in (batch.slice(i, 1) for i in range(len(batch))):
            queries, candidates = (
                pa.table(pair[side].flatten().flatten(), [ID, "point", "reach"])
                for side in ("visitors", "residents")
            )
            query_idx = _filter_queries_near_boundary(
                queries,
                *(centres.value[pair[side][0].as_py()] for side in ("home", "away")),
            )
            yield from _iter_cell_positions(
                count, queries, candidates, [(query_idx, np.arange(len(candidates)))]
            ).to_batches()


def _route_points(points_df: DataFrame, router: partial) -> DataFrame:
    return points_df.mapInArrow(
        router, f"{points_df.schema.toDDL()}, cells array<bigint>"
    )


def _select_nearest_pairs(pairs_df: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        pairs_df.select(ID, "distance", "neighbor_id"),
        [ID],
        ["distance", "neighbor_id"],
        count,
    )


@dataclass(frozen=True)
class _Search:
    """A search for `count` nearest neighbours among `rows` points, each with its region id in the `cell` column."""

    points: DataFrame
    rows: int
    centres: Broadcast
    cell_points: int
    count: int
    seed: int

    @classmethod
    def among(
        cls, points_df: DataFrame, num_rows: int, count: int, seed: int
    ) -> "_Search":
        points_per_cell = int(
            points_df.sparkSession.conf.get(CELL_POINTS_SETTING, "512")
        )
        sample_size = _SAMPLE_PER_CENTRE * math.ceil(
            math.sqrt(num_rows / points_per_cell)
        )
        sample_df = select_columns(
            points_df, "point", drawn=uniform("regions", seed)
        ).filter(f"drawn < {literal(2 * sample_size / num_rows)}")
        centres = points_df.sparkSession.sparkContext.broadcast(
            _k_means(sample_df.orderBy("drawn").limit(sample_size).toArrow())
        )
        assigned_df = select_columns(
            _route_points(points_df, partial(_assign_nearest_regions, 1, centres)),
            ID,
            "point",
            cell="cells[0]",
            reach=INFINITY,
        )
        return cls(
            checkpoint(assigned_df),
            num_rows,
            centres,
            points_per_cell,
            min(count, num_rows - 1),
            seed,
        )

    def _visit(
        self,
        queries_df: DataFrame,
        candidates_df: DataFrame,
        tile_points: int,
        district_cells: int = 1,
    ) -> DataFrame:
        matches_df = probe_cells(
            queries_df, candidates_df, self.count, tile_points, district_cells
        )
        return _select_nearest_pairs(
            matches_df.selectExpr(ID, "inline(found)"), self.count
        )

    def _everywhere(self, queries_df: DataFrame) -> DataFrame:
        routed_df = with_expressions(
            queries_df, cells=f"sequence(0L, {len(self.centres.value) - 1}L)"
        )
        return self._visit(routed_df, self.points, _CELLS_PER_TILE * self.cell_points)

    def _tiling(self) -> tuple[int, int]:
        """Return the points per tile side and cell ids per district, as many as fit while keeping all cores busy."""
        num_regions, num_dimensions = self.centres.value.shape
        num_cores = self.points.sparkSession.sparkContext.defaultParallelism
        target_points = max(
            self.rows / math.sqrt(num_cores) / _DISTRICT_FILL_FACTOR,
            _MIN_CELLS_PER_TILE * self.cell_points,
        )
        tile_points = math.ceil(min(target_points, _VALUES_PER_TILE / num_dimensions))
        points_per_district = _DISTRICT_FILL_FACTOR * tile_points
        regions_per_district = int(points_per_district * num_regions / self.rows)
        return tile_points, regions_per_district * _IDS_PER_REGION or math.ceil(
            points_per_district / self.cell_points
        )

    def _packed(self, points_df: DataFrame, region_sizes: dict[int, int]) -> DataFrame:
        """Split regions into blocks and return one (block, cell, members) row per block, each in its own partition."""
        block_counts = [
            math.ceil(size / (_CELLS_PER_BLOCK * self.cell_points))
            for size in region_sizes.values()
        ]
        layout_rows = zip(
            region_sizes, block_counts, accumulate(block_counts, initial=0)
        )
        layout_df = F.broadcast(
            create_small_dataframe(
                points_df.sparkSession,
                layout_rows,
                "cell long, blocks int, earlier int",
            )
        )
        assigned_df = with_expressions(
            points_df.join(layout_df, "cell"),
            block=f"earlier + pmod(hash({ID}), blocks)",
        )
        members_expr = f"collect_list(struct({ID}, point, reach))"
        return checkpoint(
            aggregate(
                assigned_df.repartitionById(sum(block_counts), "block"),
                ["block", "cell"],
                members=members_expr,
            )
        )

    def _meet(self, block_pairs_df: DataFrame) -> DataFrame:
        matches_df = block_pairs_df.mapInArrow(
            partial(_search_blocks, self.count, self.centres), NEIGHBOR_RESULT_SCHEMA
        )
        return matches_df.selectExpr(ID, "inline(found)")

    def exactly(self) -> DataFrame:
        region_sizes = dict(self.points.groupBy("cell").count().collect())
        query_aliases = {"home": "cell", "visitors": "members"}
        candidate_aliases = {"away": "cell", "residents": "members"}
        self_pairs_df = select_columns(
            self._packed(self.points, region_sizes),
            **query_aliases,
            **candidate_aliases,
        )
        within_block_df = checkpoint(
            _select_nearest_pairs(self._meet(self_pairs_df), self.count)
        )
        radii_df = select_columns(
            within_block_df.filter(f"place = {self.count}"), ID, reach="distance"
        )
        blocks_df = self._packed(
            self.points.drop("reach")
            .join(radii_df, ID, "left")
            .fillna({"reach": math.inf}),
            region_sizes,
        )
        candidates_df = select_columns(
            blocks_df, other="block", **candidate_aliases
        ).hint("shuffle_replicate_nl")
        cross_block_df = self._meet(
            select_columns(blocks_df, "block", **query_aliases)
            .crossJoin(candidates_df)
            .filter("block != other")
        )
        return _select_nearest_pairs(
            within_block_df.drop("place").unionByName(cross_block_df), self.count
        )

    def approximately(self, recall: float) -> DataFrame:
        sample_df = self.points.orderBy(
            F.expr(random_hash_expr("recall", self.seed))
        ).limit(_RECALL_SAMPLE_SIZE)
        directory, num_regions = self._cell_centres(), _INITIAL_PROBE_REGIONS
        ground_truth_df, routed_df = run_concurrently(
            self.points.sparkSession,
            lambda: checkpoint(self._everywhere(checkpoint(sample_df))),
            lambda: self._with_nearest_cells(directory, num_regions),
        )
        while not (num_probes := self._probes_for(recall, ground_truth_df, routed_df)):
            num_regions *= 2
            routed_df = self._with_nearest_cells(directory, num_regions)
        queries_df = with_expressions(routed_df, cells=f"slice(cells, 1, {num_probes})")
        neighbors_df = checkpoint(
            self._visit(
                queries_df,
                with_expressions(routed_df, cell="cells[0]"),
                *self._tiling(),
            )
        )
        complete_ids_df = neighbors_df.filter(f"place = {self.count}").select(ID)
        if complete_ids_df.count() == self.rows:
            return neighbors_df
        # An outlier's probed cells may contain too few candidates, so fall back to an exhaustive search.
        outliers_df = checkpoint(self.points.join(complete_ids_df, ID, "left_anti"))
        return neighbors_df.join(complete_ids_df, ID, "left_semi").unionByName(
            self._everywhere(outliers_df)
        )

    def _cell_centres(self) -> Lookup:
        """Build a lookup of cell centres with their region id in `cell`. Cell ids are consecutive within a region."""

        def cluster_region(sample: pa.Table) -> pa.Table:
            return pa.table(
                {"cell": sample["cell"][:1], "centres": [_k_means(sample).tolist()]}
            )

        with_random_df = with_expressions(
            self.points, drawn=uniform("cells", self.seed)
        )
        sample_df = with_random_df.filter(
            f"drawn < {literal(_SAMPLE_PER_CENTRE / min(self.cell_points, self.rows))}"
        )
        clustered_df = sample_df.groupBy("cell").applyInArrow(
            cluster_region, "cell long, centres array<array<double>>"
        )
        centres_df = clustered_df.selectExpr(
            "cell", "posexplode(centres) AS (number, point)"
        )
        cell_id_expr = f"{_CELL_ID_OFFSET}L + cell * {_IDS_PER_REGION}L + number"
        return Lookup.of(
            select_columns(centres_df, "cell", "point", **{ID: cell_id_expr})
        )

    def _with_nearest_cells(self, directory: Lookup, regions: int) -> DataFrame:
        """Add `cells`: each point's nearest cells within its `regions` nearest regions, ordered by distance.

        A small cell directory is broadcast; otherwise points are shuffled to the directory entries of their regions.
        """
        num_cells = _CELLS_PER_PROBED_REGION * regions
        if directory.is_small and len(entries := directory.table.toArrow()):
            broadcast_directory = self.points.sparkSession.sparkContext.broadcast(
                entries.sort_by(ID)
            )
            router = partial(
                _assign_nearest_cells,
                regions,
                num_cells,
                self.centres,
                broadcast_directory,
            )
            return checkpoint(
                _route_points(self.points, router).filter("size(cells) > 0")
            )
        queries_df = checkpoint(
            _route_points(
                self.points, partial(_assign_nearest_regions, regions, self.centres)
            )
        )
        candidate_cells_df = probe_cells(
            queries_df,
            directory.table,
            num_cells,
            _CELLS_PER_DIRECTORY_TILE * self.cell_points,
        )
        nearest_expr = f"slice(sort_array(flatten(collect_list(found))), 1, {num_cells}).neighbor_id"
        return checkpoint(
            self.points.join(
                aggregate(candidate_cells_df, [ID], cells=nearest_expr), ID
            )
        )

    def _probes_for(
        self, recall: float, ground_truth_df: DataFrame, routed_df: DataFrame
    ) -> int | None:
        """Return the probe count needed to reach `recall` on the sample, or None if the candidate cells fall short."""
        neighbor_cells_df = select_columns(
            routed_df, neighbor_id=ID, home="cells[0]"
        ).join(F.broadcast(ground_truth_df), "neighbor_id")
        rank_rows = (
            routed_df.join(F.broadcast(neighbor_cells_df), ID)
            .selectExpr("array_position(cells, home)")
            .collect()
        )
        hit_ranks = sorted(rank for (rank,) in rank_rows if rank)
        required_hits = math.ceil(recall * len(rank_rows))
        return hit_ranks[required_hits - 1] if required_hits <= len(hit_ranks) else None


def _get_excess_duplicate_neighbors(
    points_df: DataFrame, first_copies_df: DataFrame, count: int
) -> DataFrame:
    """For each point with more than `count` earlier duplicates, return the first `count` as its neighbours."""
    duplicate_groups_df = aggregate(
        first_copies_df, ["point"], firsts=ordered_list_expr(ID)
    ).filter(f"size(firsts) > {count}")
    excess_df = (
        Lookup.of(duplicate_groups_df)
        .join_to(points_df, ["point"])
        .filter(f"{ID} > firsts[{count}]")
    )
    pairs_df = excess_df.selectExpr(
        ID, f"posexplode(slice(firsts, 1, {count})) AS (at, neighbor_id)"
    )
    return select_columns(pairs_df, ID, "neighbor_id", distance="0D", place="at + 1")


def nearest_neighbors(
    points_df: DataFrame,
    count: int = NUM_NEIGHBORS,
    recall: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Find each application's nearest neighbours by `point`, an array of finite doubles.

    Returns (application_id, neighbor_rank, neighbor_id, distance), breaking distance ties by the smaller id.
    The search is exact unless `recall` sets a target fraction of true neighbours to find.
    """
    points_df = points_df.select(ID, "point")
    first_copies_df = checkpoint(top_n_per_group(points_df, ["point"], [ID], count + 1))
    stats = totals(
        first_copies_df, {"rows": "count(*)", "crowds": f"count_if(place > {count})"}
    )
    if stats["rows"] < 2:
        return create_small_dataframe(
            points_df.sparkSession,
            [],
            f"{ID} long, neighbor_rank int, neighbor_id long, distance double",
        )

    search = _Search.among(first_copies_df.drop("place"), stats["rows"], count, seed)
    neighbors_df = search.approximately(recall) if recall else search.exactly()
    if stats["crowds"]:
        neighbors_df = neighbors_df.unionByName(
            _get_excess_duplicate_neighbors(points_df, first_copies_df, count)
        )
    return neighbors_df.selectExpr(
        ID, "place AS neighbor_rank", "neighbor_id", "distance"
    )
