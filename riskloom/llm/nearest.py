"""Exact k-nearest-neighbor search using a block matrix join on 8-bit quantized vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is one tile.
Within a tile, one product of the quantized matrices estimates every distance to within the two vectors'
quantization errors. A candidate is pruned if its lower bound exceeds the query's k-th smallest upper bound.
The few remaining candidates are rescored in double precision, and bounded heaps merge the per-tile results.
The bounds always hold, so no true neighbor is pruned.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.arrays import flatten_lists, run_start_mask

# Target number of vector components per block.
BLOCK_VALUES_SETTING = "spark.riskloom.llm.blockValues"

_CELLS_PER_BATCH = 2**20
_MAX_TASKS = 2**18
_QUANTIZATION_LEVELS = 127
_TILE_KEYS = ("query_block", "vector_block", "dimensions")
_CANDIDATES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "scores": pa.list_(pa.float64()),
        "vec_ids": pa.list_(pa.int64()),
    }
)
_NEIGHBORS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Quantized:
    """Scalar-quantized vectors: `scales[i] * codes[i]` approximates vector `i` with L2 error at most `errors[i]`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantized":
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _QUANTIZATION_LEVELS, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        # Add 1e-6 of the norm to cover floating-point error in the distance formula.
        errors = np.linalg.norm(
            vectors - codes * scales[:, None], axis=1
        ) + 1e-6 * np.linalg.norm(vectors, axis=1)
        return cls(codes, scales, errors)

    def distance_bounds(
        self, other: "Quantized"
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper bounds on the distances from each vector to all vectors in `other`."""
        # Floats represent sums of 8-bit products exactly, and float matmul is much faster than integer matmul.
        dtype = (
            np.float32
            if self.codes.shape[1] * _QUANTIZATION_LEVELS**2 < 2**24
            else np.float64
        )
        left = self.codes.astype(dtype)
        right = other.codes.astype(dtype)
        left_sq_norms = self.scales**2 * (left**2).sum(axis=1)
        right_sq_norms = other.scales**2 * (right**2).sum(axis=1)
        batch_size = max(1, _CELLS_PER_BATCH // len(right))
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            products = (left[batch] @ right.T) * other.scales * self.scales[batch, None]
            distances = np.sqrt(
                np.maximum(
                    left_sq_norms[batch, None] + right_sq_norms - 2 * products, 0
                )
            )
            errors = self.errors[batch, None] + other.errors
            yield from zip(distances - errors, distances + errors)


def nearest_neighbors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's `k` nearest vectors by Euclidean distance as (query_id, rank, vec_id, score).

    Both inputs need the columns `vec_id` and `embedding`; others are ignored. A query never matches a vector
    with the same id or a different dimension. Ties are broken by the smaller id, and a query with fewer than
    `k` candidates returns all of them.

    Rows with a null id are dropped, as are null, empty or all-zero vectors and those with a null or non-finite
    component. Rows with the same id and dimension are deduplicated, keeping the vector that sorts first.
    """
    conf = vectors.sparkSession.conf
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    block_values = int(conf.get(BLOCK_VALUES_SETTING, str(2**21)))
    query_blocks, vector_blocks = (
        math.ceil((df.agg(F.sum("dimensions")).first()[0] or 1) / block_values)
        for df in (queries, vectors)
    )
    vector_blocks = max(
        vector_blocks,
        math.ceil(int(conf.get("spark.sql.shuffle.partitions")) / query_blocks),
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        tiled_df = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        tiled_df = tiled_df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )
        # Tiles are compute-heavy for their size, so set the partition count explicitly rather than by data size.
        return tiled_df.repartition(
            min(num_blocks * num_other_blocks, _MAX_TASKS), *_TILE_KEYS
        ).groupBy(*_TILE_KEYS)

    tiles = group_by_tile(
        queries, "query_block", query_blocks, "vector_block", vector_blocks
    ).cogroup(
        group_by_tile(
            vectors, "vector_block", vector_blocks, "query_block", query_blocks
        )
    )
    candidates_df = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        from_arrow_schema(_CANDIDATES_SCHEMA),
    )
    sorted_df = candidates_df.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(
        lambda batches: _merge_top_k(batches, k), from_arrow_schema(_NEIGHBORS_SCHEMA)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
        F.size("embedding").alias("dimensions"),
    )


def _to_deduplicated_matrix(
    rows: pa.Table, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (ids, matrix) with one vector per id, keeping the `max_copies` smallest ids among identical vectors."""
    ids = rows["vec_id"].to_numpy()
    matrix = flatten_lists(rows["embedding"])[0].reshape(len(rows), -1)
    group_ids = np.unique(matrix, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((group_ids, ids))
    order = order[run_start_mask(ids[order])]
    order = order[np.argsort(group_ids[order], kind="stable")]
    order = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < max_copies
    ]
    return ids[order], matrix[order].astype(np.float64)


def _search_tile(query_rows: pa.Table, vector_rows: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest neighbors within one tile."""
    if not (len(query_rows) and len(vector_rows)):
        return _CANDIDATES_SCHEMA.empty_table()
    query_ids, queries = _to_deduplicated_matrix(query_rows, len(query_rows))
    # Ties are broken by the smaller id, so only k copies of a vector are needed, plus one for the query itself.
    ids, vectors = _to_deduplicated_matrix(vector_rows, k + 1)
    centroid = vectors.mean(axis=0)
    bounds = Quantized.of(queries - centroid).distance_bounds(
        Quantized.of(vectors - centroid)
    )
    kth, results = min(k, len(ids)) - 1, []
    for query_id, query, (lower, upper) in zip(query_ids.tolist(), queries, bounds):
        not_self = ids != query_id
        threshold = np.partition(np.where(not_self, upper, np.inf), kth)[kth]
        candidates = np.flatnonzero(not_self & ~(lower > threshold))
        scores = np.sqrt(np.cumsum((vectors[candidates] - query) ** 2, axis=1)[:, -1])
        nearest = heapq.nsmallest(k, zip(scores.tolist(), ids[candidates].tolist()))
        results.append(
            (
                query_id,
                [score for score, _ in nearest],
                [vec_id for _, vec_id in nearest],
            )
        )
    return pa.table(list(map(list, zip(*results))), schema=_CANDIDATES_SCHEMA)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results using a heap of size `k`. Rows for a query must be contiguous."""
    rows = (row for batch in batches for row in batch.to_pylist())
    ranked = []
    for query_id, group in groupby(rows, itemgetter("query_id")):
        nearest = heapq.nsmallest(
            k, (pair for row in group for pair in zip(row["scores"], row["vec_ids"]))
        )
        for rank, (score, vec_id) in enumerate(nearest, 1):
            ranked.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
            )
        if len(ranked) >= 10_000:
            yield pa.RecordBatch.from_pylist(ranked, _NEIGHBORS_SCHEMA)
            ranked = []
    yield pa.RecordBatch.from_pylist(ranked, _NEIGHBORS_SCHEMA)
