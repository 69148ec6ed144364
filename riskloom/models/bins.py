"""Feature binning for training rows, stored in columnar blocks.

Each mixed-radix code packs the bin indices of several features, so one histogram of the code covers them all.
"""

import pickle
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.draws import sample_row_ids
from riskloom.operators.frames import (
    aggregate,
    with_expressions,
    create_small_dataframe,
    union_all,
)
from riskloom.operators.sampling import ClassCounts
from riskloom.operators.tiles import points_to_matrix
from riskloom.schema import LABEL

MAX_BINS = 32

_SAMPLE_ROWS = 10_000
# A code's joint histogram must fit in the CPU cache. Two features with the maximum number of bins just fit.
_MAX_CODE_CARDINALITY = 1200
_BLOCK_ROWS = 2**18

# The (feature, bin count, stride) tuples packed into each code, most significant digit first.
Layout = list[list[tuple[int, int, int]]]
# (codes, labels, sampling bitmasks), with one array row per code and one bitmask row per eight trees.
# Each bit marks whether a tree samples that training row.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Cohort:
    """The training rows matching a SQL `condition`, with row counts by class and by partition."""

    condition: str
    counts: ClassCounts
    sizes: dict[int, int]

    @classmethod
    def of(cls, train_df: DataFrame, condition: str = "true") -> "Cohort":
        labels_df = with_expressions(
            train_df.filter(condition).select(LABEL), task="spark_partition_id()"
        )
        partition_stats = aggregate(
            labels_df, ["task"], rows="count(*)", defaults=f"count_if({LABEL} = 1)"
        ).collect()
        sizes = {stats.task: stats.rows for stats in partition_stats}
        return cls(
            condition,
            ClassCounts(
                sum(sizes.values()), sum(stats.defaults for stats in partition_stats)
            ),
            sizes,
        )


def _compute_bin_thresholds(
    sample: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Compute thresholds for bins of roughly equal weight. Any shortfall from `expected_weight` counts as zeros."""
    is_nonzero = sample != 0
    values, inverse = np.unique(sample[is_nonzero], return_inverse=True)
    value_weights = np.bincount(inverse, weights[is_nonzero])
    if (zero_weight := expected_weight - value_weights.sum()) > 100 * np.finfo(
        float
    ).eps * is_nonzero.sum():
        idx = values.searchsorted(0)
        values = np.insert(values, idx, 0)
        value_weights = np.insert(value_weights, idx, zero_weight)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    split_indices = []
    target = expected_weight / MAX_BINS
    cumulative_weights = value_weights.cumsum().tolist()
    for idx, (current_weight, next_weight) in enumerate(
        zip(cumulative_weights, cumulative_weights[1:])
    ):
        if abs(current_weight - target) < abs(next_weight - target):
            split_indices.append(idx)
            target += expected_weight / MAX_BINS
    return midpoints[split_indices]


def find_thresholds(
    train_df: DataFrame, cohort: Cohort, default_weight: float, seed: int
) -> list[np.ndarray]:
    """Return the upper bin edges of each feature, using weighted quantiles of about 10,000 rows as in Spark ML."""
    df = train_df.filter(cohort.condition)
    counts = cohort.counts
    fraction = _SAMPLE_ROWS / counts.rows
    ids_df = F.broadcast(
        create_small_dataframe(
            train_df.sparkSession,
            zip(sample_row_ids(cohort.sizes, fraction, seed)),
            "place long",
        )
    )
    sample = (
        with_expressions(
            df.select(LABEL, "point"), place="monotonically_increasing_id()"
        )
        .join(ids_df, "place")
        .toArrow()
    )
    weights = np.where(sample[LABEL].to_numpy() == 1, float(default_weight), 1.0)
    expected_weight = fraction * (counts.others + default_weight * counts.defaults)
    return [
        _compute_bin_thresholds(values, weights, expected_weight)
        for values in points_to_matrix(sample["point"]).T
    ]


def build_code_layout(
    thresholds: Sequence[np.ndarray], feature_subsets: Sequence[Sequence[int]]
) -> Layout:
    """Assign the features in `feature_subsets` to codes using first-fit packing.

    The most frequently used features go first, so a small subset needs few codes. Ties favour more bins.
    """
    usage_counts = Counter(chain(*feature_subsets))
    layout = []
    for feature in sorted(
        usage_counts,
        key=lambda feature: (-usage_counts[feature], -len(thresholds[feature])),
    ):
        num_bins = len(thresholds[feature]) + 1
        for code in layout:
            if (
                cardinality := code[0][1] * code[0][2]
            ) * num_bins <= _MAX_CODE_CARDINALITY:
                code.insert(0, (feature, num_bins, cardinality))
                break
        else:
            layout.append([(feature, num_bins, 1)])
    return layout


def _bin_batch(
    batch: pa.RecordBatch, thresholds: Sequence[np.ndarray], layout: Layout
) -> Block:
    """Bin a record batch into a block. Expects cohort, label and point columns followed by the sampling bitmasks."""
    columns = np.ascontiguousarray(points_to_matrix(batch["point"]).T)
    labels = batch[LABEL].to_numpy(False)
    used_features = [feature for feature, _, _ in chain(*layout)]
    if not (
        np.isfinite(columns).all(axis=1)[used_features].all()
        and np.isin(labels, (0, 1)).all()
    ):
        raise ValueError("a boosted model needs finite features and labels of 0 or 1")
    codes = np.zeros((len(layout), len(batch)), np.uint16)
    for code, features in zip(codes, layout):
        for feature, _, stride in features:
            exceeds_threshold = columns[feature] > thresholds[feature][:, None]
            code += (
                exceeds_threshold.view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
                .astype(np.uint16)
                * stride
            )
    return (
        codes,
        labels == 1,
        np.array([column.to_numpy() for column in batch.columns[3:]], np.uint8),
    )


def _split_by_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            np.flatnonzero(np.diff(batch["cohort"].to_numpy(), prepend=-1, append=-1))
        ):
            yield batch.slice(start, end - start)


def _packed(
    thresholds: Sequence[Sequence[np.ndarray]],
    layouts: Sequence[Layout],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def serialise_block(cohort_idx: int, parts: list[Block]) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": [pickle.dumps((cohort_idx, tuple(map(np.hstack, zip(*parts)))))]}
        )

    for cohort_idx, cohort_batches in groupby(
        _split_by_cohort(batches), lambda batch: batch["cohort"][0].as_py()
    ):
        parts, num_rows = [], 0
        for batch in cohort_batches:
            parts.append(_bin_batch(batch, thresholds[cohort_idx], layouts[cohort_idx]))
            if (num_rows := num_rows + len(batch)) >= _BLOCK_ROWS:
                yield serialise_block(cohort_idx, parts)
                parts, num_rows = [], 0
        if parts:
            yield serialise_block(cohort_idx, parts)


def build_binned_blocks(
    train_df: DataFrame,
    cohorts: Sequence[Cohort],
    thresholds: Sequence[Sequence[np.ndarray]],
    layouts: Sequence[Layout],
    mask_exprs: Sequence[str],
    max_partitions: int,
) -> RDD[tuple[int, Block]]:
    """Bin every cohort's rows into an RDD of (cohort index, block) with at most `max_partitions` partitions.

    Cohorts are unioned in order, so each task gets large blocks from only a few cohorts.
    `mask_exprs` holds the SQL for each sampling bitmask. These expressions are evaluated after filtering,
    so each cohort is sampled as if it were a separate table.
    """
    mask_cols = [f"{sql} AS line_{idx}" for idx, sql in enumerate(mask_exprs)]
    cohorts_df = union_all(
        train_df.filter(cohort.condition).selectExpr(
            f"{idx} AS cohort", LABEL, "point", *mask_cols
        )
        for idx, cohort in enumerate(cohorts)
    )
    blocks_df = cohorts_df.coalesce(max_partitions).mapInArrow(
        partial(_packed, thresholds, layouts), "block binary"
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))
