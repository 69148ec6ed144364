"""Histogram-based gradient boosting on binned blocks, with one Spark aggregation pass per tree level.

Tasks compute histograms only for the smaller child of each split; its sibling's are derived by subtraction from the
parent. The data sent to the driver scales with the number of nodes and features, not rows. Multiple fits on one
table are trained in lockstep to share each pass, and fits on the same rows also share their blocks.
"""

import math
from collections.abc import Callable, Generator, Iterator, Mapping, Sequence
from functools import cache, lru_cache, partial
from itertools import islice, product
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame

from riskloom.models.bins import (
    Block,
    Cohort,
    Layout,
    build_binned_blocks,
    build_code_layout,
    find_thresholds,
)
from riskloom.models.draws import (
    generate_child_seeds,
    sample_features,
    subsample_bitmask,
)
from riskloom.models.ensembles import NO_FEATURE, NODE_DTYPE, predict_leaf_indices
from riskloom.runtime import run_per_key, broadcast_with_code, freeze_worker_gc

if TYPE_CHECKING:
    from riskloom.models.learners import Boosting

# Cached margins are updated after this many trees, whose subsample bits fill one byte per row.
_TREES_PER_UPDATE = 8
_UPDATES_PER_CHECKPOINT = 7
_ROWS_WORTH_A_TASK = 250_000
_MAX_ROWS_PER_TASK = 2_000_000
_MAX_RESULTS_PER_REDUCE = 64
# Differences in gains and means below this tolerance are floating-point noise from summation order.
_NOISE_TOLERANCE = 1e-11
# Both class counts of a block are packed into one double, with the count of defaults scaled by this factor.
_POSITIVE_COUNT_SCALE = 2.0**26

# Identifies a model by (cohort index, variant index).
FitKey = tuple[int, int]
# (cohort index, block of its rows, margins for each variant that has trees and is still training).
CachedBlock = tuple[int, Block, dict[int, np.ndarray]]
Router = Callable[[np.ndarray], np.ndarray]


class Variant(NamedTuple):
    """A model's hyperparameters and the indices of its features in `point` (None selects all features)."""

    settings: "Boosting"
    features: Sequence[int] | None = None


def _make_router(layout: Layout, codes: Mapping[int, np.ndarray], rows: int) -> Router:
    """Build a function that maps rows to leaves, for trees whose splits store the first bin of the right child."""
    digits = {
        feature: (code_idx, num_bins, stride)
        for code_idx in codes
        for feature, num_bins, stride in layout[code_idx]
    }

    @cache
    def get_quotient(code_idx: int, stride: int) -> np.ndarray:
        return (codes[code_idx] // stride if stride > 1 else codes[code_idx]).astype(
            np.uint8
        )

    @cache
    def decode_bins(feature: int) -> np.ndarray:
        code_idx, num_bins, stride = digits[feature]
        if feature == layout[code_idx][0][0]:
            return get_quotient(code_idx, stride)
        # NumPy division is much faster than modulo. Any uint8 overflow cancels out.
        return (
            get_quotient(code_idx, stride)
            - get_quotient(code_idx, stride * num_bins) * num_bins
        )

    return lambda tree: predict_leaf_indices(
        tree, lambda feature, split_bin: decode_bins(feature) >= int(split_bin), rows
    )


def _compute_margins(
    trees: Sequence[np.ndarray], route: Router, base_margins: np.ndarray | float
) -> np.ndarray:
    return sum(
        (tree["value"].take(route(tree), mode="wrap") for tree in trees), base_margins
    )


def _update_block_margins(
    trees: Broadcast, layouts: Sequence[Layout], stored: CachedBlock
) -> CachedBlock:
    cohort_idx, (codes, labels, subsample_masks), margins = stored
    route = _make_router(layouts[cohort_idx], dict(enumerate(codes)), len(labels))
    new_margins = {
        idx: _compute_margins(fit_trees, route, margins.get(idx, 0.0))
        for (fit_cohort, idx), fit_trees in trees.value.items()
        if fit_cohort == cohort_idx
    }
    return cohort_idx, (codes, labels, subsample_masks[1:]), new_margins


def _compute_histograms(
    layout: Layout,
    features: Sequence[int],
    default_weight: float,
    trees: Sequence[np.ndarray],
    nodes: Sequence[int],
    block: Block,
    margins: np.ndarray | None,
    route: Router,
) -> np.ndarray:
    """Return non-default counts, default counts and weighted residual sums per feature bin for the last tree's `nodes`."""
    (*completed_trees, current_tree), (codes, labels, subsample_masks) = trees, block
    leaves = np.ascontiguousarray(route(current_tree))
    row_mask = np.zeros(len(labels), bool)
    for node in nodes:
        row_mask |= leaves == node
    row_mask &= (subsample_masks[0] & 2 ** len(completed_trees)) > 0
    row_indices = np.flatnonzero(row_mask)
    histograms = dict.fromkeys(features)

    def take_rows(column: np.ndarray) -> np.ndarray:
        # All indices are in range; mode="wrap" only avoids the slower bounds check.
        return column.take(row_indices, mode="wrap")

    codes = {
        idx: take_rows(codes[idx])
        for idx, digits in enumerate(layout)
        if any(digit[0] in histograms for digit in digits)
    }
    base_margins = np.zeros(len(row_indices)) if margins is None else take_rows(margins)
    # Pack each row's residual and count into a complex number to accumulate both in one operation.
    row_stats = np.full(len(row_indices), 1j)
    defaults = np.flatnonzero(take_rows(labels))
    row_stats.real = -1 / (
        1
        + np.exp(
            -_compute_margins(
                completed_trees,
                _make_router(layout, codes, len(row_indices)),
                base_margins,
            )
        )
    )
    row_stats[defaults] = (
        default_weight * (1 + row_stats.real[defaults]) + _POSITIVE_COUNT_SCALE * 1j
    )

    cardinalities = [digits[0][1] * digits[0][2] for digits in layout]
    node_slots = np.zeros(
        len(current_tree), np.min_scalar_type(len(nodes) * max(cardinalities))
    )
    node_slots[nodes] = np.arange(len(nodes))
    row_slots = node_slots.take(take_rows(leaves))
    cell_indices = np.empty_like(row_indices)
    for idx, code in codes.items():
        cell_indices[:] = (
            row_slots * cardinalities[idx] + code if len(nodes) > 1 else code
        )
        joint_histogram = np.zeros(len(nodes) * cardinalities[idx], complex)
        np.add.at(joint_histogram, cell_indices, row_stats)
        for feature, num_bins, stride in layout[idx][:-1]:
            joint_histogram = joint_histogram.reshape(len(nodes), num_bins, stride)
            histograms[feature], joint_histogram = joint_histogram.sum(
                axis=2
            ), joint_histogram.sum(axis=1)
        histograms[layout[idx][-1][0]] = joint_histogram.reshape(len(nodes), -1)
    sums = np.concatenate([histograms[feature] for feature in features], axis=1)
    defaults = np.floor(sums.imag / _POSITIVE_COUNT_SCALE)
    return np.array([sums.imag - _POSITIVE_COUNT_SCALE * defaults, defaults, sums.real])


@lru_cache(maxsize=2**14)
def _turns(features: int, share: float, seed: int) -> np.ndarray:
    """Return each feature's rank in a node's sample (inf if unsampled). Cached, as fits with one seed share samples."""
    sampled = sample_features(features, share, seed)
    ranks = np.full(features, np.inf, np.float32)
    ranks[sampled] = np.arange(len(sampled))
    return ranks


class _TreeGrower:
    """Grows the trees of one fit and holds their shared state. Histograms have one column per (feature, bin) pair."""

    def __init__(
        self,
        variant: Variant,
        cohort: Cohort,
        thresholds: Sequence[np.ndarray],
        default_weight: float,
        seed: int,
    ):
        self.settings = variant.settings
        self.thresholds = thresholds
        self.default_weight = default_weight
        self.features = np.array(variant.features)
        self.seed = seed
        self.leaf_weight = self.settings.leaf_share * self._weight(
            (cohort.counts.others, cohort.counts.defaults)
        )
        num_bins = np.array(
            [len(thresholds[feature]) + 1 for feature in variant.features]
        )
        self.present = np.arange(num_bins.max()) < num_bins[:, None]
        self.owners, self.bins = np.nonzero(self.present)
        self.last_columns = num_bins.cumsum()[self.owners] - 1

    def _weight(self, sums: Sequence) -> np.ndarray:
        return sums[0] + self.default_weight * sums[1]

    def _running(self, histograms: np.ndarray) -> np.ndarray:
        """Return inclusive cumulative sums over each feature's bins."""
        padded = np.zeros((*histograms.shape[:2], *self.present.shape))
        padded[:, :, self.owners, self.bins] = histograms
        return padded.cumsum(axis=3)[:, :, self.owners, self.bins]

    def _best_splits(
        self, left: np.ndarray, seeds: Iterator[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes with a valid, improving split, plus each best split's last left column and squared-error gain."""
        node_ranks = [
            _turns(len(self.features), self.settings.feature_share, seed)
            for seed in islice(seeds, left.shape[1])
        ]
        ranks = np.take(node_ranks, self.owners, axis=1)
        right = left.take(self.last_columns, axis=2) - left
        left_weights = self._weight(left)
        right_weights = self._weight(right)
        is_valid = np.minimum(left[0] + left[1], right[0] + right[1]) >= max(
            self.settings.leaf_rows, 1
        )
        is_valid &= (
            np.minimum(left_weights, right_weights) >= self.leaf_weight
        ) & np.isfinite(ranks)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = np.where(
                is_valid, left[2] / left_weights - right[2] / right_weights, 0
            )
            gains = (
                left_weights
                * right_weights
                / (left_weights + right_weights)
                * mean_diff**2
            )
        best_columns = np.where(
            gains >= gains.max(axis=1, keepdims=True) * (1 - _NOISE_TOLERANCE),
            ranks,
            np.inf,
        ).argmin(axis=1)
        splittable = np.flatnonzero((np.abs(mean_diff) > _NOISE_TOLERANCE).any(axis=1))
        return (
            splittable,
            best_columns[splittable],
            gains[splittable, best_columns[splittable]],
        )

    def levels(
        self, tree_idx: int, tree: np.ndarray
    ) -> Generator[list[int], np.ndarray, None]:
        """Grow an empty tree in place, yielding nodes and receiving their histograms at each level. Yield [] when done."""
        # The first tree fits -1/+1 labels at full weight; later trees fit the gradient of twice the loss.
        scale, learning_rate = (4, self.settings.learning_rate) if tree_idx else (2, 1)
        seeds = generate_child_seeds(self.seed + tree_idx)

        def add_leaves(nodes: np.ndarray, sums: np.ndarray) -> np.ndarray:
            tree["exists"][nodes], tree["feature"][nodes], tree["cover"][nodes] = (
                True,
                NO_FEATURE,
                sums[0] + sums[1],
            )
            tree["value"][nodes] = (
                2 * learning_rate * scale * sums[2] / self._weight(sums)
            )
            return (nodes < 2**self.settings.depth) & (
                (tree_idx > 0) | sums[:2].all(axis=0)
            )

        tree["feature"][1] = NO_FEATURE
        level_nodes, cumulative = np.array([1]), self._running((yield [1]))
        can_split = add_leaves(level_nodes, cumulative[:, :, self.last_columns[0]])
        while can_split.any():
            splittable, columns, gains = self._best_splits(cumulative, seeds)
            parents = level_nodes[splittable]
            tree["feature"][parents] = self.features[self.owners[columns]]
            tree["value"][parents], tree["gain"][parents] = (
                self.bins[columns] + 1,
                scale**2 * gains,
            )
            left = cumulative[:, splittable, columns]
            total = cumulative[:, splittable, self.last_columns[columns]]
            children = 2 * parents[:, None] + (0, 1)
            can_split = add_leaves(children, np.stack([left, total - left], axis=2))
            if (needs_histogram := can_split.any(axis=1)).any():
                smaller_children = 2 * parents[needs_histogram] + tree["cover"][
                    children[needs_histogram]
                ].argmin(axis=1)
                smaller_sums = self._running((yield smaller_children.tolist()))
                child_sums = np.concatenate(
                    [
                        smaller_sums,
                        cumulative[:, splittable[needs_histogram]] - smaller_sums,
                    ],
                    axis=1,
                )
                node_slots = np.zeros(len(tree), int)
                level_nodes = children[can_split][::-1]
                node_slots[np.concatenate([smaller_children, smaller_children ^ 1])] = (
                    np.arange(child_sums.shape[1])
                )
                cumulative = child_sums.take(node_slots[level_nodes], axis=1)
        yield []

    def plain(self, tree: np.ndarray) -> np.ndarray:
        """Return a copy of a finished tree with bins converted to thresholds and features reindexed to the fit's subset."""
        converted = tree.copy()
        is_split = tree["exists"] & (tree["feature"] != NO_FEATURE)
        features = tree["feature"][is_split]
        split_bins = tree["value"][is_split].astype(int)
        thresholds = [
            self.thresholds[feature][split_bin - 1]
            for feature, split_bin in zip(features.tolist(), split_bins.tolist())
        ]
        converted["value"][is_split] = np.nextafter(thresholds, np.inf)
        converted["feature"][is_split] = (features[:, None] == self.features).argmax(
            axis=1
        )
        return converted


def _to_routing_trees(trees: Sequence[np.ndarray]) -> np.ndarray:
    """Return the trees with only the `feature` and `value` fields that tasks need."""
    routing_trees = np.empty(
        (len(trees), len(trees[0])), [("feature", np.int32), ("value", float)]
    )
    for name in routing_trees.dtype.names:
        routing_trees[name] = [tree[name] for tree in trees]
    return routing_trees


def _merge_histograms(
    some: dict[FitKey, np.ndarray], others: dict[FitKey, np.ndarray]
) -> dict[FitKey, np.ndarray]:
    return some | {
        fit: some[fit] + sums if fit in some else sums for fit, sums in others.items()
    }


def _aggregate_histograms(
    blocks: RDD[CachedBlock],
    num_tasks: int,
    broadcast_fns: Broadcast,
    trees: Mapping[FitKey, Sequence[np.ndarray]],
    nodes: Mapping[FitKey, list[int]],
) -> dict[FitKey, np.ndarray]:
    """Sum the `_compute_histograms` results over all blocks for each fit in `nodes`, in a single pass."""
    routing_trees = {fit: _to_routing_trees(trees[fit]) for fit in nodes}

    def compute_block_histograms(stored: tuple) -> dict:
        freeze_worker_gc()
        (cohort_idx, block, margins), (router_factories, histogram_fns) = (
            stored,
            broadcast_fns.value,
        )
        route = router_factories[cohort_idx](dict(enumerate(block[0])), len(block[1]))
        cohort_fits = (fit for fit in nodes if fit[0] == cohort_idx)
        return {
            fit: histogram_fns[fit](
                routing_trees[fit], nodes[fit], block, margins.get(fit[1]), route
            )
            for fit in cohort_fits
        }

    histograms_rdd = blocks.map(compute_block_histograms)
    return (
        histograms_rdd.treeReduce(_merge_histograms)
        if num_tasks > _MAX_RESULTS_PER_REDUCE
        else histograms_rdd.reduce(_merge_histograms)
    )


def grow_trees(
    variants: Sequence[Variant], train: DataFrame, cohorts: Sequence[Cohort], seed: int
) -> Iterator[dict[FitKey, np.ndarray]]:
    """Yield each boosting iteration's trees, keyed by (cohort, variant), as rows of `TreeEnsemble.nodes`.

    All variants must have the same `Boosting.binning`. A variant is dropped once it reaches its configured tree count.
    """
    spark = train.sparkSession
    shared_settings = variants[0].settings
    weights = [shared_settings.weight_of_defaults(cohort.counts) for cohort in cohorts]
    thresholds_by_cohort = run_per_key(
        spark,
        range(len(cohorts)),
        lambda idx: find_thresholds(train, cohorts[idx], weights[idx], seed),
    )
    thresholds = list(thresholds_by_cohort.values())
    all_features = range(len(thresholds_by_cohort[0]))
    variants = [
        Variant(settings, all_features if features is None else features)
        for settings, features in variants
    ]
    layouts = [
        build_code_layout(bin_edges, [variant.features for variant in variants])
        for bin_edges in thresholds
    ]
    growers, histogram_fns = {}, {}
    for (cohort_idx, cohort), (variant_idx, variant) in product(
        enumerate(cohorts), enumerate(variants)
    ):
        growers[cohort_idx, variant_idx] = _TreeGrower(
            variant, cohort, thresholds[cohort_idx], weights[cohort_idx], seed
        )
        histogram_fns[cohort_idx, variant_idx] = partial(
            _compute_histograms,
            layouts[cohort_idx],
            variant.features,
            weights[cohort_idx],
        )

    tree_indices = range(max(variant.settings.trees for variant in variants))
    tree_batches = [
        tree_indices[start : start + _TREES_PER_UPDATE]
        for start in tree_indices[::_TREES_PER_UPDATE]
    ]
    num_cores = spark.sparkContext.defaultParallelism
    num_rows = sum(cohort.counts.rows for cohort in cohorts)
    num_waves = math.ceil(num_rows / (num_cores * _MAX_ROWS_PER_TASK))
    num_tasks = min(
        math.ceil(num_rows * len(variants) / _ROWS_WORTH_A_TASK), num_waves * num_cores
    )
    mask_exprs = [
        subsample_bitmask(batch, shared_settings.row_share, seed)
        for batch in tree_batches
    ]
    blocks = build_binned_blocks(
        train, cohorts, thresholds, layouts, mask_exprs, num_tasks
    ).map(lambda keyed_block: (*keyed_block, {}))
    broadcast_fns = broadcast_with_code(
        spark, ([partial(_make_router, layout) for layout in layouts], histogram_fns)
    )
    cached_rdds = []
    try:
        for batch_idx, batch in enumerate(tree_batches):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if batch_idx % _UPDATES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            batch_trees = {fit: [] for fit in growers}
            for tree_idx in batch:
                new_trees = {
                    fit: np.zeros(2 ** (grower.settings.depth + 1), NODE_DTYPE)
                    for fit, grower in growers.items()
                }
                batch_trees = {
                    fit: [*batch_trees[fit], tree] for fit, tree in new_trees.items()
                }
                levels = {
                    fit: growers[fit].levels(tree_idx, tree)
                    for fit, tree in new_trees.items()
                }
                thresholds_by_cohort = dict.fromkeys(growers)
                while pending_nodes := {
                    fit: nodes
                    for fit, sums in thresholds_by_cohort.items()
                    if (nodes := levels[fit].send(sums))
                }:
                    # Reused at this point to hold each fit's histograms.
                    thresholds_by_cohort = _aggregate_histograms(
                        blocks, num_tasks, broadcast_fns, batch_trees, pending_nodes
                    )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                yield {
                    fit: grower.plain(batch_trees[fit][-1])
                    for fit, grower in growers.items()
                }
                growers = {
                    fit: grower
                    for fit, grower in growers.items()
                    if tree_idx + 1 < grower.settings.trees
                }
            broadcast_trees = broadcast_with_code(
                spark, {fit: _to_routing_trees(batch_trees[fit]) for fit in growers}
            )
            blocks = blocks.map(
                partial(_update_block_margins, broadcast_trees, layouts)
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
