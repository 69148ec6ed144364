"""Exact SHAP values (per-feature contributions to the margin) for tree models.

A leaf's contributions depend only on which of the few feature conditions on its path an application
satisfies. They are therefore precomputed for every bitmask of satisfied conditions (Yang 2021), and the
lookup tables of neighbouring leaves are summed in advance. Explaining a row takes one lookup per summed table.
Rows are processed within their partitions, without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from riskloom.functions.sql import quoted
from riskloom.models.trees import Node, TreeModels
from riskloom.operators.frames import columns_to_matrix, select_columns
from riskloom.schema import ID

# Every Python worker holds a copy of the lookup tables. This limit allows about 1,300 full trees of depth 6.
MAX_TABLE_BYTES = 2**28
# Maximum number of distinct splits among leaves that share a table, enough for four leaves at depth 6.
_SHARED_SPLITS = 7
_SHARED_TABLE_BYTES = 8 * (_SHARED_SPLITS + 1) * 2**_SHARED_SPLITS


class _FeatureCondition(NamedTuple):
    """A path's condition on one feature: a value in [low, high), or null if `null_passes` is set."""

    feature: int
    low: float = -math.inf
    high: float = math.inf
    null_passes: bool = True


class _Leaf(NamedTuple):
    """`table[g, p]` is the contribution of the feature in `gates[g]` for bitmask p of satisfied conditions."""

    gates: list[_FeatureCondition]
    table: np.ndarray
    value: float
    expected: float


@cache
def _quadrature(gates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for polynomials of degree below `gates`."""
    points, weights = np.polynomial.legendre.leggauss(gates // 2 + 1)
    return (points + 1) / 2, weights / 2


def _tabulate_leaf(
    path: Sequence[tuple[Node, bool]], leaf: Node, features: Sequence[str]
) -> _Leaf:
    conditions, cover_fractions = {}, {}
    for split, is_left in path:
        condition = conditions.get(
            split.feature, _FeatureCondition(features.index(split.feature))
        )
        bounds = (
            {"high": min(condition.high, split.value)}
            if is_left
            else {"low": max(condition.low, split.value)}
        )
        conditions[split.feature] = condition._replace(
            null_passes=condition.null_passes and split.null_left == is_left, **bounds
        )
        branch_fraction = (split.left if is_left else split.right).cover / (
            split.left.cover + split.right.cover or 1
        )
        cover_fractions[split.feature] = (
            cover_fractions.get(split.feature, 1.0) * branch_fraction
        )

    # The leaf's weight is the product of `passed` over known features and `fractions` over unknown ones. A Shapley
    # value is the integral of that product's derivative along the diagonal from unknown to known (Owen 1972).
    fractions = np.array(list(cover_fractions.values()))[:, None]
    passed = np.arange(2 ** len(conditions)) >> np.arange(len(conditions))[:, None] & 1
    points, weights = _quadrature(len(conditions))
    factors = fractions + (passed - fractions) * points[:, None, None]
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / np.where(
        factors > 0, factors, 1
    )
    table = (
        leaf.value
        * (passed - fractions)
        * np.tensordot(weights, leave_one_out_products, 1)
    )
    return _Leaf(
        list(conditions.values()), table, leaf.value, leaf.value * fractions.prod()
    )


def _group_leaves(
    root: Node, features: Sequence[str]
) -> Iterator[tuple[list[_FeatureCondition], list[tuple[list, _Leaf]]]]:
    """Yield groups of consecutive leaves as (left-branch conditions of their splits, leaves with their paths)."""
    splits, leaves = [], []
    for path, leaf in root.paths():
        branches = [
            (
                _FeatureCondition(
                    features.index(node.feature), -math.inf, node.value, node.null_left
                ),
                is_left,
            )
            for node, is_left in path
        ]
        path_splits = [condition for condition, _ in branches]
        if leaves and len({*splits, *path_splits}) > _SHARED_SPLITS:
            yield splits, leaves
            splits, leaves = [], []
        splits = list(dict.fromkeys([*splits, *path_splits]))
        leaves.append((branches, _tabulate_leaf(path, leaf, features)))
    yield splits, leaves


def _build_leaf_table(leaf: _Leaf) -> tuple:
    """Return (conditions, features, contributions, margins), the last two by bitmask of satisfied conditions."""
    margins = np.zeros(leaf.table.shape[1])
    margins[-1] = leaf.value
    return (
        list(map(tuple, leaf.gates)),
        [condition.feature for condition in leaf.gates],
        leaf.table,
        margins,
    )


def _build_shared_table(
    splits: list[_FeatureCondition], leaves: list[tuple[list, _Leaf]]
) -> tuple:
    """Like `_build_leaf_table`, but summed over several leaves and indexed by the bitmask of left branches taken."""
    features = sorted({split.feature for split in splits})
    bitmasks = np.arange(2 ** len(splits))
    table = np.zeros((len(features), len(bitmasks)))
    margins = np.zeros(len(bitmasks))
    for branches, leaf in leaves:
        leaf_features = [condition.feature for condition in leaf.gates]
        failed_bits = np.zeros_like(bitmasks)
        for split, is_left in branches:
            failed_bits |= (
                (bitmasks >> splits.index(split) & 1) ^ is_left
            ) << leaf_features.index(split.feature)
        table[list(map(features.index, leaf_features))] += leaf.table[
            :, 2 ** len(leaf_features) - 1 - failed_bits
        ]
        margins[failed_bits == 0] += leaf.value
    return list(map(tuple, splits)), features, table, margins


def _explain_batches(
    models: Broadcast, keys: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        values = columns_to_matrix(batch.columns[keys:])
        is_null = np.isnan(values)
        for model_name, (base_value, tables) in models.value.items():
            margins = np.zeros(len(batch))
            contributions = np.zeros_like(values)
            for conditions, features, table, leaf_values in tables:
                bitmask = np.zeros(len(batch), np.min_scalar_type(table.shape[1] - 1))
                for feature, low, high, null_passes in reversed(conditions):
                    in_range = values[feature] < high
                    if low > -math.inf:
                        in_range &= values[feature] >= low
                    bitmask += bitmask + (
                        in_range | is_null[feature] if null_passes else in_range
                    ).view(np.uint8)
                bitmask = bitmask.astype(np.intp)
                margins += leaf_values.take(bitmask)
                for feature, lookup in zip(features, table):
                    contributions[feature] += lookup.take(bitmask)
            constants = [
                pa.repeat(constant, len(batch)) for constant in (model_name, base_value)
            ]
            names = [
                *batch.schema.names[:keys],
                "model_name",
                "base_value",
                "margin",
                *batch.schema.names[keys:],
            ]
            yield pa.record_batch(
                [*batch.columns[:keys], *constants, margins, *contributions], names
            )


def compute_shap_values(
    models: TreeModels, cleaned_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per application and model with `base_value`, `margin` and each feature's log-odds contribution."""
    paths = {
        model_name: [path for root in roots for path in root.paths()]
        for model_name, roots in models.trees.items()
    }
    feature_counts = (
        len({split.feature for split, _ in path})
        for model_paths in paths.values()
        for path, _ in model_paths
    )
    if (
        remaining_bytes := MAX_TABLE_BYTES
        - sum(8 * count * 2**count for count in feature_counts)
    ) < 0:
        raise ValueError(
            "the trees are too many or too deep to tabulate their contributions"
        )

    tables = {}
    for model_name, roots in models.trees.items():
        expected_values, model_tables = [], []
        for splits, leaves in (
            group for root in roots for group in _group_leaves(root, models.features)
        ):
            expected_values += [leaf.expected for _, leaf in leaves]
            if (
                len(leaves) > 1
                and (remaining_bytes := remaining_bytes - _SHARED_TABLE_BYTES) >= 0
            ):
                model_tables.append(_build_shared_table(splits, leaves))
            else:
                model_tables += [_build_leaf_table(leaf) for _, leaf in leaves]
        tables[model_name] = (math.fsum(expected_values), model_tables)

    # Dummy column names may contain dots, which Spark would parse as nested fields when passing them to Python.
    feature_exprs = {
        f"_{i}": f"double({quoted(name)})" for i, name in enumerate(models.features)
    }
    key_schema = cleaned_df.select(ID, *keep).schema
    values_ddl = ", ".join(
        f"{name} double" for name in ("base_value", "margin", *feature_exprs)
    )
    explain = partial(
        _explain_batches,
        cleaned_df.sparkSession.sparkContext.broadcast(tables),
        len(key_schema),
    )
    shap_df = select_columns(cleaned_df, ID, *keep, **feature_exprs).mapInArrow(
        explain, f"{key_schema.toDDL()}, model_name string, {values_ddl}"
    )
    return shap_df.toDF(
        ID, *keep, "model_name", "base_value", "margin", *models.features
    )
