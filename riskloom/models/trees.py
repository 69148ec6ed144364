"""Boosted-tree models stored as a node table and scored in Spark SQL."""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.metrics import PREDICTION_EXPRS
from riskloom.functions.sql import balanced_sum, literal, quoted, ratio_or_zero
from riskloom.operators.frames import (
    aggregate,
    collect_bounded,
    with_expressions,
    select_columns,
    create_small_dataframe,
)
from riskloom.schema import ID, NUMERIC_ATTRIBUTES

LEAF = "leaf"
MAX_NODES = 500_000


class Node(NamedTuple):
    """A leaf with its log-odds in `value`, or a split that sends values below `value` to the left."""

    value: float
    cover: float
    feature: str | None = None
    null_left: bool = False
    left: "Node | None" = None
    right: "Node | None" = None

    def paths(self) -> Iterator[tuple[tuple[tuple["Node", bool], ...], "Node"]]:
        """Yield (path, leaf) for each leaf under this node, where a path is a sequence of (split, is_left) pairs."""
        if self.feature is None:
            yield (), self
            return
        for child, is_left in ((self.left, True), (self.right, False)):
            for path, leaf in child.paths():
                yield ((self, is_left), *path), leaf

    def as_sql(self) -> str:
        """Return a SQL expression for a row's leaf value. Nulls fail every comparison, so their child is the else branch."""
        if self.feature is None:
            return literal(self.value)
        op, then_node, else_node = (
            (">=", self.right, self.left)
            if self.null_left
            else ("<", self.left, self.right)
        )
        return f"IF({quoted(self.feature)} {op} {literal(self.value)}, {then_node.as_sql()}, {else_node.as_sql()})"


def _build_subtree(
    node_rows: Mapping[int, dict[str, Any]], features: Collection[str], node_no: int = 1
) -> Node:
    """Build the subtree rooted at `node_no`. Missing nodes yield 0; features absent from the input are treated as null."""
    row = node_rows.get(node_no)
    if row is None:
        return Node(0.0, 0.0)
    if row["feature"] == LEAF:
        return Node(row["node_value"], row["cover"])
    left, right = (
        _build_subtree(node_rows, features, child)
        for child in (2 * node_no, 2 * node_no + 1)
    )
    if row["feature"] not in features:
        return (left if row["null_left"] else right)._replace(cover=row["cover"])
    return Node(
        row["node_value"], row["cover"], row["feature"], row["null_left"], left, right
    )


@dataclass(frozen=True)
class TreeModels:
    """Tree roots by model name, and the numeric feature columns that the trees may split on."""

    trees: dict[str, list[Node]]
    features: Sequence[str]

    @classmethod
    def load(
        cls, nodes_df: DataFrame, features: Sequence[str] = NUMERIC_ATTRIBUTES
    ) -> "TreeModels":
        """Load models from a node table, where the root is node 1 and node k has children 2k and 2k + 1."""
        rows_by_tree = defaultdict(dict)
        for row in collect_bounded(nodes_df, MAX_NODES, "nodes in the tree models"):
            rows_by_tree[row["model_name"], row["tree_no"]][row["node_no"]] = row
        trees = defaultdict(list)
        for model_name, tree_no in sorted(rows_by_tree):
            trees[model_name].append(
                _build_subtree(rows_by_tree[model_name, tree_no], set(features))
            )
        return cls(dict(trees), features)

    def score(self, cleaned_df: DataFrame) -> DataFrame:
        """Return one row per application and model with `margin`, `score` and `is_flagged`, using a single scan."""
        if not self.trees:
            empty_df = create_small_dataframe(
                cleaned_df.sparkSession,
                [],
                f"{ID} long, model_name string, margin double",
            )
            return with_expressions(empty_df, **PREDICTION_EXPRS)
        # One column per tree keeps each generated method small enough for the JVM to compile.
        exprs_by_model = {
            model_name: {
                f"tree_{model_idx}_{tree_no}": root.as_sql()
                for tree_no, root in enumerate(roots)
            }
            for model_idx, (model_name, roots) in enumerate(self.trees.items())
        }
        leaves_df = select_columns(
            cleaned_df,
            ID,
            **{
                name: sql
                for exprs in exprs_by_model.values()
                for name, sql in exprs.items()
            },
        )
        stack_args = ", ".join(
            f"{literal(model_name)}, {balanced_sum(list(exprs))}"
            for model_name, exprs in exprs_by_model.items()
        )
        return with_expressions(
            leaves_df.selectExpr(
                ID,
                f"stack({len(exprs_by_model)}, {stack_args}) AS (model_name, margin)",
            ),
            **PREDICTION_EXPRS,
        )


def rank_features_by_gain(
    nodes_df: DataFrame, features: Sequence[str] = NUMERIC_ATTRIBUTES
) -> DataFrame:
    """Rank all features by mean split gain for each model in a node table."""
    feature_literals = ", ".join(map(literal, features))
    model_features_df = with_expressions(
        nodes_df.select("model_name").distinct(),
        feature=f"explode(array({feature_literals}))",
    )
    split_stats_df = aggregate(
        nodes_df, ["model_name", "feature"], splits="count(*)", mean_gain="avg(gain)"
    )
    return with_expressions(
        model_features_df.join(
            split_stats_df, ["model_name", "feature"], "left"
        ).fillna(0),
        gain_share=ratio_or_zero(
            "mean_gain", "sum(mean_gain) OVER (PARTITION BY model_name)"
        ),
        gain_rank="row_number() OVER (PARTITION BY model_name ORDER BY mean_gain DESC, feature)",
    )
