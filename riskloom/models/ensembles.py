"""Array-backed boosted tree ensembles: scoring, feature importances and staged predictions."""

import math
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.trees import LEAF, MAX_NODES
from riskloom.operators.frames import collect_bounded, create_small_dataframe
from riskloom.operators.tiles import points_to_matrix
from riskloom.runtime import broadcast_with_code

NO_FEATURE = -1
NODE_DTYPE = np.dtype(
    [
        ("exists", bool),
        ("feature", np.int32),
        ("value", float),
        ("cover", float),
        ("gain", float),
    ]
)
_ROWS_PER_BATCH = 4096


def _traverse_subtree(
    features: list[int],
    values: list[float],
    goes_right: Callable,
    index_type: type,
    node: int,
) -> np.ndarray:
    """Return each row's leaf index. Depth-first, in-place traversal keeps the working set in the CPU cache."""
    if features[node] == NO_FEATURE:
        return index_type(node)
    if features[2 * node] == features[2 * node + 1] == NO_FEATURE:
        return goes_right(features[node], values[node]).view(np.uint8) + index_type(
            2 * node
        )
    left = _traverse_subtree(features, values, goes_right, index_type, 2 * node)
    leaves = _traverse_subtree(features, values, goes_right, index_type, 2 * node + 1)
    leaves ^= left
    leaves *= goes_right(features[node], values[node]).view(np.uint8)
    leaves ^= left
    return leaves


def predict_leaf_indices(
    tree: np.ndarray, goes_right: Callable[[int, float], np.ndarray], num_rows: int
) -> np.ndarray:
    """Return each row's leaf index. Evaluating every split on whole columns is faster than row-by-row traversal."""
    index_type = np.min_scalar_type(len(tree) - 1).type
    return np.broadcast_to(
        _traverse_subtree(
            tree["feature"].tolist(), tree["value"].tolist(), goes_right, index_type, 1
        ),
        num_rows,
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees in which `nodes[t, k]` is node k of tree t. The root is node 1; k has children 2k and 2k + 1.

    A leaf's value is its log-odds. A split's value is its threshold: feature values below it go left.
    """

    nodes: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Load a model written by `GBTClassificationModel.save`."""
        weights = {
            tree_id: weight
            for tree_id, _, weight in spark.read.parquet(
                f"{path}/treesMetadata"
            ).collect()
        }
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        node_indices, node_records = {}, {}
        for node in sorted(
            collect_bounded(nodes_df, MAX_NODES, "nodes in a model"),
            key=itemgetter("treeID", "id"),
        ):
            tree_id, split = node["treeID"], node["split"]
            idx = node_indices.get((tree_id, node["id"]), 1)
            if node["leftChild"] < 0:
                # Spark ML's margin is half the log-odds.
                node_records[tree_id, idx] = (
                    True,
                    NO_FEATURE,
                    2 * weights[tree_id] * node["prediction"],
                    node["rawCount"],
                    0,
                )
            else:
                (
                    node_indices[tree_id, node["leftChild"]],
                    node_indices[tree_id, node["rightChild"]],
                ) = (2 * idx, 2 * idx + 1)
                # Spark ML sends values <= its threshold left, so convert it to an exclusive bound.
                threshold = math.nextafter(
                    split["leftCategoriesOrThreshold"][0], math.inf
                )
                gain = node["gain"] * node["impurityStats"][0]
                node_records[tree_id, idx] = (
                    True,
                    split["featureIndex"],
                    threshold,
                    node["rawCount"],
                    gain,
                )
        return cls._of(node_records)

    @classmethod
    def _of(cls, node_records: Mapping[tuple[int, int], tuple]) -> "TreeEnsemble":
        nodes = np.zeros(np.max(list(node_records), axis=0) + 1, NODE_DTYPE)
        for idx, node in node_records.items():
            nodes[idx] = node
        return cls(nodes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ensemble to Parquet with one row per node."""
        indices = np.nonzero(self.nodes["exists"])
        fields = {name: self.nodes[name][indices] for name in NODE_DTYPE.names}
        table = pa.table({"tree_no": indices[0], "node_no": indices[1], **fields})
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Load an ensemble written by `save`."""
        rows = collect_bounded(spark.read.parquet(path), MAX_NODES, "nodes in a model")
        return cls._of(
            {
                (row["tree_no"], row["node_no"]): itemgetter(*NODE_DTYPE.names)(row)
                for row in rows
            }
        )

    def first(self, num_trees: int) -> "TreeEnsemble":
        """Return the ensemble truncated to its first `num_trees` trees."""
        return TreeEnsemble(self.nodes[:num_trees])

    def reading(self, feature_indices: Sequence[int]) -> "TreeEnsemble":
        """Return a copy with its features remapped to the given indices of a wider feature vector."""
        nodes = self.nodes.copy()
        is_split = nodes["exists"] & (nodes["feature"] != NO_FEATURE)
        nodes["feature"][is_split] = np.take(
            feature_indices, nodes["feature"][is_split]
        )
        return TreeEnsemble(nodes)

    def shapes(self) -> list[tuple[int, int]]:
        """Return each tree's depth and leaf count."""
        node_indices = [np.flatnonzero(tree["exists"]) for tree in self.nodes]
        return [
            (int(indices[-1]).bit_length() - 1, (len(indices) + 1) // 2)
            for indices in node_indices
        ]

    def node_table(
        self, spark: SparkSession, model_name: str, feature_names: Sequence[str]
    ) -> DataFrame:
        """Return the nodes as a DataFrame with the schema used to score and explain saved tree models."""
        names_by_index = dict(enumerate(feature_names)) | {NO_FEATURE: LEAF}
        indexed_nodes = zip(
            np.argwhere(self.nodes["exists"]).tolist(),
            self.nodes[self.nodes["exists"]].tolist(),
        )
        return create_small_dataframe(
            spark,
            [
                (model_name, *idx, names_by_index[node[1]], node[2], False, *node[3:])
                for idx, node in indexed_nodes
            ],
            "model_name string, tree_no int, node_no int, feature string, node_value double, null_left boolean, "
            "cover double, gain double",
        )

    def gain_shares(self, num_features: int) -> list[float]:
        """Return each feature's importance as a fraction of the total split gain."""
        splits = self.nodes[
            self.nodes["exists"] & (self.nodes["feature"] != NO_FEATURE)
        ]
        gains = np.bincount(splits["feature"], splits["gain"], num_features)
        return (gains / (gains.sum() or 1)).tolist()

    def running_margins(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative log-odds of `points` after each tree."""
        columns = np.ascontiguousarray(points.T)
        margins = 0.0
        for tree in self.nodes:
            leaves = predict_leaf_indices(
                tree,
                lambda feature, threshold: columns[feature] >= threshold,
                len(points),
            )
            margins = margins + tree["value"].take(leaves)
            yield margins

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column with the full ensemble's probability of default."""
        broadcast_model = broadcast_with_code(df.sparkSession, self)

        @F.arrow_udf("double")
        def predict_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in filter(len, batches):
                yield pa.array(
                    deque(
                        broadcast_model.value.running_margins(points_to_matrix(batch)),
                        maxlen=1,
                    ).pop()
                )

        return df.withColumn("score", 1 / (1 + F.exp(-predict_margin("point"))))

    def with_margins(self, df: DataFrame) -> DataFrame:
        """Add a `margins` array column with the cumulative log-odds of each row's `point` after each tree."""
        broadcast_model = broadcast_with_code(df.sparkSession, self)
        num_trees = len(self.nodes)

        @F.arrow_udf("array<double>")
        def predict_staged_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_BATCH):
                    points = points_to_matrix(batch.slice(start, _ROWS_PER_BATCH))
                    margins = np.array(
                        list(broadcast_model.value.running_margins(points))
                    ).T
                    yield pa.ListArray.from_arrays(
                        np.arange(len(points) + 1, dtype=np.int32) * num_trees,
                        margins.ravel(),
                    )

        return df.withColumn("margins", predict_staged_margins("point"))

    def by_tree(self, df: DataFrame, *keep_columns: str) -> DataFrame:
        """Return one row per input row and 1-based `tree_no`, with the cumulative `margin` after that tree."""
        exploded_df = self.with_margins(df).select(
            *keep_columns, F.posexplode("margins").alias("earlier", "margin")
        )
        return exploded_df.select(
            *keep_columns, (F.col("earlier") + 1).alias("tree_no"), "margin"
        )


def score_ensembles(
    ensembles: Mapping[str, TreeEnsemble], df: DataFrame, *keep_columns: str
) -> DataFrame:
    """Return one row per input row and `model_name`, with the probability of default as `score`, in a single pass."""
    broadcast_models = broadcast_with_code(df.sparkSession, list(ensembles.values()))
    num_models = len(ensembles)

    @F.arrow_udf("array<double>")
    def predict_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            points = np.asfortranarray(points_to_matrix(batch))
            margins = np.array(
                [
                    deque(model.running_margins(points), maxlen=1).pop()
                    for model in broadcast_models.value
                ]
            ).T
            yield pa.ListArray.from_arrays(
                np.arange(len(points) + 1, dtype=np.int32) * num_models, margins.ravel()
            )

    exploded_df = df.select(
        *keep_columns, F.posexplode(predict_margins("point")).alias("model", "margin")
    )
    model_name = F.array(*map(F.lit, ensembles))[F.col("model")]
    return exploded_df.select(
        *keep_columns,
        (1 / (1 + F.exp(-F.col("margin")))).alias("score"),
        model_name.alias("model_name"),
    )
