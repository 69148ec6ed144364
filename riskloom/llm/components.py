"""Connected components of an edge list, using hooking and pointer jumping (Liu and Tarjan 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.runtime import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce (larger, smaller) edges to star graphs, each rooted at its component's smallest node.

    The result has one edge from every non-root node to its root.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the grandparent
    and all other edges to the parents of their endpoints. The edge count never grows and path lengths
    halve, so the number of iterations is logarithmic in component size. Parents are aggregated map-side
    and checkpointed before the join, which lets Spark split a high-degree node's edges across many tasks.
    """
    while True:
        parents_df = checkpoint(
            edges_df.groupBy("larger").agg(F.min("smaller").alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "larger").join(
            parents_df.toDF("smaller", "onward"), "smaller", "left"
        )
        is_parent_edge = F.col("smaller") == F.col("parent")
        src = F.when(is_parent_edge, F.col("larger")).otherwise(F.col("parent"))
        dst = F.coalesce("onward", "smaller")
        updated_df = checkpoint(
            joined_df.filter(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("larger"), F.least(src, dst).alias("smaller")
            )
            .agg(F.max(~is_parent_edge | F.col("onward").isNotNull()).alias("changed"))
        )
        edges_df = updated_df.drop("changed")
        if not updated_df.filter("changed").count():
            return edges_df
