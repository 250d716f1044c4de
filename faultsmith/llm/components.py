"""Distributed connected components. The graph does not need to fit in a single task or on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsmith.sources.staging import Stage


def connected_components(input_edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Given undirected edges (``node``, ``parent``), return each node with its component's minimum node as ``parent``.

    The minimum nodes themselves have no row. Each iteration links a node's parents to its minimum parent and points
    the node at its grandparent, halving long chains. The edges of a high-degree node are never collected in one task:
    minima are aggregated before the shuffle, and adaptive query execution splits the skewed side of the joins.
    """
    oriented_df = input_edges_df.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    edges_df = stage(oriented_df.where(F.col("node") != F.col("parent")))
    while True:
        min_parent_df = stage(
            edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        parent_edges_df = (
            edges_df.join(min_parent_df, "node")
            .where(F.col("parent") != F.col("lowest"))
            .select(
                F.col("parent").alias("node"),
                F.col("lowest").alias("parent"),
                F.lit(True).alias("changed"),
            )
            .distinct()
        )
        shortcut_edges_df = min_parent_df.join(
            min_parent_df.toDF("lowest", "grandparent"), "lowest", "left"
        ).select(
            "node",
            F.coalesce("grandparent", "lowest").alias("parent"),
            F.isnotnull("grandparent").alias("changed"),
        )
        edges_df = stage(parent_edges_df.unionByName(shortcut_edges_df))
        if edges_df.where("changed").isEmpty():
            return edges_df.drop("changed")
