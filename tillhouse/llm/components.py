"""Connected components for graphs whose components are already mostly star-shaped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tillhouse.operators.joins import inner_lookup, lookup
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import materialize


def connected_components(edges_df: DataFrame, scratch_dir: Location) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, its component's smallest node.

    Roots themselves are omitted. In each iteration, a node's parent is its smallest neighbour.
    Edges to the parent are shortcut to the grandparent, and all other edges are rewired to their
    endpoints' parents (Liu and Tarjan, 2019). Stars converge in one iteration and chains in
    O(log n). Intermediate and final results are materialized under ``scratch_dir``.
    """
    while True:
        oriented_df = edges_df.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges_df = oriented_df.filter(col("a") != col("b")).distinct()
        parents_df = edges_df.groupBy("a").agg(F.min("b").alias("parent"))
        joined_df = lookup(
            inner_lookup(edges_df, parents_df, "a"),
            parents_df.toDF("b", "above_b"),
            "b",
        )
        joined_df = materialize(joined_df, scratch_dir)
        is_parent_edge = col("b") == col("parent")
        if joined_df.filter(~is_parent_edge | col("above_b").isNotNull()).isEmpty():
            return joined_df.select(col("a").alias("node"), col("b").alias("root"))
        edges_df = joined_df.select(
            when(is_parent_edge, col("a")).otherwise(col("parent")).alias("a"),
            coalesce("above_b", "b").alias("b"),
        )
