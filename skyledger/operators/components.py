"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size rather than with its diameter, the edge count never increases, and a node's
neighbours are only aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.groups import join_lookup
from skyledger.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, given edges with `source` and `target` columns.

    The smallest node of each component has no row of its own.
    """
    oriented_df = edges_df.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    oriented_df = oriented_df.filter(F.col("high") != F.col("low"))
    while True:
        oriented_df = materialize(_small_star(_large_star(oriented_df)))
        if _is_star_forest(oriented_df):
            return oriented_df.toDF("node", "component")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return join_lookup(edges_df, min_neighbours_df, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_lookup(edges_df, _find_min_neighbours(edges_df), ["high"], "inner")
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_high = 1 AND links > 1").isEmpty()
