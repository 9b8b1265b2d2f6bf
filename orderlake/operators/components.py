"""Connected components by alternating large-star and small-star steps.

Each step hangs neighbours on the smallest node they know of.  The number of steps grows
with the logarithm of the graph's size, not with its diameter, and no task ever holds the
neighbours of one node together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlake.sources.storage import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either hangs on one smaller node or has nodes hung on it, never both."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    mixed = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0")
    return mixed.agg(F.count(F.lit(1))).first()[0] == 0


def _hung_on_least(pairs: DataFrame, keep) -> DataFrame:
    """For pairs (u, v) of neighbours: every v that ``keep`` holds for, with u's least neighbour."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    least = least.withColumn("m", F.least("u", "m"))
    hung = pairs.join(least, "u").where(keep).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return hung.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: node, component (its least node).

    ``edges`` has two columns of one orderable type, in any direction.  Edges with a null
    end are ignored; a node whose only edge is to itself is its own component.  Runs until
    each component is one star around its least node.
    """
    first, second = edges.columns
    whole = stored(edges.select(F.col(first).alias("a"), F.col(second).alias("b")).dropna().distinct(), "graph")
    current = stored(whole.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "stars")
    while not _are_stars(current):
        both = (current.select(F.col("a").alias("u"), F.col("b").alias("v"))
                .unionByName(current.select(F.col("b").alias("u"), F.col("a").alias("v"))))
        large = _hung_on_least(both, F.col("v") > F.col("u"))
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        current = stored(_hung_on_least(down, F.lit(True)).distinct(), "stars")
    nodes = whole.select(F.col("a").alias("node")).union(whole.select("b")).distinct()
    return (nodes.join(current, nodes["node"] == current["a"], "left")
            .select("node", F.coalesce("b", "node").alias("component")))
