"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlastat.session import materialize


def _hang_on_lowest(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the lowest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
    return (both.filter("other > node").join(lowest, "node")
            .select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct())


def _hang_on_lower(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the lowest of these."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = edges.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return lowest.toDF("high", "low").union(moved.filter("high > low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; root is the component's lowest node.

    ``edges`` has two columns of one type. The two steps are repeated until all nodes of a component hang on its
    lowest one, which takes a few rounds even for long chains. Each round's edges, never more than at the start,
    are checkpointed, so neither the plan nor the work to redo after a loss grows. No edges give no rows.
    """
    a, b = edges.columns
    edges = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = materialize(edges.distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            roots = edges.select("low", F.col("low").alias("root")).distinct()
            return edges.toDF("node", "root").union(roots)
        before = state
        edges = materialize(_hang_on_lower(_hang_on_lowest(edges)))
