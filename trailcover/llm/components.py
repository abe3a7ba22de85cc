"""Connected components of a graph given as links, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``links`` (a, b); a component is named by its smallest node.

    In each round every node takes the smallest name among its neighbours and
    then the name that this name's node has, so the number of rounds grows with
    the logarithm of the longest chain.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    names = materialize(both.groupBy("a").agg(F.min("b").alias("b"))
                        .select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = (both.join(names.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        taken = materialize(names.join(near, "node").select("node", F.least("component", "near").alias("component"),
                                                            F.col("component").alias("before")))
        jump = taken.select(F.col("node").alias("component"), F.col("component").alias("further"))
        names = materialize(taken.join(jump, "component").select("node", F.col("further").alias("component"), "before"))
        if names.where("component != before").isEmpty():
            return names.select("node", "component")
        names = names.drop("before")
