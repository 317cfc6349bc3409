"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Alternates two steps that keep all nodes connected and pull them towards the
    smallest one: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows.  Ends when every node has one link only, to a node without any.
    Hubs are never gathered in one group.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    while True:
        links = stored(_hand_smaller(_hand_larger(links)), "components")
        components = links.select("component").distinct()
        if links.select("node").union(components).groupBy("node").count().where("count > 1").isEmpty():
            return links.union(components.select("component", "component"))


def _hand_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("component", "node"))
    least = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()


def _hand_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("component").alias("least"))
    joined = links.join(least, "node")
    moved = joined.where("component <> least").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return least.select("node", F.col("least").alias("component")).union(moved).distinct()
