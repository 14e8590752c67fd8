"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: (node, component).

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and rows with a null don't matter.  ``component`` is the smallest node.

    Alternates two steps until the graph is a forest of stars: every node
    hands its larger neighbours, then its smaller ones, to the smallest node
    that it knows.  Long chains halve with each round, so the rounds grow with
    the logarithm of the longest path.  The minima are stored before they are
    joined, so that Spark can split the join of a node with very many edges.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).isNotNull() & F.col(b).isNotNull())
    links = stored(pairs.where(pairs[2]).select("high", "low").where("high != low").distinct(), "links")
    while not _is_forest_of_stars(links):
        around = links.union(links.select("low", "high")).groupBy("high").agg(F.min("low").alias("first"))
        around = stored(around.select(F.col("high").alias("low"), F.least("high", "first").alias("first")), "minima")
        larger = links.join(around, "low").select("high", F.col("first").alias("low")).where("high != low")
        larger = stored(larger, "links")
        below = stored(larger.groupBy("high").agg(F.min("low").alias("first")), "minima")
        smaller = larger.join(below, "high").select(F.col("low").alias("high"), F.col("first").alias("low")).where("high != low")
        links = stored(smaller.union(below).distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Whether each node is either a centre or linked to exactly one centre."""
    roles = links.select(F.col("high").alias("node"), "low").union(links.select("low", F.lit(None)))
    node = roles.groupBy("node").agg(F.min("low").alias("least"), F.max("low").alias("most"), F.count_if(F.col("low").isNull()).alias("leaves"))
    return node.where("least != most or (least is not null and leaves > 0)").isEmpty()
