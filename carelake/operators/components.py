"""Connected components of a graph of any size, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is linked with, directly or through others: ``node`` and ``component``.

    ``edges`` holds ``a`` and ``b``. Nodes that are the smallest of their component, and nodes without an edge to
    another one, are not listed. Alternating steps hang larger and smaller neighbours of a node on its smallest one,
    until every node hangs on the smallest node of its component; the number of steps grows with the logarithm of
    the number of nodes. Each step is stored by ``checkpoint()``.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct().checkpoint()
    state = None
    while True:
        known = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if known == state or not known[0]:
            return links
        state = known
        both = links.union(links.select("component", "node")).toDF("u", "v")
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("node"), F.col("low").alias("component")).distinct()
        least = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(least, "node").where("component != low").select(F.col("component").alias("node"), "low")
        links = small.union(least).distinct().toDF("node", "component").checkpoint()
