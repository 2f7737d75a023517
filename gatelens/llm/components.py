"""Connected components of a large graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gatelens.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each ``node`` can reach, for all nodes
    but the smallest ones themselves.

    `links` has the columns ``a`` and ``b``.  A round links the larger neighbours
    of every node to the smallest node among them, then does the same for its
    smaller neighbours.  The number of links never grows, and of a node's
    neighbours only the minimum is needed, so large groups are no problem.
    Every round starts from written files."""
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.where("b > a").join(nearest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        pair = lambda node: F.struct(F.col(node).alias("a"), F.col("low").alias("b"))
        shorter = saved(larger.join(lowest, "a").select(F.explode(F.array(pair("a"), pair("b"))).alias("link"))
                        .select("link.a", "link.b").where("a <> b").distinct(), "links")
        if shorter.count() == links.count() and shorter.exceptAll(links).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = shorter
