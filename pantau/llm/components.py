"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges`` (``a``, ``b`` long).

    Returns ``node`` and ``component``; a component's smallest node carries its own
    value. Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each round
    works on edge lists only, combines minima before the shuffle, and
    cuts its lineage with a checkpoint.
    """
    links = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u != v").distinct().checkpoint())
    nodes = links
    while not links.isEmpty():
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                         .alias("e")).select("e.*").where("u != v").distinct().checkpoint())
        changed = not small.exceptAll(links).isEmpty() or not links.exceptAll(small).isEmpty()
        links = small
        if not changed:
            break
    roots = nodes.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return roots.join(links.select(F.col("u").alias("node"), F.col("v").alias("component")),
                      "node", "left").select("node", F.coalesce("component", "node")
                                             .alias("component"))
