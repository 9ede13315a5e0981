"""Connected components of large graphs by alternating star contractions.

Every round points each node at its smallest neighbour, first for the larger
neighbours of a node and then for the smaller ones. Long chains shrink by a
constant factor per round, so even a chain through all nodes needs few rounds. A
round is two grouped minima, which Spark combines before the shuffle, and two
joins whose hot keys Spark can split. Its links are written to the shared
folder, so a lost executor recomputes at most one round, and those of earlier
rounds are removed. Rounds go on until nothing changes; there is no limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.operators.skew import split_join
from launchpulse.session import Succession, stored


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for each node in ``links``: the smallest node it can reach.

    ``a`` and ``b`` are integer columns holding the two ends of a link. Links
    with a NULL end are ignored; a node linked only to itself is its own component.
    """
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    ends = stored(ends.where(links[a].isNotNull() & links[b].isNotNull()).distinct(), "links")
    selves = ends.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    edges, before, rounds = ends.where("u > v"), None, Succession()
    while True:
        now = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == before:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = (split_join(both.where("v > u"), smallest, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        larger = rounds.store(larger, "links")
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (split_join(larger, smallest, "u").where("v > m")
                   .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = rounds.store(smaller.unionByName(smallest.withColumnRenamed("m", "v")).distinct(), "links")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(roots).unionByName(selves).groupBy("node").agg(F.min("component").alias("component"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(left, component)``: the smallest left id connected to each left node of a bipartite graph."""
    edges = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct()
    smallest = edges.groupBy(right).agg(F.min(left).alias("_first"))
    links = split_join(edges, smallest, right).select(left, "_first")
    return link_components(links, left, "_first").withColumnRenamed("node", left)
