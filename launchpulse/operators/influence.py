"""Centrality in a graph of two kinds of nodes, such as companies and their people.

A node's score is a small even share plus ``damping`` times what its neighbours pass
on, each dividing its own score evenly among its links. Score per link is then an
average over neighbours, whose errors shrink by ``damping`` from step to step in
any such graph. A step goes from one kind of nodes to the other and back, and
Chebyshev's weights combine the last two steps, so about half as many are needed as by
repetition alone. The same bound tells when all scores are as exact as asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.operators.skew import split_join
from launchpulse.session import Succession, stored


def link_scores(edges: DataFrame, left: str, right: str, damping: float = 0.85, error: float = 1e-5) -> DataFrame:
    """``(right, links, score)`` for each node of kind ``right``; the scores of all nodes of both kinds add up to 1.

    ``edges`` must hold each link once and no NULL. Each score is within the
    relative ``error`` of the exact solution.
    """
    edges = stored(edges.select(left, right), "links")
    degrees = lambda side: stored(edges.groupBy(side).agg(F.count("*").alias("links")), "degrees")
    lefts, rights = degrees(left), degrees(right)
    total = edges.count()
    if not total:
        return rights.select(right, "links", F.lit(0.0).alias("score"))
    share = (1 - damping) / (lefts.count() + rights.count())

    def passed(scores: DataFrame, of: str, to: str, nodes: DataFrame) -> DataFrame:
        """``nodes`` of the other kind with the score per link that their neighbours' give."""
        sums = split_join(edges, scores.select(of, "each"), of).groupBy(to).agg(F.sum("each").alias("sum"))
        return nodes.join(sums, to).withColumn("each", (share + damping * F.col("sum")) / F.col("links")).drop("sum")

    bound = damping ** 2
    sigma, weight, steps = bound / (2 - bound), 1.0, Succession()
    state = lefts.withColumns({"each": F.lit(0.5 / total), "last": F.lit(0.5 / total)})
    while True:
        there = passed(state, left, right, rights)
        back = passed(there, right, left, lefts).select(left, F.col("each").alias("new"))
        off = F.col("new") - F.col("each")
        step = F.lit(2 / (2 - bound)) * off + F.col("each") - F.col("last")
        state = steps.store(state.join(back, left).select(left, "links", (weight * step + F.col("last")).alias("next"), "each", F.abs(off).alias("off")), "scores")
        most, least = state.agg(F.max("off"), F.min("each")).first()
        if most <= error * (1 - bound) * least:
            return passed(state, left, right, rights).select(right, "links", (F.col("each") * F.col("links")).alias("score"))
        state = state.select(left, "links", F.col("next").alias("each"), F.col("each").alias("last"))
        weight = 1 / (1 - sigma ** 2 * (weight / 4 if weight != 1 else 1 / 2))
