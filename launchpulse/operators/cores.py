"""Core numbers in a graph of two kinds of nodes, such as companies and their people.

The k-core is what stays when nodes with fewer than k links are peeled off until
none is left, and a node's core number is the largest k whose core holds it. Peeling
takes a round for every layer. Instead, every node starts at its number of links
and falls to the largest h for which h of its neighbours stand at h or higher. The
numbers only fall, and where none does, they are the core numbers.

A node sees its neighbours as counts for each number, made before the shuffle, so
one with most of the links costs no more than its few different numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchpulse.operators.skew import split_join
from launchpulse.session import Succession, stored


def _supported(edges: DataFrame, levels: DataFrame, of: str, to: str) -> DataFrame:
    """``(to, level)``: the largest h for which h neighbours of kind ``of`` have a level of h or more."""
    counts = split_join(edges, levels, of).groupBy(to, "level").agg(F.count("*").alias("n"))
    reached = F.sum("n").over(Window.partitionBy(to).orderBy(F.desc("level")))
    return counts.select(to, F.least("level", reached).alias("level")).groupBy(to).agg(F.max("level").alias("level"))


def core_numbers(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """``(left, level)`` and ``(right, level)``: the core number of every node that has a link.

    Repeated links count once, and links with a NULL end are ignored.
    """
    edges = stored(edges.select(left, right).dropna().distinct(), "links")
    levels, before, rounds = edges.groupBy(left).agg(F.count("*").alias("level")), None, Succession()
    while True:
        levels = rounds.store(levels, "levels")
        total = levels.agg(F.sum("level")).first()[0]
        others = _supported(edges, levels, left, right)
        if total == before:
            return levels, others
        before, levels = total, _supported(edges, others, right, left)
