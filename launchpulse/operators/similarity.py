"""Pairs of similar texts, found without comparing all with all.

A text is a set of pieces, and two sets of which at least a share ``limit`` is common
must agree in one of their rarest pieces: among the first ``n - ceil(limit * n) + 1``
of ``n``, in an order that all texts use. So only texts that meet in such a rare
piece are compared, and common pieces never bring texts together. Each pair is
compared once, at the first piece in which it meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchpulse.operators.skew import split_join
from launchpulse.session import stored


def pieces(text: Column, length: int) -> Column:
    """The distinct substrings of ``length`` characters; none in a shorter text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
    return F.when(F.length(text) >= length, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length)))))


def _rarest_first(texts: DataFrame, limit: float, length: int) -> DataFrame:
    """``(side, text, set, bits, head)``: numbers of the pieces of each text, marks of them in 64 bits, and how many come first."""
    each = stored(texts.select("side", "text", F.explode(pieces(F.col("text"), length)).alias("piece")), "pieces")
    # Pieces that bring few pairs together count as rare, first of all those that only one side has.
    meetings = F.count_if(F.col("side") == 0) * F.count_if(F.col("side") == 1)
    numbers = stored(each.groupBy("piece").agg(meetings.alias("meetings")).withColumn("number", F.monotonically_increasing_id()), "pieces")
    order = F.struct("meetings", "number")
    sets = (split_join(each, numbers, "piece").groupBy("side", "text")
            .agg(F.array_sort(F.collect_list(order))["number"].alias("set"),
                 F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("number", F.lit(64)).cast("int"))).alias("bits")))
    size = F.size("set")
    return stored(sets.withColumn("head", size - F.ceil(size * limit - 1e-9).cast("int") + 1), "pieces")


def similar_texts(left: DataFrame, right: DataFrame, limit: float = 0.5, length: int = 3) -> DataFrame:
    """``(left, right, similarity)`` for all pairs of distinct texts with a similarity of at least ``limit``.

    ``left`` and ``right`` have a column ``text``. Similarity is the number of
    distinct pieces of ``length`` characters in both texts, divided by the number in
    either. NULL and texts shorter than a piece match nothing.
    """
    if not 0 < limit <= 1:
        raise ValueError("limit must be above 0 and at most 1")
    sides = left.select("text").distinct().withColumn("side", F.lit(0)).unionByName(
        right.select("text").distinct().withColumn("side", F.lit(1)))
    sets = _rarest_first(sides, limit, length)
    meet = lambda side, name: sets.where(F.col("side") == side).select(
        F.col("text").alias(name), F.col("set").alias(f"{name}_set"), F.col("bits").alias(f"{name}_bits"),
        F.size("set").alias(f"{name}_size"), F.posexplode(F.slice("set", F.lit(1), F.col("head"))).alias(f"{name}_pos", "piece"))
    a, b = F.col("left_size"), F.col("right_size")
    needed = (a + b) * (limit / (1 + limit)) - 1e-9
    # What can still be common from the first common piece on, and by the marks that differ: cheap bounds on most pairs.
    rest = F.least(a - F.col("left_pos"), b - F.col("right_pos"))
    alike = (a + b - F.bit_count(F.col("left_bits").bitwiseXOR(F.col("right_bits")))) / 2
    # The condition around the sets' comparison keeps Spark from comparing first and testing the bounds later.
    both = F.when((rest >= needed) & (alike >= needed), F.array_intersect("left_set", "right_set"))
    common = F.size("common")
    return (meet(0, "left").join(meet(1, "right"), "piece")
            .select("left", "right", "piece", (a + b).alias("sizes"), both.alias("common"))
            .where(F.get("common", F.lit(0)) == F.col("piece"))
            .select("left", "right", (common / (F.col("sizes") - common)).alias("similarity")).where(F.col("similarity") >= limit))
