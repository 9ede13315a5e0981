"""Passages of lines that repeat across or within documents.

Every three consecutive lines form a window; blank lines don't count. Windows
with equal hashes repeat, and all but the first in the order of documents and
lines are later occurrences. The lines that these cover are removed, but for
those that also belong to the first occurrence of a repeated window: each passage
stays whole in one place, also where it overlaps itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchpulse.operators.skew import split_join

LINES = 3


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``removed``: ranges of lines, from 0 and both ends included, that repeat earlier ones."""
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    lines = F.filter(lines, lambda x: F.length(F.trim(x["line"])) > 0)
    one = lambda i: F.get(F.col("lines"), i)
    windows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
               .where(F.size("lines") >= LINES)
               .select("doc_id", "text_hash", F.explode(F.transform(
                   F.sequence(F.lit(0), F.size("lines") - LINES),
                   lambda i: F.struct(one(i)["at"].alias("start"), one(i + LINES - 1)["at"].alias("end"),
                                      F.xxhash64(*[one(i + k)["line"] for k in range(LINES)]).alias("h1"),
                                      F.xxhash64(F.lit(1), *[one(i + k)["line"] for k in range(LINES)]).alias("h2")))).alias("w"))
               .select("doc_id", "text_hash", "w.*"))
    place = F.struct("doc_id", "text_hash", "start")
    repeated = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("start").alias("n")).where("n > 1")
    found = split_join(windows, repeated, ["h1", "h2"]).withColumn("stays", place.eqNullSafe(F.col("first")))

    document = ["doc_id", "text_hash"]
    order = Window.partitionBy(*document).orderBy("start")
    stays = lambda at: F.when(F.col("stays"), F.col(at))
    before = F.max(stays("end")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(stays("start")).over(order.rowsBetween(1, Window.unboundedFollowing))
    return (found.select(*document, "start", "end", "stays").distinct()
            .select(*document, "stays", F.greatest("start", before + 1).alias("start"), F.least("end", after - 1).alias("end"))
            .where("NOT stays AND start <= end")
            .withColumn("new", (F.col("start") > F.coalesce(F.lag("end").over(order), F.lit(-1)) + 1).cast("int"))
            .withColumn("range", F.sum("new").over(order))
            .groupBy(*document, "range").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*document).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) without later occurrences of repeated passages.

    Adds ``removed_lines`` (a count) and ``removed_ranges``. Texts without
    repeats, short texts and NULL stay as they are. Rows that repeat a document
    whole, ``doc_id`` included, count as one document and are treated alike.
    """
    ranges = repeated_ranges(docs).toDF("_id", "_hash", "_removed")
    rows = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("hash"))
    same = (F.col("hash") == F.col("_hash")) & F.col("row.doc_id").eqNullSafe(F.col("_id"))
    removed = F.coalesce("_removed", F.array().cast("array<struct<start:int,end:int>>"))
    lines, n = F.split("text", "\n"), F.size("_removed")
    end_before = lambda i: F.when(i == 0, -1).otherwise(F.get("_removed", i - 1)["end"])
    next_start = lambda i: F.when(i == n, F.size(lines)).otherwise(F.get("_removed", i)["start"])
    kept = F.transform(F.sequence(F.lit(0), n), lambda i: F.slice(lines, end_before(i) + 2, next_start(i) - end_before(i) - 1))
    return rows.join(ranges, same, "left").select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", "removed_lines", "removed_ranges")],
        F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(kept), "\n")).alias("text"),
        F.aggregate(removed, F.lit(0), lambda total, r: total + r["end"] - r["start"] + 1).alias("removed_lines"),
        removed.alias("removed_ranges"))
