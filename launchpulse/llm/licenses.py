"""Licence statements in whole texts, by ordered signature rules.

A text is reduced to its words. Rules are tried only where a word stands that one
of them starts with. Of overlapping detections one that lies within another of
the same or a better rank is suppressed, so a licence with its version hides the bare name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchpulse.llm.license_rules import PHRASES, license_rules
from launchpulse.llm.text import ascii_lower
from launchpulse.operators.skew import split_join

#: What stands between words: ASCII characters that are neither letters nor digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A plus sign after a version, as in GPLv2+.
OR_LATER = r"([0-9])\+(?![a-z0-9+])"
#: More words than any rule spans.
PASSAGE_WORDS = 32
#: A statement by SPDX identifiers, up to the end of its line.
SPDX_LINE = r"spdx-licen[cs]e-identifier:?[ \t(]*([^\r\n]*)"


def spdx_identifiers(text: Column) -> Column:
    """All identifiers in the SPDX expressions of a lower-case text, each as a statement of its own."""
    def operands(line: Column) -> Column:
        parts = F.split(line, r"[ \t()]+")
        ends = F.filter(F.transform(parts, lambda x, i: F.when((i % 2 == 1) & ~x.isin("and", "or", "with"), i)), lambda i: i.isNotNull())
        return F.filter(F.slice(parts, F.lit(1), F.coalesce(F.array_min(ends), F.size(parts))), lambda x, i: i % 2 == 0)

    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_LINE)), operands))
    return F.array_join(F.transform(found, lambda x: F.concat(F.lit("\nspdx-license-identifier: "), x)), "")


def detections(texts: DataFrame) -> DataFrame:
    """``row``, ``label``, ``rank``, ``start`` and ``end`` (in words, the end exclusive) of ``texts`` (``row``, ``words``)."""
    spark, rules = texts.sparkSession, license_rules()
    table = spark.range(1).select(F.inline(F.array(*[F.struct(
        F.lit(r.label).alias("label"), F.lit(r.rank).alias("rank"), F.lit(r.word).alias("word"),
        F.lit(f"^{r.before}({r.pattern})(?= |$)").alias("pattern")) for r in rules])))
    first = F.array(*[F.lit(w) for w in sorted({r.word for r in rules})])
    places = F.filter(F.transform("words", lambda word, i: F.when(F.array_contains(first, word), i)), lambda i: i.isNotNull())
    passages = (texts.select("row", "words", F.explode(places).alias("start"))
                .select("row", "start", F.get("words", F.col("start")).alias("word"),
                        F.array_join(F.slice("words", F.col("start") + 1, F.lit(PASSAGE_WORDS)), " ").alias("passage")))
    # The rules are a fixed table of a few hundred lines.
    found = (passages.join(F.broadcast(table), "word")
             .withColumn("match", F.expr("regexp_extract(passage, pattern, 0)")).where("match != ''"))
    end = F.col("start") + F.size(F.split("match", " "))
    own = F.size(F.split(F.expr("regexp_extract(match, pattern, 1)"), " "))  # without what stands before the statement
    return found.select("row", "label", "rank", (end - own).alias("start"), end.alias("end"))


def strongest(found: DataFrame, ranks: int = 3) -> DataFrame:
    """``found`` without detections that lie within another of the same or a better rank."""
    found = found.groupBy("row", "start", "end", "rank").agg(F.min("label").alias("label"))
    order = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("rank") <= rank, F.col("end"))).over(order) for rank in range(ranks)]
    covered = F.greatest(F.lit(-1), *[F.when(F.col("rank") == rank, reach[rank]) for rank in range(ranks)])
    return found.withColumn("covered", covered).where("end > covered").drop("covered")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), with what its text says about licences.

    ``n_words``; ``places`` of the fixed phrases as an array of ``start`` and
    ``label``; ``detected``, the labels that the rules add; ``score``, 1 if a
    licence is named with its version, 0.8 if it is named, 0.5 for hints and 0 for
    nothing. NULL counts as empty. Rows that repeat are treated alike.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    lower = ascii_lower(F.col("text"))
    split = lambda text: F.filter(F.split(text, BETWEEN), lambda w: w != "")
    stated = F.when(F.contains(lower, F.lit("spdx-")), F.concat(lower, spdx_identifiers(lower))).otherwise(lower)
    stated = F.when(F.contains(lower, F.lit("+")), F.regexp_replace(stated, OR_LATER, "$1 or later ")).otherwise(stated)
    words = docs.select("doc_id", F.xxhash64(F.struct(key)).alias("row"), split(lower).alias("words"), split(stated).alias("stated"))

    def phrase_places(phrase: str, label: str):
        parts = phrase.split()
        fits = lambda i: F.get("words", i + 1).eqNullSafe(F.lit(parts[1]))
        for k, part in enumerate(parts[2:], 2):
            fits = lambda i, so_far=fits, k=k, part=part: so_far(i) & F.get("words", i + k).eqNullSafe(F.lit(part))
        found = F.filter(F.transform("words", lambda w, i: F.when((w == parts[0]) & fits(i), i)), lambda i: i.isNotNull())
        there = F.array_contains("words", parts[0]) & F.array_contains("words", parts[-1])
        return F.when(there, F.transform(found, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))
                      ).otherwise(F.array().cast("array<struct<start:int,label:string>>"))

    base = words.select("doc_id", "row", F.size("words").cast("long").alias("n_words"),
                        F.concat(*[phrase_places(p, label) for p, label in PHRASES.items()]).alias("places"))
    labels = strongest(detections(words.select("row", F.col("stated").alias("words")))).groupBy("row").agg(
        F.collect_set("label").alias("detected"), F.min("rank").alias("best"))
    score = F.when(F.col("best") == 0, 1.0).when(F.col("best") == 1, 0.8).when(F.col("best") == 2, 0.5)
    return split_join(base, labels, "row", "left").select(
        "doc_id", "n_words", "places", F.coalesce("detected", F.array().cast("array<string>")).alias("detected"),
        F.coalesce(score, F.when(F.size("places") > 0, 0.5), F.lit(0.0)).alias("score"))
