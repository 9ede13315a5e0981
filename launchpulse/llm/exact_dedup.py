"""Exact duplicates by naming blocks: every text gets one identity, and only equal texts share it.

Texts are cut into blocks of a fixed size. Equal blocks are brought together and
the distinct ones get integer names in sorted order. Then adjacent names are
paired and the distinct pairs are named in the same way, until each document has
one name left. Texts of as many blocks are equal exactly if their last names are.

Blocks are looked up by a 128-bit address instead of being shuffled a second
time. Before the names count, the distinct blocks themselves show that no two of
them share an address; otherwise other addresses are drawn.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.text import ascii_lower, row_key
from launchpulse.operators.skew import split_join
from launchpulse.session import stored

BLOCK_BYTES = 4096


def _blocks(text: str, size: int):
    """The blocks of a text's bytes, where a slice costs no more than its length; an empty text is one empty block."""
    def cut(text):
        starts = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)), F.lit(size))
        return F.transform(starts, lambda i: F.substring(text, i + 1, F.lit(size)))

    # Within the outer lambda the text is a value, not an expression that each block would compute again.
    return F.transform(F.array(text), cut)[0]


def _address(block, seed: int):
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(block, F.lit(seed)).alias("b"))


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``name``: an integer for each distinct value of ``keys``, in sorted order."""
    distinct = rows.select(*keys).distinct().orderBy(*keys)
    return split_join(rows, stored(distinct.withColumn("name", F.monotonically_increasing_id()), "names"), keys).drop(*keys)


def exact_duplicates(docs: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), dropped ones too.

    Texts are equal if they are identical after lower-casing A-Z; NULL counts as
    empty. Of equal texts the row with the largest ``doc_id`` stays, and one only
    if rows repeat. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the lower-cased text).
    """
    texts = docs.select("doc_id", ascii_lower(F.col("text")).cast("binary").alias("text"))
    for seed in count():
        blocks = texts.select(F.explode(_blocks("text", size)).alias("block")).select(_address(F.col("block"), seed).alias("at"), "block")
        addresses = blocks.groupBy("at", "block").agg(F.count("at").alias("n")).select("at.*")
        if addresses.groupBy("a", "b").count().where("count > 1").isEmpty():
            break
    rows = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.unhex(F.sha2("text", 256)).alias("sha"),
        F.transform(_blocks("text", size), lambda block: _address(block, seed)).alias("at")), "texts")

    names = _named(rows.select("row", F.size("at").alias("blocks"), F.posexplode("at").alias("pos", "at"))
                   .select("row", "blocks", "pos", "at.*"), ["a", "b"])
    longest, width, done = rows.agg(F.max(F.size("at"))).first()[0] or 0, 1, []
    while True:
        done.append(names.where(F.col("blocks") <= width))
        if width >= longest:
            break
        pairs = (names.where(F.col("blocks") > width).groupBy("row", "blocks", F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.min_by("name", "pos").alias("left"), F.when(F.count("pos") == 2, F.max_by("name", "pos")).alias("right"))
                 .na.fill(-1, ["right"]))
        names, width = stored(_named(pairs, ["left", "right"]), "names"), width * 2

    identities = reduce(DataFrame.unionByName, done).select("row", F.col("blocks").cast("long").alias("blocks"), "name")
    rows = rows.select("row", "doc_id", "sha").join(identities, "row")
    groups = rows.groupBy("blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("row").alias("group_size"))
    return split_join(rows, groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of repeated rows one stays.

    Rows repeat if both ``doc_id`` and text are the same; different texts stay, whatever their ids.
    """
    kept = exact_duplicates(docs).where("kept").select(row_key(F.col("doc_id"), F.col("text_sha256")).alias("_key"))
    keyed = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.sha2(ascii_lower(F.col("text")), 256)).alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*")
