"""A corpus made ready for training in five stages.

Each stage works on what the one before it kept, written as Parquet in the
session's shared folder and read again; then the files of the stage before are
removed. All but the last return the columns of
``documents``; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.llm import exact_dedup, language_id, packing, secret_scan, simhash
from launchpulse.llm.queries import PIECES, RANKS, tokenizer_file
from launchpulse.llm.text import read_table
from launchpulse.session import Succession


def identified_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sets ``lang`` to the language found; documents without any letter go.

    The languages are learnt from the labels in ``docs``. Without labels none
    can be told, and documents with letters keep a NULL ``lang``.
    """
    model = language_id.fit_languages(docs, tokenizer_file(PIECES))
    # The rest would be undetermined; a filter on the model's answer would run it twice.
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.withColumn("lang", model.identify("text")["lang"]) if model.languages else docs


def exact_deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id stays."""
    return exact_dedup.without_exact_duplicates(docs)


def near_deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return simhash.without_near_duplicates(docs)


def secrets_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets in texts are replaced by a mark, and ``n_chars`` follows; no document goes."""
    clean = secret_scan.redact_secrets(docs, tokenizer_file(RANKS))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 1024 tokens: each piece of a document with its token ids and its place."""
    return packing.packed_documents(docs, tokenizer_file(RANKS))


STAGES = [
    ("language ID", identified_language),
    ("exact dedup", exact_deduplicated),
    ("SimHash near-dedup", near_deduplicated),
    ("secret scan", secrets_removed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``."""
    docs, kept = read_table(spark, folder, "documents"), Succession()
    for name, stage in STAGES[:-1]:
        docs = kept.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
