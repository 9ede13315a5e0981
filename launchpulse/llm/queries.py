"""Corpus queries: each takes a session and a folder of tables, and returns its whole result.

They apply the operators of this package to the tables ``documents`` and
``embeddings`` and add the digests by which results can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.llm import bpe_tree, exact_dedup, language_id, licenses, line_dedup, merkle, neighbours, packing, preferences, secret_scan, sharding, simhash, whitening
from launchpulse.llm.text import read_table
from launchpulse.session import stored


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of three or more lines that stood in an earlier place."""
    return line_dedup.without_repeated_lines(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of each whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all texts, with digests of the ids and of the text decoded from them."""
    ranks = tokenizer_file(RANKS)
    ids = read_table(spark, folder, "documents").select("doc_id", bpe_tree.bpe_encode("text", ranks).alias("ids"))
    return ids.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe_tree.bpe_decode("ids", ranks), 256).alias("decoded_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays of those with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def preference_turns(spark: SparkSession, folder: str) -> DataFrame:
    """The turns of all usable preference pairs, as shared prompt and differing answers."""
    return preferences.preference_turns(read_table(spark, folder, "preference_pairs"))


def preference_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt and completions of all usable preference pairs, ready for training."""
    return preferences.preference_examples(read_table(spark, folder, "preference_pairs"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of each document."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    starts, base = F.col("places.start"), F.array_distinct(F.col("places.label"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
                        joined(base).alias("base_labels"), joined(F.array_union(base, "detected")).alias("labels"), "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens."""
    ids = bpe_tree.bpe_encode("text", tokenizer_file(RANKS))
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), ids)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that a quarter of them was kept from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held_out), tokenizer_file(PIECES))
    return (docs.select("doc_id", held_out.alias("held_out"), model.identify("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by kind and the places of all."""
    found = read_table(spark, folder, "documents").select(
        "doc_id", secret_scan.find_secrets("text", tokenizer_file(RANKS)).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(text(of("assign", "access", "hex")), 256).alias("base_sha256"), text(F.col("found")).alias("spans"))


def proven_records(docs: DataFrame) -> DataFrame:
    """Each document's place in the dataset's manifest, and whether its copy proves to be the recorded one.

    ``docs`` has the columns of ``documents`` and ``copy``, the text of a copy of the dataset to be checked.
    """
    digest = lambda text: merkle.record_digest(*map(F.col, ["doc_id", "source", "lang", "n_chars", text]))
    records = docs.select("doc_id", "lang", digest("text").alias("leaf"), digest("copy").alias("copy"))
    found = merkle.with_proofs(records, "lang", "doc_id").withColumn("folded_root", merkle.folded_root(F.col("copy"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Up to eight whitened components of every vector with finite entries, one row for each.

    Entries become whole numbers (1024 steps to one) first, so that sums and
    deviations are exact. Vectors with entries of 2^40 or more can't be written
    so and are left out; a deviation too large for a long is NULL.
    """
    steps = lambda c: F.when(F.abs(c) < 2 ** 40, F.floor(c.cast("double") * 1024) + 100_000)  # NaN is larger than any number
    rows = stored(read_table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", steps).alias("x"))
                  .where(F.forall("x", lambda x: x.isNotNull())), "vectors")
    model = whitening.fit_whitening(rows, "x", 8)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    off = F.zip_with("x", F.lit(model.sums.tolist()), lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = stored(rows.where(F.size("x") == len(model.sums)).select(
        "vec_id", deviation.alias("deviation"), model.apply("x").alias("whitened")), "whitened")
    error = whitening.identity_error(rows, "whitened", model.n, len(model.explained))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained.tolist()), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of equal size; a document's size is its text's bytes plus one."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("content"))
    return sharding.sharded(docs, "size", "content", 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
