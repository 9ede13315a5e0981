"""The corpus pipeline from documents to packed tokens."""

import random
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from launchpulse.llm import bpe_tree
from launchpulse.llm.queries import RANKS, tokenizer_file
from launchpulse.session import checkpoint_root

WORDS = ("the quick river runs below an old stone bridge where people meet in the morning and talk about weather "
         "bread music trains letters gardens winter markets and the long road home").split()


def test_each_stage_takes_effect(spark, root, tmp_path):
    """Made-up documents, one with a made-up password, among the given ones."""
    rnd = random.Random(5)
    a, b, c = (" ".join(rnd.choices(WORDS, k=80)) for _ in range(3))
    given = spark.read.parquet(str(root / "sf0.001" / "documents.parquet"))
    first = given.agg(F.max("doc_id")).first()[0] + 1
    texts = [a, a.upper(), a.replace(" ", "  "), None, "", "12 345", f"{b} password = Xk29fPq81LmZ and {b}"]
    rows = [(first + i, t, None, "made up") for i, t in enumerate(texts)] + [(None, c, None, None)] * 2
    made_up = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    given.unionByName(made_up).write.parquet(str(tmp_path / "documents.parquet"))

    runs = Path(checkpoint_root(spark).removeprefix("file:")) / "runs"
    before = set(runs.glob("*")) if runs.exists() else set()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    texts = packed.where(F.col("doc_id").isNull() | (F.col("doc_id") >= first)).select(
        "doc_id", bpe_tree.bpe_decode(F.expr("substring(ids, 1, octet_length(ids) - 4)"), tokenizer_file(RANKS)).cast("string").alias("text"))
    # Of equal texts the last stays, of near copies the first; texts without letters go.
    assert sorted(((r.doc_id or 0), r.text) for r in texts.collect()) == [
        (0, c), (first + 1, a.upper()), (first + 6, f"{b} [secret] and {b}")]
    stages = [name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES[:-1]]
    left = [p.name for p in set(runs.glob("*")) - before if p.name.rsplit("-", 1)[0] in stages]
    assert [name.rsplit("-", 1)[0] for name in left] == stages[-1:]
