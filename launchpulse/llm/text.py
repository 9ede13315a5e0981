"""Column expressions and readers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
OTHER_CAPITALS = r"[^\x00-\x7F&&[\p{IsUppercase}\p{Lt}]]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; NULL gives an empty text.

    ``lower`` is several times faster and does the same where no other capital occurs.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(OTHER_CAPITALS), F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))


def row_key(doc_id: Column, text_sha256: Column) -> Column:
    """A key that is never NULL; only rows with the same id, or both without one, and the same text share it."""
    return F.concat(text_sha256, F.coalesce(F.concat(F.lit("-"), doc_id.cast("string")), F.lit("")))


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES_AT_ONCE = 2 * 1024 * 1024


def text_udf(returns: str) -> Callable:
    """An Arrow UDF over whole texts.

    Spark's default of 64 MB at once takes several times as much in the executor and
    in its Python workers. The session's setting becomes TEXT_BYTES_AT_ONCE; a longer text comes alone.
    """
    SparkSession.active().conf.set(BATCH_BYTES, str(TEXT_BYTES_AT_ONCE))
    return F.arrow_udf(returns)


def merged(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``rows``, but for the last."""
    some, n = [], 0
    for batch in batches:
        some.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(some).combine_chunks().to_batches()[0]
            some, n = [], 0
    if n:
        yield pa.Table.from_batches(some).combine_chunks().to_batches()[0]
