"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Each document gets a 64-bit fingerprint of its word shingles. Distinct
fingerprints are arranged in tiles, and within a tile numpy compares them
exactly: exclusive or, then a count of the bits set. Fingerprints whose own
counts of set bits differ by more than the radius are skipped.

Two fingerprints at most three bits apart agree in at least two of five groups of
bits, so a tile holds those that agree in a pair of groups: ten tiles for each
fingerprint find every link, and the work stays near the number of documents. A
tile that grows too large is cut by bit count and by hash, and the parts
are compared pair by pair, so no task gets an unbounded one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from launchpulse.llm.text import ascii_lower, merged, row_key, text_udf
from launchpulse.operators.graph import link_components
from launchpulse.operators.skew import split_join
from launchpulse.session import stored

SEED = 42
RADIUS = 3
TILE = 16_384
SHINGLES_AT_ONCE = 65_536


def fingerprint_of(text: bytes, words: int) -> int:
    """A bit is set if it is set in more than half of the shingles' hashes; no word at all gives zero."""
    parts = text.lower().split()  # of bytes: A-Z only, and ASCII white space only
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        some = parts[start:start + SHINGLES_AT_ONCE + words - 1]
        shingles = map(b" ".join, zip(*[some[i:] for i in range(words)])) if len(parts) > words else [b" ".join(parts)]
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def simhash(text: Column | str, words: int = 3) -> Column:
    """The fingerprint of each whole text as a signed 64-bit integer; NULL counts as empty."""
    @text_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(x.as_py() or b"", words) for x in texts], pa.int64())

    return fingerprints((F.col(text) if isinstance(text, str) else text).cast("binary"))


def linked_to(bits: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one of its group that links of at most ``radius`` bits lead to.

    ``group`` and, within a group, the count of set bits must ascend.
    """
    first, ones = np.arange(len(bits)), np.bitwise_count(bits).astype(np.int8)
    left = first[:-1]
    for apart in range(1, len(bits)):  # each with the one so many places on
        left = left[left + apart < len(bits)]
        right = left + apart
        near = (group[left] == group[right]) & (ones[right] - ones[left] <= radius)
        left, right = left[near], right[near]
        if not len(left):
            break
        close = np.bitwise_count(bits[left] ^ bits[right]) <= radius
        a, b = left[close], right[close]
        while len(a):
            x, y = first[a], first[b]
            open_ = x != y
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
            while (first[first] != first).any():
                first = first[first]
    return first


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` between the ``node`` values of distinct fingerprints ``bits``.

    Following the links reaches the same nodes as all pairs within ``radius``
    bits would; within a tile there is at most one link per fingerprint.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the tiles find links of at most 3 bits")
    edges = [0, 13, 26, 39, 52, 64]
    groups = [sum(1 << i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(groups, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    placed = prints.select("node", "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed]))
                           .alias("mask", "key")).withColumn("ones", F.bit_count("bits"))
    sizes = placed.groupBy("mask", "key").agg(F.count("node").alias("n")).where("n > 1")
    placed = split_join(placed, sizes, ["mask", "key"])
    # A large tile: bands of bit counts, each with the next, and in them pairs of parts drawn by hash.
    parts = F.ceil(F.col("n") / tile)
    part = F.pmod(F.xxhash64("bits"), parts)
    band = F.floor(F.col("ones") / (radius + 1))
    cut = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(
        F.least(part, i).alias("p"), F.greatest(part, i).alias("q")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("q")))
    placed = (placed.select("*", F.explode(F.when(F.col("n") > tile, cut).otherwise(whole)).alias("pair"))
              .select("*", F.explode(F.when(F.col("n") > tile, F.array(band, band + 1)).otherwise(F.array(F.lit(0).cast("long")))).alias("band")))
    keys = ["mask", "key", "band", "p", "q"]
    placed = placed.select("mask", "key", "band", "pair.*", "ones", "bits", "node")
    placed = placed.repartition(*keys).sortWithinPartitions(*keys, "ones")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in merged(batches, 20_000):
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()
            if not table:
                continue
            group = numbered(table[0], keys)
            last = int(np.searchsorted(group, group[-1]))  # this tile may go on in the next batch
            yield links(table[0].slice(0, last), group[:last])
            rest = table[0].slice(last)
        if rest is not None:
            yield links(rest, np.zeros(rest.num_rows, np.int64))

    def links(batch: pa.RecordBatch, group: np.ndarray) -> pa.RecordBatch:
        node = batch.column("node").to_numpy()
        first = linked_to(batch.column("bits").to_numpy().view(np.uint64), group, radius)
        own = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(node[own]), pa.array(node[first[own]])], ["a", "b"])

    return placed.mapInArrow(compare, "a long, b long")


def numbered(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Ascending numbers of runs of equal keys."""
    new = np.zeros(batch.num_rows, bool)
    for key in keys:
        values = batch.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def grouped(prints: DataFrame, radius: int) -> DataFrame:
    """``prints`` (distinct ``bits``, ``first``) with ``first`` as the smallest that links of at most ``radius`` bits lead to."""
    links = near_links(prints.select(F.col("bits").alias("node"), "bits"), radius)
    components = link_components(links, "a", "b").withColumnRenamed("node", "bits")
    prints = prints.join(components, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    firsts = prints.groupBy("component").agg(F.min("first").alias("first"))
    return split_join(prints.drop("first"), firsts, "component").select("bits", "first")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links of at most ``radius``
    differing bits lead to, the document's own included. Documents without words
    share the fingerprint zero and are linked like any others. Rows without a
    ``doc_id`` can't name a group: their component is that of the rest of their group, or NULL.
    """
    marked = stored(docs.select("doc_id", simhash("text", words).alias("bits")), "fingerprints")
    prints = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprints")
    components = grouped(prints, radius).select("bits", F.col("first").alias("component_id"))
    return split_join(marked, components, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``, or one without if none has any."""
    key = row_key(F.col("doc_id"), F.sha2(ascii_lower(F.col("text")), 256))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("key"))
    marked = docs.select(simhash("text", words).alias("bits"), order.alias("first"))
    prints = stored(marked.groupBy("bits").agg(F.min("first").alias("first")), "fingerprints")
    kept = grouped(prints, radius).select(F.col("first.key").alias("_key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), key.alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*")
