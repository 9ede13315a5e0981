"""Approximate nearest neighbours by cosine with a vantage-point tree for each shard.

Vectors are dealt into shards of bounded size. A task builds the tree of a shard
once, and all queries stream past it in batches. A subtree is left out when the triangle inequality
shows that it can't hold a nearer vector. ``factor`` scales the distance that the
inequality must bridge: 1 gives exact results, less skips more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 20_000
LEAF = 128
FACTOR = 0.9
#: Distances are rounded; subtrees this near to the limit are still searched.
SLACK = 1e-7


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """By query and vector. Equal vectors get equal values, whatever their place in the table."""
    norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None] * np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return np.einsum("id,jd->ij", queries, vectors) / norms


def distance(cosine: np.ndarray) -> np.ndarray:
    """Between the ends of unit vectors; unlike the cosine it obeys the triangle inequality."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class VantagePointTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.ids, self.vectors = ids, vectors
        self.root = self.grow(np.arange(len(ids)), leaf)

    def grow(self, rows: np.ndarray, leaf: int):
        """``rows`` of a leaf, or the vantage point, the distances of both halves from it, and the halves."""
        if len(rows) <= leaf:
            return rows
        far = distance(cosines(self.vectors[rows[:1]], self.vectors[rows]))[0]
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        return (rows[:1], far[order[half - 1]], far[order[half]],
                self.grow(rows[order[:half]], leaf), self.grow(rows[order[half:]], leaf))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """By query the ids and cosines of the ``k`` nearest, nearest first; places left over have the cosine minus infinity."""
        self.asking, self.queries, self.factor = ids, queries, factor
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max), np.full((len(ids), k), -np.inf)
        self.visit(self.root, np.arange(len(ids)))
        return self.found

    def visit(self, node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            return self.compare(node, asking)
        point, inner, outer, near, far = node
        away = distance(cosines(self.queries[asking], self.vectors[point]))[:, 0]
        inside = away <= (inner + outer) / 2
        self.visit(near, asking[inside])
        self.visit(far, asking[~inside])
        reach = distance(self.found[1][asking, -1]) * self.factor + SLACK
        self.visit(far, asking[inside & (away + reach >= outer)])
        self.visit(near, asking[~inside & (away - reach <= inner)])

    def compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        ids, scores = self.found
        new = cosines(self.queries[asking], self.vectors[rows])
        new[self.asking[asking][:, None] == self.ids[rows]] = -np.inf
        all_ids = np.hstack([ids[asking], np.broadcast_to(self.ids[rows], new.shape)])
        all_scores = np.hstack([scores[asking], new])
        best = np.lexsort((all_ids, -all_scores))[:, :ids.shape[1]]
        ids[asking] = np.take_along_axis(all_ids, best, 1)
        scores[asking] = np.take_along_axis(all_scores, best, 1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = FACTOR) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` for the ``k`` largest cosines of each query.

    Both tables have ``vec_id`` and ``embedding``. A query is not its own neighbour;
    ties go to the smaller ``vec_id``. Rows that share a ``vec_id`` count as one vector's
    versions: none is the other's neighbour, and each can be found. Vectors that are NULL, empty or zero, or
    hold NULL, infinite or undefined components, take no part. Vectors are compared with
    those of as many components.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select("vec_id", values.alias("embedding")).where(~bad & F.exists(values, lambda x: x != 0))
                .where("vec_id IS NOT NULL").withColumn("size", F.size("embedding")))

    vectors, queries = usable(vectors), usable(queries)
    shards = math.ceil((vectors.count() or 1) / SHARD_VECTORS)
    dealt = vectors.select("size", F.pmod(F.hash("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "vec_id", "embedding")
    asked = queries.select("size", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True), "vec_id", "embedding")
    # In each partition the vectors of a shard come before its queries.
    rows = dealt.union(asked).repartition(shards, "size", "shard").sortWithinPartitions("size", "shard", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, own, tree = None, [], None
        for asks, key, ids, points in runs(batches):
            if key != shard:
                shard, own, tree = key, [], None
            if not asks:
                own.append((ids, points))
            elif own or tree:
                if tree is None:
                    tree, own = VantagePointTree(*map(np.concatenate, zip(*own))), []
                found, scores = tree.search(ids, points, k, factor)
                there = np.isfinite(scores)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, there.sum(1))), pa.array(found[there]), pa.array(scores[there])],
                                                 ["query_id", "vec_id", "score"])

    found = rows.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple, np.ndarray, np.ndarray]]:
    """The rows of each batch, cut where shard or kind change: whether they ask, the shard, ids and vectors."""
    for batch in batches:
        size, shard, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("size", "shard", "asks", "vec_id"))
        new = (size[1:] != size[:-1]) | (shard[1:] != shard[:-1]) | (asks[1:] != asks[:-1])
        edges = [0, *np.nonzero(new)[0] + 1, len(ids)]
        for start, end in zip(edges, edges[1:]):
            if start < end:
                points = batch.column("embedding").slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
                yield bool(asks[start]), (size[start], shard[start]), ids[start:end], points
