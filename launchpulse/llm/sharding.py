"""Shards of equal size by sampled splitters.

Every row gets a key that sorts rows with equal content next to each other, and
rows of the same content in a random order. Keys drawn with a probability in
proportion to a row's weight show where to cut the order into ranges of equal
weight. The ranges are measured, and each that turns out too full is sampled
again and cut further, also in the middle of a large group of copies. Each
range is then numbered on its own, after the rows and bytes of the ranges before
it, and the shards cut the whole order at equal steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchpulse.session import stored

#: Keys drawn for each range; the driver sees these and one line for each range.
DRAWS = 32


def range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at or below ``key``."""
    @F.arrow_udf("int")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            yield pa.array(np.searchsorted(bounds, keys.to_numpy(), "right").astype(np.int32))

    return found(key)


def cuts(keys: list[int], weights: list[float], smallest: int, parts: int) -> set[int]:
    """Bounds above ``smallest`` that split the drawn keys into ``parts`` of equal weight."""
    order = np.argsort(keys)
    reached = np.cumsum(np.array(weights)[order])
    at = np.searchsorted(reached, reached[-1] * np.arange(1, parts) / parts)
    return {max(int(keys[order[i]]), smallest + 1) for i in at}


def find_ranges(rows: DataFrame, ranges: int) -> tuple[list[int], list]:
    """Bounds of ranges of ``rows`` (``key``, ``size``), and each range's number of rows and total size.

    A row's weight is its share of the rows plus its share of the sizes. No
    range has more than twice an even part of it, unless all its rows have one key.
    """
    n, total = rows.agg(F.count("key"), F.sum("size")).first()
    weight = F.lit(1 / max(n, 1)) + F.col("size") / max(total or 0, 1)
    even, bounds = 2 / ranges, []
    for seed in count():
        placed = rows.select("key", "size", weight.alias("weight"), range_of(F.col("key"), bounds).alias("range"))
        found = placed.groupBy("range").agg(F.count("key").alias("n"), F.sum("size").alias("size"), F.sum("weight").alias("weight"),
                                            F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").collect()
        full = {r.range: r for r in found if r.weight > 2 * even and r.low < r.high}
        if not full:
            return bounds, found
        odds = F.col("weight") * DRAWS / even
        drawn = placed.where(F.col("range").isin(*full) & (F.rand(seed) < odds)).select("range", "key", F.greatest(odds, F.lit(1.0)).alias("w"))
        samples = {}
        for r in drawn.collect():
            samples.setdefault(r.range, []).append((r.key, r.w))
        new = [cuts(*map(list, zip(*s)), full[i].low, max(2, round(full[i].weight / even))) for i, s in samples.items()]
        bounds = sorted(set(bounds).union(*new))


def sharded(rows: DataFrame, size: str, content: str, shards: int, ranges: int | None = None) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, the place in the shard, gapless from 0.

    The sums of ``size`` differ between shards by no more than the largest rows
    do. Rows with equal ``content`` stand together, so few groups of copies are
    parted, but any can be. A NULL ``size`` counts as 0, and rows without any size
    all go to shard 0. Repeated rows count as rows of their own. ``ranges`` is the
    number of ranges to aim at (default: the session's shuffle partitions).
    """
    ranges = ranges or max(shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = stored(rows.select(F.struct(*own).alias("row"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                               F.xxhash64(content).alias("content"), F.monotonically_increasing_id().alias("id")), "rows")
    low = (1 << 24) - 1  # bits that order rows of the same content
    key = F.col("content").bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64("id").bitwiseAND(F.lit(low)))
    keyed = keyed.withColumn("key", key)
    bounds, found = find_ranges(keyed, ranges)

    before, n, total = [], 0, 0
    for r in found:
        before.append((r.range, n, total))
        n, total = n + r.n, total + r.size
    earlier = rows.sparkSession.createDataFrame(before, "range int, rows_before long, size_before long")
    order = Window.partitionBy("range").orderBy("key", "id")
    centre = 2 * (F.col("size_before") + F.sum("size").over(order)) - F.col("size")
    placed = (keyed.withColumn("range", range_of(F.col("key"), bounds)).join(F.broadcast(earlier), "range")
              .select("row", (F.col("rows_before") + F.row_number().over(order)).alias("position"),
                      F.least(F.floor(centre * shards / max(2 * total, 1)), F.lit(shards - 1)).cast("int").alias("shard")))
    placed = stored(placed, "shards")
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))  # one line for each shard
    return placed.join(F.broadcast(firsts), "shard").select("row.*", "shard", (F.col("position") - F.col("first")).alias("slot"))
