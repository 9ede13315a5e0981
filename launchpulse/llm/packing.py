"""Token sequences of fixed size, filled by best fit.

Best fit is planned on the histogram of lengths, at most one count per length,
instead of on the documents: whole groups of sequences with equal free space are
filled at once. The plan gives each length numbered slots, and the rows take
them by their rank among rows of their length. A plan has a few thousand lines,
however large the corpus is.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchpulse.llm.bpe_tree import bpe_encode
from launchpulse.session import stored

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Rows of one length that are ranked together; more are split into groups.
GROUP_ROWS = 100_000


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, end rank, first sequence, offset)``: slots for all rows of each length.

    Longest first, each into the sequence with the least free space that still
    takes it; equal rows then go on filling that sequence while they fit.
    """
    free = defaultdict(list)  # free space: (first sequence, number of sequences)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            space = next((s for s in range(length, size) if free[s]), size)
            each = space // length
            if space == size:
                first, n = sequences, -(-left // each)
                sequences += n
            else:
                first, n = free[space].pop()
            full = min(n, left // each)
            each, used = (each, full) if full else (left, 1)
            for i in range(each):
                slots.append((length, rank, rank + used, first, size - space + i * length))
                rank += used
            left -= each * used
            free[space - each * length].append((first, used))
            if n > used:
                free[space].append((first + used, n - used))
    return slots


def pack(rows: DataFrame, length: str = "length", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``rows`` with ``sequence_id`` and ``offset``, so that rows fill sequences of ``size`` without gaps.

    ``length`` must be from 1 to ``size``; other values raise an error. Other
    columns come along as they are. A row of full length is a sequence by itself
    and needs no slot. The others are ranked in groups of about GROUP_ROWS at most.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    lengths = rows.groupBy(F.col(length).alias("_length")).agg(F.count("_row").alias("_n"))
    histogram = {r[0]: r[1] for r in lengths.limit(size + 1).collect()}
    if any(n is None or not 1 <= n <= size for n in histogram):
        raise ValueError(f"lengths must be from 1 to {size}")
    histogram.pop(size, None)
    plan = plan_slots(histogram, size)
    planned = max((first + end - start for _, start, end, first, _ in plan), default=0)
    full = rows.where(F.col(length) == size).select(
        *kept, (F.col("_row") + planned).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    slots = spark.createDataFrame(plan, "_length long, _from long, _to long, _sequence long, _offset long")

    groups = max(histogram.values(), default=0) // GROUP_ROWS + 1
    part = (rows.where(F.col(length) < size).withColumn("_length", F.col(length).cast("long"))
            .withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups))))
    # Ranks within a length: numbered in each group, after the sizes of the groups before it.
    counts = part.groupBy("_length", "_group").agg(F.count("_row").alias("_n"))
    earlier = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_length", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_length", "_group").orderBy("_row")) - 1
    # The plan has a bound, whatever the number of rows.
    return full.unionByName(
        part.withColumn("_own", own).join(before, ["_length", "_group"])
        .withColumn("_rank", F.col("_before") + F.col("_own"))
        .join(F.broadcast(slots), "_length").where("_rank >= _from AND _rank < _to")
        .select(*kept, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"),
                F.col("_offset").alias("offset")))


def token_pieces(docs: DataFrame, ids: Column, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (four bytes per id) for each piece of each document.

    ``end_id`` follows each document. Only longer documents are cut, into pieces
    of ``size``, the first of which may be shorter. An empty document is its end id.
    """
    end = F.lit(end_id.to_bytes(4, "little"))
    tokens = docs.select("doc_id", F.concat(ids, end).alias("ids")).withColumn("n", F.expr("octet_length(ids) div 4"))
    first = (F.col("n") - 1) % size + 1
    pieces = tokens.select("doc_id", "ids", first.alias("first"), F.explode(
        F.sequence(F.lit(0), F.expr(f"cast((n - 1) div {size} as int)"))).alias("piece"))
    pieces = pieces.select("doc_id", "piece", "ids",
                           F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * size).cast("long").alias("start"),
                           F.when(F.col("piece") == 0, F.col("first")).otherwise(size).cast("long").alias("length"))
    return pieces.withColumn("ids", F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))"))


def packed_documents(docs: DataFrame, rank_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences: the pieces of all documents with their token ids and places."""
    return pack(token_pieces(docs, bpe_encode("text", rank_path), size), "length", size)
