"""Merkle manifests: one digest stands for a whole dataset, and every record can prove that it belongs to it.

Each group of records (a language, a source) has its own tree, and the roots of
these trees are the leaves of a last one. On every level a node looks up its
siblings by their computed indices, an equijoin of the level with itself; then
the first of each run of siblings emits their parent. The way back down hands
every leaf its proof: the digests that stand before and after it on each level.

A node is found by tree and index, so a group that holds most of the records
spreads over all tasks like any other. Levels are written as they are finished.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchpulse.operators.sequence import global_positions
from launchpulse.operators.skew import split_join
from launchpulse.session import stored

ARITY = 8


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, in lower-case hex.

    Each counts as its length in UTF-8 bytes, a colon and its text, and NULL as a
    dash, so that values can't run into each other.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(joined: Column) -> Column:
    """The digest (32 bytes) of joined digests, which count as hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(joined)), 256))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the joined digests ``before`` and ``after`` them in their run of ``arity``."""
    asked = nodes.select("tree", "at", "n", F.expr(f"explode(sequence(at - at % {arity}, least(at - at % {arity} + {arity}, n) - 1)) AS sibling"))
    found = asked.join(nodes.select("tree", F.col("at").alias("sibling"), "digest"), ["tree", "sibling"])
    runs = found.groupBy("tree", "at", "n").agg(F.expr("array_sort(collect_list(struct(sibling, digest))) AS run"))
    joined = "aggregate(filter(run, s -> s.sibling {} at), X'', (all, s) -> concat(all, s.digest)) AS {}"
    return runs.select("tree", "at", "n", *[F.expr(joined.format(*x)) for x in (("=", "digest"), ("<", "before"), (">", "after"))])


def _grown(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The levels from the leaves up, and for each height the roots of the trees that end there."""
    widest, levels, roots = nodes.agg(F.max("n")).first()[0] or 0, [], []
    while True:
        roots.append(nodes.where("n = 1").select("tree", "digest"))
        if widest <= 1:
            return levels, roots
        levels.append(stored(_with_siblings(nodes.where("n > 1"), arity), "level"))
        nodes = levels[-1].where(F.col("at") % arity == 0).select(
            "tree", F.expr(f"at div {arity}").alias("at"), F.ceil(F.col("n") / arity).alias("n"),
            _digest(F.concat("digest", "after")).alias("digest"))
        widest = -(-widest // arity)


def _proven(levels: list[DataFrame], roots: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """``(tree, at, proof, subroot)`` for each leaf; ``above`` has the proof of each tree's root."""
    ends = [r.select("tree", F.lit(0).cast("long").alias("at")).join(above, "tree") for r in roots]
    proofs = ends.pop()
    for level, end in zip(reversed(levels), reversed(ends)):
        up = proofs.withColumnRenamed("at", "up")
        own = F.array(F.struct("before", "after"))
        proofs = level.withColumn("up", F.expr(f"at div {arity}")).join(up, ["tree", "up"]).select(
            "tree", "at", F.concat(own, "proof").alias("proof"), "subroot").unionByName(end)
    return proofs


def with_proofs(records: DataFrame, group: str, order: str, digest: str = "leaf", arity: int = ARITY) -> DataFrame:
    """``records`` with the ``subroot`` of their group, the ``root`` of all and their ``proof``.

    ``digest`` holds each record's own digest in hex and is never NULL. In each
    group, records stand in ascending ``order``, NULL first and ties by digest.
    Every ``arity`` neighbours, or what is left at the end, become the digest of
    their joined digests until one is left: the subroot. The subroots, in the
    order of the groups as UTF-8 text with NULL first, give the root in the same
    way. Repeated records are leaves of their own. No records give no rows.

    ``proof`` is an array with one entry for each level from the leaf to the
    root: the joined digests ``before`` and ``after`` the record's own branch.
    """
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = [c for c in records.columns if c not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = stored(records.select(name.alias("name"), F.col(order).alias("order"), F.unhex(digest).alias("digest"),
                                 F.struct(*own).alias("record")), "records")
    rows = global_positions(rows, ["name", "order", "digest"], parts)
    trees = rows.groupBy("name").agg(F.min("position").alias("tree"), F.count("position").alias("n"))
    leaves = stored(split_join(rows, trees, "name").select(
        "tree", (F.col("position") - F.col("tree")).alias("at"), "n", "digest", "record"), "leaves")

    levels, roots = _grown(leaves.drop("record"), arity)
    subroots = stored(reduce(DataFrame.unionByName, roots), "subroots")
    groups = subroots.count()
    top = global_positions(subroots, ["tree"], parts).withColumnRenamed("tree", "group")
    top_levels, top_roots = _grown(top.select(F.lit(0).alias("tree"), (F.col("position") - 1).alias("at"),
                                              F.lit(groups).cast("long").alias("n"), "digest"), arity)
    root = top_roots[-1].first()
    nothing = F.array().cast("array<struct<before:binary,after:binary>>")
    start = records.sparkSession.range(1).select(F.lit(0).alias("tree"), nothing.alias("proof"), F.lit(None).cast("binary").alias("subroot"))
    above = _proven(top_levels, top_roots, start, arity).drop("tree", "subroot").join(
        top.select((F.col("position") - 1).alias("at"), F.col("group").alias("tree"), F.col("digest").alias("subroot")), "at").drop("at")

    hex_ = lambda c: F.lower(F.hex(c))
    return (leaves.select("tree", "at", "record").join(_proven(levels, roots, stored(above, "subroots"), arity), ["tree", "at"])
            .select("record.*", hex_("subroot").alias("subroot"), hex_(F.lit(bytes(root.digest) if root else None)).alias("root"), "proof"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, level by level and from left to right."""
    return F.lower(F.hex(_digest(F.aggregate(proof, F.lit(b""), lambda all_, s: F.concat(all_, s["before"], s["after"])))))


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a record with this digest would give; a changed record gives another one."""
    return F.lower(F.hex(F.aggregate(proof, F.unhex(digest), lambda own, s: _digest(F.concat(s["before"], own, s["after"])))))
