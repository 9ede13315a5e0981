"""Manifests, shards and whitening against plain versions of what they compute."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchpulse.llm import merkle, sharding, whitening


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes, arity):
    """Root, and for each leaf the digests before and after its branch on every level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            first = i - i % arity
            proof.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + arity])))
        nodes = [digest("".join(nodes[i:i + arity])) for i in range(0, len(nodes), arity)]
        at = [i // arity for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 8])
def test_manifest_equals_a_plain_tree(spark, arity):
    # Groups of 1 to 70 records, one without a name, and a column named like one the operator uses inside.
    sizes = {None: 9, "": 1, "a": 70, "b": 2, "ä": 17, "日本": 1}
    rows = [(i, name, digest(f"{name} {i}"), f"t{i}") for name, n in sizes.items() for i in range(n)]
    rows.append(rows[10])  # a repeated record
    found = merkle.with_proofs(spark.createDataFrame(rows[::-1], "id long, name string, leaf string, tree string"), "name", "id", arity=arity)
    assert found.columns == ["id", "name", "leaf", "tree", "subroot", "root", "proof"]
    got = found.select("id", "name", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof"),
                       merkle.folded_root(F.col("leaf"), F.col("proof")).alias("again"),
                       merkle.folded_root(F.lit(digest("another")), F.col("proof")).alias("other")).collect()
    names = sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))
    groups = {n: sorted(r for r in rows if r[1] == n) for n in names}
    trees = {n: plain_tree([r[2] for r in groups[n]], arity) for n in names}
    root, above = plain_tree([trees[n][0] for n in names], arity)
    expected = [(r[0], n, r[2], trees[n][0], root, digest("".join(a + b for a, b in proof + up)))
                for n, up in zip(names, above) for r, proof in zip(groups[n], trees[n][1])]
    key = lambda r: (str(r[1]), r[0], r[5])
    assert sorted([tuple(r)[:6] for r in got], key=key) == sorted(expected, key=key)
    assert all(r.again == root and r.other != root for r in got)


def test_manifest_of_one_record_and_of_none(spark):
    one = spark.createDataFrame([(None, None, digest("x"))], "id long, name string, leaf string")
    row = merkle.with_proofs(one, "name", "id").first()
    assert row.subroot == row.root == row.leaf and row.proof == []
    assert merkle.with_proofs(one.limit(0), "name", "id").count() == 0


def test_digests_tell_null_empty_and_joined_values_apart(spark):
    rows = [(None, "ab"), ("", "ab"), ("a", "b"), ("ab", ""), ("ab", None), ("ä", "b")]
    found = spark.createDataFrame(rows, "a string, b string").select(merkle.record_digest(F.col("a"), F.col("b")).alias("d")).collect()
    text = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert [r.d for r in found] == [digest(text(a) + text(b)) for a, b in rows]


@pytest.mark.parametrize("longest", [80, 100_000])
def test_shards_are_equal_and_gapless(spark, longest):
    # A third of the rows are copies of one text; others are empty or NULL.
    rows = [(i, "copy", 40) for i in range(3000)] + [(i, f"text {i}", i % 80) for i in range(6000)] + [(7, "long", longest), (None, None, None)]
    docs = spark.createDataFrame(rows, "id long, text string, size long").withColumn("range", F.lit("mine"))
    found = sharding.sharded(docs, "size", "text", 8, ranges=40)
    assert found.columns == ["id", "text", "size", "range", "shard", "slot"]
    shards = defaultdict(list)
    for r in found.collect():
        shards[r.shard].append(r)
    assert sum(map(len, shards.values())) == len(rows)
    for part in shards.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
        assert abs(sum(r["size"] or 0 for r in part) - sum(r[2] or 0 for r in rows) / 8) <= longest


def test_no_range_is_too_full(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, F.col("id") % 1000).otherwise(F.xxhash64("id")).alias("key"),
                                      F.when(F.col("id") % 5000 == 0, 1_000_000).otherwise(F.col("id") % 10).alias("size"))
    bounds, found = sharding.find_ranges(rows, 50)
    n, total = sum(r.n for r in found), sum(r["size"] for r in found)
    assert n == 20_000 and bounds == sorted(set(bounds))
    assert all(r.n / n + r["size"] / total <= 2 * 2 / 50 or r.low == r.high for r in found)


@pytest.mark.parametrize("rows", [[], [(1, "x", 5)], [(None, None, None)] * 3])
def test_few_rows_in_shards(spark, rows):
    found = sharding.sharded(spark.createDataFrame(rows, "id long, text string, size long"), "size", "text", 8).collect()
    assert len(found) == len(rows)
    assert sorted((r.shard, r.slot) for r in found) == [(found[0].shard, i) for i in range(len(rows))] if rows else True


def covariance(x):
    x = x - x.mean(0)
    return x.T @ x / len(x)


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    # Far from zero, with deviations from 2 to 2000, so that squares of the raw values would lose all small components.
    x = np.floor(rng.normal(size=(4000, 6)) @ np.diag([2000, 500, 90, 30, 9, 2]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]).astype(int) + 10 ** 8
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<long>")
    model = whitening.fit_whitening(rows, "x", 8)
    values, vectors = np.linalg.eigh(covariance(x))
    expected = (x - x.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    white = rows.select("id", model.apply("x").alias("w"))
    got = np.array([r.w for r in white.orderBy("id").collect()])
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-6
    assert np.abs(model.explained - values[::-1] / values.sum()).max() < 1e-9
    assert whitening.identity_error(white, "w", model.n, 6) < 1e-9


def test_whitening_leaves_out_what_has_no_variance(spark):
    fit = lambda rows: whitening.fit_whitening(spark.createDataFrame([(r,) for r in rows], "x array<double>"), "x")
    assert fit([]) is None and fit([[1.0, 2.0]] * 5) is None and fit([[]]) is None
    # A constant dimension, one that doubles another, and a vector of another length.
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 300))
    model = fit([[x, 7.0, y, 2 * x] for x, y in zip(a.tolist(), b.tolist())] + [[1.0]])
    assert model.n == 300 and model.weights.shape == (4, 2)
    white = np.column_stack([a, 0 * a + 7, b, 2 * a])
    white = (white - white.mean(0)) @ model.weights
    assert np.abs(covariance(white) - np.eye(2)).max() < 1e-9
