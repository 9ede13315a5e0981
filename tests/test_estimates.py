"""Sketch-based reports stay within their stated error of the exact answers."""

import math

from importlib import resources

import duckdb
import pytest

from launchpulse import queries
from launchpulse.functions.urls import url_origin
from pyspark.sql import functions as F

SQL = resources.files("launchpulse.plans") / "sql"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_estimates(spark, root, folder):
    base = root / folder
    con = duckdb.connect()
    con.execute(f"CREATE VIEW post_polls AS SELECT * FROM '{base}/post_polls.parquet'")
    exact = {r[0]: r[1:] for r in con.execute((SQL / "approx_distinct_hunters.sql").read_text()).fetchall()}
    got = {r.day: (r.hunters, r.products) for r in queries.approx_distinct_hunters(spark, str(base)).collect()}
    assert set(got) == set(exact)
    for day, (h, p) in got.items():
        for est, true in ((h, exact[day][0]), (p, exact[day][1])):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_vote_quantiles_rank_error(spark, root, folder):
    base = str(root / folder)
    got = queries.approx_vote_quantiles(spark, base).collect()
    facts = queries.launches.launch_facts(queries.LandedTables(spark, base).post_polls)
    votes = {}
    for r in facts.where("votes_count IS NOT NULL").select("launch_day", "votes_count").collect():
        votes.setdefault(r.launch_day, []).append(r.votes_count)
    for r in got:
        vs = sorted(votes[r.launch_day])
        n = len(vs)
        assert r.products == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_origins_bounds(spark, root, folder):
    base = str(root / folder)
    red = queries.LandedTables(spark, base).redirects
    origins = red.select(url_origin(F.col("location")).alias("o")).where("o IS NOT NULL")
    n = origins.count()
    truth = {r.o: r["count"] for r in origins.groupBy("o").count().collect()}
    got = {r.origin: r.est_rows for r in queries.approx_top_origins(spark, base).collect()}
    assert {o for o, c in truth.items() if c >= 0.01 * n} <= set(got)
    assert all(truth[o] >= 0.005 * n and truth[o] <= got[o] <= truth[o] + 0.005 * n for o in got)
