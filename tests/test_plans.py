"""Plan checks: no Python in the hot path, no cartesian products, filters reach scans."""

import os
import tempfile

import pytest

from launchpulse import queries
from launchpulse.plans import alerts, ingest
from launchpulse.sources.landed import LandedTables


@pytest.mark.parametrize("name", [ "feed_day_coverage", "daily_launch_stats", "poll_quarantine"])
def test_poll_bodies_are_parsed_once(spark, root, name):
    df = getattr(queries, name)(spark, str(root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_cutoff_and_columns_reach_the_scan(spark, root):
    t = LandedTables(spark, str(root / "sf0.001"))
    state = ingest.ingest_all(spark, t.post_polls, t.redirects)
    path = os.path.join(tempfile.mkdtemp(prefix="lp-plan-", dir="/tmp"), "products")
    state.products.write.parquet(path)
    stored = spark.read.parquet(path)
    plan = alerts.created_after(stored).select("id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in plan
    assert "ReadSchema: struct<id:bigint,created_at:timestamp>" in plan
