"""Streams equal their batch versions, across micro-batches and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from launchpulse.plans import alerts, ingest
from launchpulse.sources.landed import LandedTables
from launchpulse.streaming.ingest_stream import run_ingest_stream
from launchpulse.streaming.milestones_stream import run_milestone_stream
from tests.builders import T0, polls_df, post, table
from tests.conftest import bag


def land_in_parts(polls, folder, parts):
    """Write the polls into ``folder`` as ``parts`` files in poll_seq order, one landing each."""
    seqs = sorted(r.poll_seq for r in polls.select("poll_seq").distinct().collect())
    cuts = [seqs[len(seqs) * i // parts] for i in range(1, parts)]
    edges = [None] + cuts + [None]
    paths = []
    for i in range(parts):
        part = polls
        if edges[i] is not None:
            part = part.where(F.col("poll_seq") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("poll_seq") < edges[i + 1])
        path = os.path.join(folder, f"landing-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_streams_equal_batch_with_restart(spark, root):
    base = str(root / "sf0.01")
    t = LandedTables(spark, base)
    work = tempfile.mkdtemp(prefix="lp-stream-", dir="/tmp")
    staged = land_in_parts(t.post_polls, os.path.join(work, "staged"), 3)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    glob = "*.parquet"

    def land(i):
        for f in os.listdir(staged[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged[i], f), os.path.join(landing, f"{i}-{f}"))

    land(0)
    land(1)
    run_ingest_stream(spark, landing, t.redirects, f"{work}/ingest-state", f"{work}/ingest-ck",
                      file_glob=glob, max_files_per_trigger=1)
    run_milestone_stream(spark, landing, t.notifications, f"{work}/alerts", f"{work}/alerts-ck",
                         file_glob=glob, max_files_per_trigger=1)
    # The streams stop; the last part lands; they restart from their checkpoints.
    land(2)
    state = run_ingest_stream(spark, landing, t.redirects, f"{work}/ingest-state", f"{work}/ingest-ck",
                              file_glob=glob, max_files_per_trigger=1)
    fired = run_milestone_stream(spark, landing, t.notifications, f"{work}/alerts", f"{work}/alerts-ck",
                                 file_glob=glob, max_files_per_trigger=1)
    assert len(os.listdir(f"{work}/alerts")) >= 3

    batch = ingest.product_report(ingest.ingest_all(spark, t.post_polls, t.redirects))
    assert bag(ingest.product_report(state).collect()) == bag(batch.collect())
    cols = ["product_id", "poll_seq", "tier", "votes_count"]
    assert bag(fired.select(*cols).collect()) == bag(
        alerts.replay(t.post_polls, t.notifications).select(*cols).collect())


def test_polls_landing_out_of_order_end_like_one_ingest(spark):
    work = tempfile.mkdtemp(prefix="lp-stream-", dir="/tmp")
    redirects = table(spark, "redirects", [("https://launches.example/r/1", "https://acme.example/", T0)])
    later = polls_df(spark, [(5, [post(1, 80, "New name"), post(2, 9)]), (6, "{}")])
    earlier = polls_df(spark, [(2, [post(1, 60, "Old name")]), (5, [post(1, 80, "New name"), post(2, 9)])])
    run = lambda: run_ingest_stream(spark, f"{work}/polls", redirects, f"{work}/state", f"{work}/ck")
    for polls in (later, earlier):
        polls.write.mode("append").parquet(f"{work}/polls")
        state = run()
    expected = ingest.ingest_all(spark, later.unionByName(earlier), redirects)
    for got in (state, run()):  # a run without new polls changes nothing
        assert bag(ingest.product_report(got).collect()) == bag(ingest.product_report(expected).collect())
    assert {(r.name, r.votes_count) for r in ingest.product_report(state).collect()} == {("Old name", 80), ("App", 9)}


def test_ingest_goes_on_from_what_was_merged(spark, tmp_path):
    redirects = table(spark, "redirects", [])
    landings = [polls_df(spark, [(seq, [post(1, 10 * seq, f"Name {seq}"), post(seq, 5)])]) for seq in (2, 3, 4)]
    for polls in landings:
        polls.coalesce(1).write.mode("append").parquet(str(tmp_path / "polls"))
        state = run_ingest_stream(spark, str(tmp_path / "polls"), redirects, str(tmp_path / "state"), str(tmp_path / "ck"))
        for merged in (tmp_path / "state" / "changes").glob("batch_id=*"):  # no longer needed
            merged.rename(tmp_path / f"set-aside-{merged.name}")
    got = {(r.id, r.name, r.votes_count) for r in ingest.product_report(state).collect()}
    assert got == {(1, "Name 2", 40), (2, "App", 5), (3, "App", 5), (4, "App", 5)}


def test_milestone_state_survives_restarts(spark, tmp_path):
    """One alert per tier, in poll order, whatever lands together; an alert at exactly 100 votes holds back tier 100."""
    ledger = table(spark, "notifications", [(2, 60), (2, None), (3, None), (4, 500)])
    landings = [[(2, [post(1, 40), post(2, 70), post(3, 51)]), (1, [post(1, 60), post(4, 300)])],
                [(3, [post(1, 70), post(2, 101), post(3, 100), post(5, 100)])],
                [(4, None), (5, "{}")],
                [(7, [post(1, 250), post(5, 150)]), (6, [post(1, 120), post(3, 130), post(5, 201)])]]
    run = lambda: run_milestone_stream(spark, str(tmp_path / "polls"), ledger, str(tmp_path / "alerts"), str(tmp_path / "ck"))
    for polls in landings:
        polls_df(spark, polls).coalesce(1).write.mode("append").parquet(str(tmp_path / "polls"))
        run()
    got = {(r.product_id, r.poll_seq, r.tier, r.votes_count) for r in run().collect()}
    assert got == {(1, 1, 50, 60), (1, 6, 100, 120), (1, 7, 200, 250), (2, 3, 100, 101), (3, 2, 50, 51), (3, 6, 100, 130),
                   (5, 3, 50, 100), (5, 6, 200, 201)}
