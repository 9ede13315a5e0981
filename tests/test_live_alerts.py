"""Live alerts across restarts, and the notify job after them. All rows are made up."""

from datetime import timedelta
from types import SimpleNamespace

from launchpulse.plans import alerts
from launchpulse.plans.run import AlertRun, RunOptions
from launchpulse.streaming.live_alerts import read_parts, run_live_alerts
from tests.builders import T0, polls_df, post, table


def test_live_alerts_survive_restarts_and_reach_the_ledger(spark, tmp_path):
    old = T0 - timedelta(days=1)
    polls = [polls_df(spark, [(1, [post(1, 60), post(2, 300, created=old), post(3, 40)])]),
             polls_df(spark, [(2, [post(1, 70, created=old), post(3, 120), post(4, 90)])]),
             polls_df(spark, [(3, [post(1, 130), post(3, 130), post(5, 70)])])]
    ledger = table(spark, "notifications", [(4, 50)])
    links = spark.createDataFrame([(i, 9) for i in range(1, 5)], "product_id bigint, al_company_id bigint")
    people = spark.createDataFrame([(9, 7, "ann"), (9, 8, None)], "al_company_id bigint, user_id bigint, twitter_handle string")
    shorts = table(spark, "short_links", [(f"https://launches.example/r/{i}", f"https://s.example/{i}") for i in (1, 2, 3, 4, 5)])
    for part in polls:  # the stream stops after each landing and starts again
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "polls"))
        outbox = run_live_alerts(spark, str(tmp_path / "polls"), ledger, links, people, shorts,
                                 str(tmp_path / "state"), str(tmp_path / "checkpoint"))
    got = {(r.product_id, r.poll_seq, r.tier, r.handle, r.short_url) for r in outbox.collect()}
    assert got == {(1, 1, 50, "ann", "https://s.example/1"), (1, 3, 100, "ann", "https://s.example/1"),
                   (3, 2, 100, "ann", "https://s.example/3")}
    sent = ledger.unionByName(read_parts(spark, str(tmp_path / "state"), "notifications"))
    assert {r.product_id for r in sent.collect()} == {1, 3, 4, 5}
    products = spark.createDataFrame([(i, "n", T0, "r", v) for i, v in ((1, 130), (3, 130), (5, 70))],
                                     "id bigint, name string, created_at timestamp, redirect_url string, votes_count bigint")
    assert alerts.due_milestones(products, sent).isEmpty()


def test_scheduled_and_live_runs_share_one_ledger(spark, tmp_path):
    """A notify run, live alerts and another notify run, between which votes rise: each milestone is told once."""
    old = T0 - timedelta(minutes=30)
    landed = lambda polls: SimpleNamespace(
        post_polls=polls_df(spark, polls), redirects=table(spark, "redirects", []), search_results=table(spark, "search_results", []),
        slug_lookups=table(spark, "slug_lookups", []), startups=table(spark, "startups", []), startup_roles=table(spark, "startup_roles", []),
        profiles=table(spark, "profiles", []), short_links=table(spark, "short_links", []), notifications=table(spark, "notifications", [(9, 60)]))
    early = [(1, [post(1, 60), post(2, 20, created=old)])]
    between = [(2, [post(1, 70), post(2, 120, created=T0), post(3, 55)])]
    late = [(3, [post(1, 130), post(2, 130), post(3, 90), post(4, 51)])]
    options = RunOptions(as_of=T0 + timedelta(hours=1))
    first = AlertRun(spark, landed(early), str(tmp_path / "first"), options=options)
    first.run_all()
    polls_df(spark, between).write.parquet(str(tmp_path / "polls"))
    none = first.run_match().links, first.run_stakeholders().stakeholders, table(spark, "short_links", [])
    run_live_alerts(spark, str(tmp_path / "polls"), first.ledger(), *none, str(tmp_path / "state"), str(tmp_path / "checkpoint"), known=first.products())
    live = read_parts(spark, str(tmp_path / "state"), "notifications")
    assert {tuple(r) for r in live.collect()} == {(2, 120), (3, 55)}
    assert read_parts(spark, str(tmp_path / "state"), "launches").where("product_id = 2").first().created_at.minute == old.minute
    second = AlertRun(spark, landed(early + between + late), str(tmp_path / "second"), previous=first.run_dir, ledger=live, options=options)
    second.run_all()
    assert {tuple(r) for r in second.ledger().collect()} == {(9, 60), (1, 60), (2, 120), (3, 55), (1, 130), (4, 51)}
    new = alerts.recorded_alerts(first.ledger().unionByName(live), second.ledger(), second.run_notify())
    assert {tuple(r) for r in new.select("product_id", "tier", "votes_count", "messages").collect()} == {(1, 100, 130, 0), (4, 50, 51, 0)}
