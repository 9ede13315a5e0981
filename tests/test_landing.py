"""What happens as data lands: tables of many files, new files, odd bodies, interrupted runs. All rows are made up."""

import json
import shutil

from pyspark.sql import functions as F

from launchpulse import queries
from launchpulse.config import DEFAULT_RULES
from launchpulse.functions.urls import company_domain, url_origin
from launchpulse.operators.sequence import global_positions
from launchpulse.plans import alerts, stakeholders
from launchpulse.plans.polls import classify_polls
from launchpulse.plans.run import AlertRun, RunOptions
from launchpulse.plans.state import StateDir
from launchpulse.session import new_run_dir
from launchpulse.sources.landed import LandedTables, poll_posts
from tests.builders import polls_df, post, table


def test_reports_follow_new_polls(spark, root, tmp_path):
    base = tmp_path / "landed"
    shutil.copytree(root / "sf0.001", base, ignore=shutil.ignore_patterns("post_polls*"))
    base.chmod(0o755)
    polls = spark.read.parquet(str(root / "sf0.001" / "post_polls.parquet"))
    path = str(base / "post_polls.parquet")
    products = lambda: queries.match_rate_by_day(spark, str(base)).agg(F.sum("products")).first()[0]
    polls.orderBy("poll_seq").limit(2).write.parquet(path)
    before = products()
    polls.write.mode("append").parquet(path)
    assert products() > before


def test_positions_of_many_messages_have_no_gap(spark):
    rows = spark.range(400_000).select((F.hash("id") % 5000).alias("p"), F.col("id").alias("u"), F.repeat(F.lit("text "), 20).alias("m"))
    numbered = global_positions(rows, ["p", "u"], 23)
    low, high, n = numbered.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert (low, high, n) == (1, 400_000, 400_000)


def test_one_rule_for_poll_bodies(spark):
    good = json.dumps({"posts": [post(1, 150), post(1, 60), post(2, 70)]})
    repeated = '{"posts": [], ' + json.dumps({"posts": [post(3, 10)]})[1:]
    polls = polls_df(spark, [(1, good), (2, repeated), (3, good + " trailing"), (4, good[:-9]), (5, good + "\n")])
    posts = {(r.poll_seq, r.id, r.votes_count) for r in poll_posts(polls).collect()}
    assert posts == {(1, 1, 150), (1, 2, 70), (2, 3, 10), (5, 1, 150), (5, 2, 70)}
    assert {r.poll_seq: r.reason for r in classify_polls(polls).collect()} == {
        1: None, 2: None, 3: "malformed", 4: "malformed", 5: None}
    fired = alerts.replay(polls, table(spark, "notifications", [])).collect()
    assert len({(r.product_id, r.poll_seq) for r in fired}) == len(fired)


def test_credentials_end_at_the_last_at_sign(spark):
    url = F.lit("https://u:p@ss@acme.example/x?mail=a@b")
    assert spark.range(1).select(url_origin(url), company_domain(url)).first()[:] == ("https://acme.example", "acme.example")


def test_a_run_after_an_unfinished_one_keeps_the_ledger(spark, root):
    landed = LandedTables(spark, str(root / "sf0.001"))
    first = AlertRun(spark, landed, new_run_dir(spark, "first"), options=RunOptions())
    first.run_ingest()
    second = AlertRun(spark, landed, new_run_dir(spark, "second"), previous=first.run_dir, options=RunOptions())
    assert second.starting_ledger().count() == landed.notifications.count() > 0


def test_people_whose_profile_lands_late_are_picked_up(spark):
    links = spark.createDataFrame([(1, 10), (2, 20)], "product_id bigint, al_company_id bigint")
    role = lambda user: json.dumps({"startup_roles": [
        {"id": user, "role": "founder", "created_at": "", "confirmed": True, "user": {"id": user, "name": "n", "type": "User"}}]})
    roles = table(spark, "startup_roles", [(10, role(1)), (20, role(2))])
    profile = lambda user: (user, json.dumps({"id": user, "name": "n", "bio": "", "twitter_url": f"https://twitter.example/h{user}"}))
    empty = stakeholders.StakeholderState.read(StateDir(spark, new_run_dir(spark, "none")))
    one = stakeholders.fetch_stakeholders(empty, links, roles, table(spark, "profiles", [profile(1)]), DEFAULT_RULES)
    assert [r.id for r in one.ledger.collect()] == [10]
    two = stakeholders.fetch_stakeholders(one, links, roles, table(spark, "profiles", [profile(1), profile(2)]), DEFAULT_RULES)
    assert {r.user_id for r in two.stakeholders.collect()} == {1, 2}
    assert {r.id for r in two.ledger.collect()} == {10, 20}


def test_text_after_the_json_value_makes_a_body_malformed(spark):
    good = '{"posts":[{"id":1}]}'
    bad = [good + "}", good + ' {"a":1}', good + ',{"a":1}', good + "]", good + "],[{}", good[:-1], "{'posts':[{'id':1}]}"]
    polls = polls_df(spark, list(enumerate([good + " \n", *bad, '[{"posts":[]}]', "3"])))
    assert [r.poll_seq for r in poll_posts(polls).collect()] == [0]
    found = {r.poll_seq: r.reason for r in classify_polls(polls).collect()}
    assert found == {0: None} | {i: "malformed" for i in range(1, 8)} | {8: "no_posts", 9: "no_posts"}
