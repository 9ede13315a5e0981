"""Keyed writes and the four jobs on small made-up inputs."""

import json

from pyspark.sql import functions as F

from launchpulse import schemas as S
from launchpulse.operators.keyed import insert_if_absent, keep_latest, update_from, upsert
from launchpulse.plans import ingest, matching, stakeholders
from launchpulse.plans.run import AlertRun
from launchpulse.session import new_run_dir
from launchpulse.sources.landed import LandedTables
from tests.builders import polls_df, post, table


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_keyed_helpers(spark):
    state = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "C")], "id bigint, v string")
    assert rows(insert_if_absent(state, batch, "id"), "id", "v") == [(1, "a"), (2, "b"), (3, "C")]
    assert rows(upsert(state, batch, "id"), "id", "v") == [(1, "a"), (2, "B"), (3, "C")]
    upd = spark.createDataFrame([(2, None), (9, "z")], "id bigint, v string")
    assert rows(update_from(state, upd, "id", ["v"]), "id", "v") == [(1, "a"), (2, None)]
    twice = insert_if_absent(insert_if_absent(state, batch, "id"), batch, "id")
    assert rows(twice, "id", "v") == rows(insert_if_absent(state, batch, "id"), "id", "v")


def test_keep_latest_ignores_late_copies(spark):
    s = spark.createDataFrame([(1, 80, 6)], "id bigint, votes bigint, seq bigint")
    late = spark.createDataFrame([(1, 90, 5)], "id bigint, votes bigint, seq bigint")
    assert rows(keep_latest(s, late, "id", ["seq"]), "id", "votes") == [(1, 80)]


def empty_ingest(spark):
    return ingest.IngestState(spark.createDataFrame([], S.PRODUCTS),
                              spark.createDataFrame([], S.PRODUCT_COUNTS),
                              spark.createDataFrame([], S.ID_LEDGER))


def test_first_write_wins_and_latest_counts(spark):
    polls = polls_df(spark, [(1, [post(5, 90, name="A")]), (2, [post(5, 80, name="B")]),
                             (3, None), (4, "{\"posts\": [{\"id\": 5, "), (5, "{}")])
    redirects = table(spark, "redirects", [])
    report = ingest.product_report(ingest.ingest(empty_ingest(spark), polls, redirects))
    assert rows(report, "id", "name", "votes_count", "url_attempted") == [(5, "A", 80, False)]


def test_ingest_in_batches_equals_one_batch_and_rerun_is_noop(spark):
    from datetime import datetime, timezone
    at = datetime(2024, 11, 6, tzinfo=timezone.utc)
    polls = polls_df(spark, [(1, [post(5, 10), post(6, 3)]), (2, [post(5, 20, name="X")]),
                             (3, [post(6, None), post(7, 1, redirect="https://launches.example/r/none")])])
    redirects = table(spark, "redirects", [
        ("https://launches.example/r/5", "HTTPS://Five.example:8443/x", at),
        ("https://launches.example/r/6", "/relative", at)])
    one = ingest.ingest(empty_ingest(spark), polls, redirects)
    first = ingest.ingest(empty_ingest(spark), polls.where("poll_seq <= 1"), redirects)
    second = ingest.ingest(first, polls.where("poll_seq > 1"), redirects)
    cols = ("id", "name", "product_url", "votes_count", "url_attempted")
    assert rows(ingest.product_report(one), *cols) == rows(ingest.product_report(second), *cols)
    assert rows(ingest.product_report(one), *cols) == [
        (5, "App", "https://five.example", 20, True), (6, "App", None, None, True),
        (7, "App", None, 1, False)]
    again = ingest.ingest(one, polls, redirects)
    assert rows(ingest.product_report(again), *cols) == rows(ingest.product_report(one), *cols)
    assert again.url_ledger.count() == 2


def landed_match(spark):
    prefix = "https://angel.example/"
    search = table(spark, "search_results", [
        ("https://a.example", None, json.dumps({"items": [{"link": prefix + "a/jobs"}, {"link": prefix + "a"}]})),
        ("https://b.example", None, json.dumps({"items": [{"link": prefix + "other"}, {"link": prefix + "b"}]})),
        ("https://c.example", None, json.dumps({"items": []})),
    ])
    slugs = table(spark, "slug_lookups", [("a", json.dumps({"id": 11})), ("other", json.dumps({"id": 12})),
                                          ("b", json.dumps({"id": 13}))])
    startups = table(spark, "startups", [
        (11, json.dumps({"id": 11, "company_url": "http://www.a.example/about"})),
        (12, json.dumps({"id": 12, "company_url": "https://elsewhere.example"})),
        (13, json.dumps({"id": 13, "company_url": "https://b.example"}))])
    products = spark.createDataFrame(
        [(1, "https://a.example", True), (2, "https://b.example", True), (3, "https://c.example", True),
         (4, "https://d.example", True), (5, None, True), (6, None, False)],
        "id bigint, product_url string, url_attempted boolean")
    return products, search, slugs, startups


def test_match_stages(spark):
    products, search, slugs, startups = landed_match(spark)
    stages = matching.product_stages(products, search, slugs, startups)
    assert rows(stages, "product_id", "stage", "al_company_id") == [
        (1, "matched", 11), (2, "domain_mismatch", None), (3, "no_results", None),
        (4, "search_pending", None), (5, "no_url", None), (6, "url_pending", None)]
    empty = matching.MatchState(spark.createDataFrame([], S.LINKS), spark.createDataFrame([], S.COMPANIES))
    state = matching.match(empty, products, search, slugs, startups)
    assert rows(state.links, "product_id", "al_company_id") == [(1, 11), (2, None), (3, None), (5, None)]
    assert rows(state.companies, "id") == [(11,)]
    again = matching.match(state, products, search, slugs, startups)
    assert again.links.count() == 4
    rec = matching.first_link_misses_recoverable(stages, search, slugs, startups)
    assert rows(rec, "product_id", "rank", "al_company_id") == [(2, 1, 13)]


def roles_inputs(spark):
    body = {"startup_roles": [
        {"id": 1, "role": "founder", "user": {"id": 100}},
        {"id": 2, "role": "advisor", "user": {"id": 101}},
        {"id": 3, "role": "employee", "user": {"id": 102}},
        {"id": 4, "role": "Founder", "user": {"id": 103}},
        {"id": 5, "role": "founder", "user": {"id": 0}},
        {"id": 6, "role": "founder"},
        {"id": 7, "role": "board_member", "user": {"id": 100}},
    ]}
    roles = table(spark, "startup_roles", [(10, json.dumps(body)), (10, json.dumps(body)), (20, "{}")])
    profiles = table(spark, "profiles", [
        (100, json.dumps({"id": 100, "twitter_url": "https://twitter.example/ann"})),
        (101, json.dumps({"id": 101, "twitter_url": "@bob"})),
        (103, json.dumps({"id": 103, "twitter_url": "x"}))])
    links = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, None)], S.LINKS)
    return roles, profiles, links


def test_stakeholders_keys_and_ledger(spark):
    roles, profiles, links = roles_inputs(spark)
    empty = stakeholders.StakeholderState(spark.createDataFrame([], S.STAKEHOLDERS),
                                          spark.createDataFrame([], S.ID_LEDGER))
    st = stakeholders.fetch_stakeholders(empty, links, roles, profiles)
    assert rows(st.stakeholders, "al_company_id", "user_id", "twitter_handle") == [
        (10, 100, "ann"), (10, 101, "@bob")]
    assert rows(st.ledger, "id") == [(10,), (20,)]
    literal = stakeholders.fetch_stakeholders(empty, links, roles, profiles, key="company")
    assert rows(literal.stakeholders, "al_company_id", "user_id") == [(10, 100)]
    second = stakeholders.fetch_stakeholders(st, links, roles, profiles)
    assert second.stakeholders.count() == 2 and second.ledger.count() == 2
    every_run = stakeholders.fetch_stakeholders(st, links, roles, profiles, mark_attempted=False)
    assert every_run.ledger.count() == 2 and every_run.stakeholders.count() == 2


def test_run_resumes_and_rerun_is_noop(spark, root):
    base = str(root / "sf0.001")
    landed = LandedTables(spark, base)
    first_dir = new_run_dir(spark, "test-run")
    run = AlertRun(spark, landed, first_dir)
    run.run_ingest()
    run.run_match()
    # A new process picking up the same run folder resumes after the committed steps.
    resumed = AlertRun(spark, landed, first_dir)
    assert resumed.done("ingest") and resumed.done("match") and not resumed.done("notify")
    outbox = resumed.run_all()
    full = AlertRun(spark, landed, new_run_dir(spark, "test-run")).run_all()
    cols = ("product_id", "user_id", "tier", "handle", "message", "send_offset_s")
    assert rows(outbox, *cols) == rows(full, *cols)
    rerun = AlertRun(spark, landed, new_run_dir(spark, "test-run"), previous=first_dir)
    assert rerun.run_all().count() == 0
    assert rerun.run_match().links.count() == resumed.run_match().links.count()
    assert (rerun.step("notify").read("notifications").count()
            == resumed.step("notify").read("notifications").count())
