"""Runs that continue from earlier ones, suggestions for unmatched launches and message texts. Built rows are made up."""

import hashlib
from types import SimpleNamespace

from pyspark.sql import functions as F

from launchpulse import queries
from launchpulse.config import DEFAULT_RULES
from launchpulse.functions.urls import site_host
from launchpulse.plans.ingest import ingest_all, ingest_changes, product_report
from launchpulse.plans.matching import site_match_suggestions
from launchpulse.plans.run import QUARANTINE, AlertRun
from launchpulse.session import new_run_dir
from launchpulse.sources.landed import LandedTables
from tests.builders import T0, polls_df, post, table
from tests.conftest import bag


def test_a_later_ingest_reads_only_new_polls(spark):
    polls = polls_df(spark, [(1, [post(1, 10), post(2, 5)]), (2, None), (3, [post(1, 12)]), (4, [post(3, 1), post(2, 5)])])
    redirects = table(spark, "redirects", [("https://launches.example/r/1", "https://one.example/x", T0),
                                           ("https://launches.example/r/2", "https://two.example/x", T0)])
    early = SimpleNamespace(post_polls=polls.where("poll_seq <= 2"), redirects=redirects.limit(1))
    late = SimpleNamespace(post_polls=polls, redirects=redirects)
    first = AlertRun(spark, early, new_run_dir(spark, "first"))
    second = AlertRun(spark, late, new_run_dir(spark, "second"), previous=first.run_dir)
    third = AlertRun(spark, late, new_run_dir(spark, "third"), previous=second.run_dir)
    before, after, again = first.run_ingest(), second.run_ingest(), third.run_ingest()
    changed = {r.id: (r.is_new, r.votes_count, r.product_url) for r in ingest_changes(before, after).collect()}
    assert changed == {1: (False, 12, "https://one.example"), 2: (False, 5, "https://two.example"), 3: (True, 1, None)}
    assert bag(product_report(after).collect()) == bag(product_report(ingest_all(spark, polls, redirects)).collect())
    assert ingest_changes(after, again).isEmpty()
    seen = third.new_polls(first.step("ingest"), third.step("probe"))
    assert {r.poll_seq for r in seen.collect()} == {3, 4}


def test_suggested_companies_equal_comparing_all_hosts(spark, root):
    base = str(root / "sf0.001")
    landed = LandedTables(spark, base)
    linked = {r.product_id for r in queries.match_job(spark, base).where("al_company_id IS NOT NULL").collect()}
    products = queries.ingest_job(spark, base)
    hosts = {r[0]: r[1] for r in products.select("id", site_host("product_url")).collect() if r[0] not in linked and r[1]}
    sites = {r[0]: r[1] for r in landed.startups.selectExpr(
        "startup_id", "get_json_object(body, '$.company_url') AS url", "get_json_object(body, '$.id') AS id")
        .where("cast(id AS bigint) <> 0").select("startup_id", site_host("url")).collect() if r[1]}
    relation = lambda a, b: "same" if a == b else "launch_below" if a.endswith("." + b) else "company_below" if b.endswith("." + a) else None
    expected = [(p, c, relation(h, s)) for p, h in hosts.items() for c, s in sites.items() if relation(h, s)]
    assert bag(queries.site_match_suggestions(spark, base).collect()) == bag(expected)


def test_related_sites(spark):
    urls = [(1, "https://app.acme.example"), (2, "http://www.acme.example"), (3, "https://myacme.example"), (4, "https://example"), (5, None)]
    products = spark.createDataFrame(urls, "id bigint, product_url string")
    links = spark.createDataFrame([(1, None)], "product_id bigint, al_company_id bigint")
    bodies = {7: " u:p@ss@ACME.example:80/x ", 8: "https://beta.app.acme.example?q", 9: "example", 10: None}
    startups = table(spark, "startups", [(i, '{"id": %d, "company_url": %s}' % (i, f'"{u}"' if u else "null")) for i, u in bodies.items()])
    got = {tuple(r) for r in site_match_suggestions(products, links, startups).collect()}
    assert got == {(1, 7, "launch_below"), (1, 8, "company_below"), (2, 7, "same"), (2, 8, "company_below")}


def test_messages_follow_the_templates(spark, root):
    base = str(root / "sf0.01")
    short = {r.redirect_url: r.short_url for r in LandedTables(spark, base).short_links.collect()}
    products = {r.id: r for r in queries.ingest_job(spark, base).collect()}
    rows = queries.notify_outbox_messages(spark, base).collect()
    assert rows
    for r in rows:
        choices = DEFAULT_RULES.templates[r.tier]
        choice = choices[int(hashlib.md5(f"{r.product_id}:{r.tier}:{r.handle}".encode()).hexdigest()[:8], 16) % len(choices)]
        product = products[r.product_id]
        assert r.message == choice.format(handle=r.handle, name=product.name or "", url=short[product.redirect_url])


def test_an_ingest_reads_each_poll_body_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(body):
        read.add(1)
        return body

    polls = polls_df(spark, [(1, [post(1, 10), {"name": "no id"}, post(2, 3)]), (2, None), (3, "{"), (4, []), (5, [post(1, 12)])])
    landed = SimpleNamespace(post_polls=polls.withColumn("body", F.udf(counted)("body")), redirects=table(spark, "redirects", []))
    run = AlertRun(spark, landed, new_run_dir(spark, "once"))
    assert {(r.id, r.votes_count) for r in product_report(run.run_ingest()).collect()} == {(1, 12), (2, 3)}
    aside = run.step("ingest").read("poll_quarantine", QUARANTINE).select("poll_seq", "reason", "n_bad").collect()
    assert {tuple(r) for r in aside} == {(1, "post_without_id", 1), (2, "null_body", None), (3, "malformed", None), (4, "no_posts", None)}
    assert read.value == 5
