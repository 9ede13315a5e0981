"""Named queries over a folder of landed tables.

Each function takes ``(spark, base)``: a session and the folder that holds the
landed tables (``post_polls.parquet``, ``redirects.parquet``, ...), and returns
a DataFrame. The four jobs and the scheduled run commit their state under the
session's checkpoint folder and return what they committed; reports on the jobs'
results read what the jobs committed, and run them first where that is missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.plans import (alerts, audits, bursts, estimates, forecast, ingest, integrity, keys, launches, matching,
                               messaging, payloads, polls, signups)
from launchpulse.plans.derived import Derived
from launchpulse.plans.observations import product_facts
from launchpulse.plans.run import AlertRun
from launchpulse.schemas import LANDED
from launchpulse.session import new_run_dir
from launchpulse.sources.landed import LandedTables
from launchpulse.sources.signup_log import append_signups, log_entries, read_signup_log
from launchpulse.streaming.ingest_stream import run_ingest_stream
from launchpulse.streaming.live_alerts import run_live_alerts
from launchpulse.streaming.milestones_stream import run_milestone_stream


def _run(spark: SparkSession, base: str, label: str, own_steps=None) -> AlertRun:
    """A fresh run; with ``own_steps``, earlier steps come from the shared committed run."""
    landed = LandedTables(spark, base)
    if own_steps is None:
        return AlertRun(spark, landed, new_run_dir(spark, label))
    shared = Derived(spark, base).run
    return AlertRun(spark, landed, new_run_dir(spark, label), upstream=shared, own_steps=own_steps)


# ---- jobs ------------------------------------------------------------------
def ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Every landed poll ingested into empty state, redirects resolved; the product table."""
    return ingest.product_report(_run(spark, base, "ingest").run_ingest())


def match_job(spark: SparkSession, base: str) -> DataFrame:
    """Link every ingested product to a company, from empty link state; the link table."""
    return _run(spark, base, "match", ("match",)).run_match().links


def stakeholder_job(spark: SparkSession, base: str) -> DataFrame:
    """Fetch every linked company's stakeholders, from empty stakeholder state."""
    people_state = _run(spark, base, "stakeholders", ("stakeholders",)).run_stakeholders()
    return people_state.stakeholders.select("al_company_id", "user_id", "twitter_handle")


def notify_job(spark: SparkSession, base: str) -> DataFrame:
    """The outbox of a notify run on the committed state of the three earlier jobs."""
    return _run(spark, base, "notify", ("notify",)).run_notify()


def notify_outbox_messages(spark: SparkSession, base: str) -> DataFrame:
    """The text that each stakeholder receives from the notify job."""
    return Derived(spark, base).outbox.select("product_id", "user_id", "tier", "handle", "message")


def fewest_recipients(spark: SparkSession, base: str) -> DataFrame:
    """A short list of people who together can be told about every launch in the outbox."""
    return messaging.fewest_recipients(Derived(spark, base).outbox)


def paced_outbox(spark: SparkSession, base: str) -> DataFrame:
    """The notify job's messages at times that leave an hour between two to the same handle."""
    return messaging.paced_outbox(Derived(spark, base).outbox).select("product_id", "user_id", "handle", "planned_offset_s")


def launch_alert_run(spark: SparkSession, base: str) -> DataFrame:
    """One scheduled run of all four jobs from empty state and the landed ledger."""
    return _run(spark, base, "run").run_all()


# ---- daily reports and alerts ----------------------------------------------
def todays_report(spark: SparkSession, base: str) -> DataFrame:
    d = Derived(spark, base)
    return alerts.daily_report(d.products, d.landed.notifications, d.as_of, 0, d.rules)


def products_since_yesterday(spark: SparkSession, base: str) -> DataFrame:
    d = Derived(spark, base)
    return alerts.daily_report(d.products, d.landed.notifications, d.as_of, 1, d.rules)


def due_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Today's products past a milestone above their largest notified count."""
    d = Derived(spark, base)
    return d.due.select(F.col("id").alias("product_id"), "name", "votes_count", "tier")


def due_milestones_each(spark: SparkSession, base: str) -> DataFrame:
    d = Derived(spark, base)
    due = alerts.due_milestones(d.products, d.landed.notifications, d.as_of, d.rules, "each")
    return due.select("id", "notified_votes", "votes_count", "tier")


def notified_levels(spark: SparkSession, base: str) -> DataFrame:
    return alerts.notified_levels(LandedTables(spark, base).notifications)


def replay_milestones(spark: SparkSession, base: str) -> DataFrame:
    t = LandedTables(spark, base)
    return alerts.replay(t.post_polls, t.notifications).drop("polled_at")


def alert_volume_by_day(spark: SparkSession, base: str) -> DataFrame:
    from launchpulse.functions.timecols import local_date
    from launchpulse.config import DEFAULT_RULES
    t = LandedTables(spark, base)
    fired = alerts.replay(t.post_polls, t.notifications)
    day = local_date(F.col("polled_at"), DEFAULT_RULES.local_tz)
    return fired.groupBy(day.alias("alert_day"), "tier").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("product_id").alias("products"))


def silent_alerts(spark: SparkSession, base: str) -> DataFrame:
    d = Derived(spark, base)
    return alerts.silent_alerts(d.due, d.links, d.stakeholders, d.landed.short_links)


def duplicate_messages(spark: SparkSession, base: str) -> DataFrame:
    d = Derived(spark, base)
    return (d.outbox.groupBy("product_id", "handle")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("user_id").alias("people"))
            .where(F.col("copies") > 1))


# ---- URLs and matching -----------------------------------------------------
def pending_url_resolution(spark: SparkSession, base: str) -> DataFrame:
    t = LandedTables(spark, base)
    return audits.pending_url_resolution(product_facts(t.post_polls), t.redirects)


def fetch_queue(spark: SparkSession, base: str) -> DataFrame:
    """All lookups that the jobs still wait for, with the launches each holds up."""
    d = Derived(spark, base)
    return audits.fetch_queue(d.products, d.links, d.landed, d.rules)


def unresolved_urls(spark: SparkSession, base: str) -> DataFrame:
    d = Derived(spark, base)
    return audits.unresolved_urls(d.products, d.landed.redirects)


def url_resolution_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return audits.url_resolution_outcomes(LandedTables(spark, base).redirects)


def origin_skew(spark: SparkSession, base: str) -> DataFrame:
    return audits.origin_skew(Derived(spark, base).products)


def company_domain_index(spark: SparkSession, base: str) -> DataFrame:
    return audits.company_domain_index(LandedTables(spark, base).startups)


def company_match_funnel(spark: SparkSession, base: str) -> DataFrame:
    return audits.company_match_funnel(Derived(spark, base).stages)


def match_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    d = Derived(spark, base)
    return audits.match_rate_by_day(d.products, d.links, d.rules)


def recoverable_matches(spark: SparkSession, base: str) -> DataFrame:
    d = Derived(spark, base)
    t = d.landed
    return matching.first_link_misses_recoverable(d.stages, t.search_results, t.slug_lookups,
                                                  t.startups, d.rules)


def site_match_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Companies on the same or a related site for launches that matching left without one."""
    d = Derived(spark, base)
    return matching.site_match_suggestions(d.products, d.links, d.landed.startups)


def company_name_matches(spark: SparkSession, base: str) -> DataFrame:
    """Companies with a similar name for launches that matching left without one."""
    d = Derived(spark, base)
    return matching.company_name_matches(d.products, d.links, d.landed.startups)


def company_launch_summary(spark: SparkSession, base: str) -> DataFrame:
    d = Derived(spark, base)
    return audits.company_launch_summary(d.products, d.links, d.rules)


# ---- feed health -------------------------------------------------------------
def duplicate_polls(spark: SparkSession, base: str) -> DataFrame:
    return polls.duplicate_polls(LandedTables(spark, base).post_polls)


def poll_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return polls.quarantined_polls(LandedTables(spark, base).post_polls)


def late_polls(spark: SparkSession, base: str) -> DataFrame:
    return polls.late_polls(LandedTables(spark, base).post_polls)


def feed_day_coverage(spark: SparkSession, base: str) -> DataFrame:
    return polls.feed_day_coverage(LandedTables(spark, base).post_polls)


def poll_gaps(spark: SparkSession, base: str) -> DataFrame:
    return polls.poll_gaps(LandedTables(spark, base).post_polls)


def vote_bursts(spark: SparkSession, base: str) -> DataFrame:
    """When each launch took off and when its rush of votes ended."""
    return bursts.vote_bursts(LandedTables(spark, base).post_polls)


# ---- launches ----------------------------------------------------------------
def daily_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return launches.daily_leaderboard(LandedTables(spark, base).post_polls)


def daily_launch_stats(spark: SparkSession, base: str) -> DataFrame:
    return launches.daily_launch_stats(LandedTables(spark, base).post_polls)


def hunter_activity(spark: SparkSession, base: str) -> DataFrame:
    return launches.hunter_activity(LandedTables(spark, base).post_polls)


def launch_time_profile(spark: SparkSession, base: str) -> DataFrame:
    return launches.launch_time_profile(LandedTables(spark, base).post_polls)


# ---- estimates -----------------------------------------------------------------
def approx_distinct_hunters(spark: SparkSession, base: str) -> DataFrame:
    return estimates.approx_distinct_hunters(LandedTables(spark, base).post_polls)


def approx_vote_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return estimates.approx_vote_quantiles(LandedTables(spark, base).post_polls)


def approx_top_origins(spark: SparkSession, base: str) -> DataFrame:
    return estimates.approx_top_origins(LandedTables(spark, base).redirects)


# ---- signups and integrity -------------------------------------------------------
def signup_log(spark: SparkSession, base: str) -> DataFrame:
    """Append the submitted signups to a fresh log and read it back."""
    path = os.path.join(new_run_dir(spark, "signups"), "signup_log")
    append_signups(LandedTables(spark, base).signups, path)
    return read_signup_log(spark, path)


def signup_contacts(spark: SparkSession, base: str) -> DataFrame:
    return signups.clean_contacts(log_entries(LandedTables(spark, base).signups))


def key_violations(spark: SparkSession, base: str) -> DataFrame:
    return integrity.key_violations(LandedTables(spark, base))


def candidate_keys(spark: SparkSession, base: str) -> DataFrame:
    """The smallest sets of columns that identify a row in each landed table."""
    landed = LandedTables(spark, base)
    return keys.candidate_keys(spark, {name: getattr(landed, name) for name in LANDED})


def payload_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every field of the landed JSON bodies with its kinds and counts."""
    return payloads.payload_profile(LandedTables(spark, base))


# ---- streams -----------------------------------------------------------------------
def _polls_path(base: str) -> str:
    """The poll table as a pattern, by which a stream reads a file as well as a folder of files."""
    return os.path.join(base, "post_polls.parque[t]")


def stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the landed polls as a stream; the product state after the last micro-batch."""
    run = new_run_dir(spark, "stream-ingest")
    state = run_ingest_stream(spark, _polls_path(base), LandedTables(spark, base).redirects,
                              os.path.join(run, "state"), os.path.join(run, "checkpoint"))
    return ingest.product_report(state)


def stream_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Alerts fired by the stateful alert stream over the landed polls."""
    run = new_run_dir(spark, "stream-alerts")
    fired = run_milestone_stream(spark, _polls_path(base), LandedTables(spark, base).notifications,
                                 os.path.join(run, "alerts"), os.path.join(run, "checkpoint"))
    return fired.select("product_id", "poll_seq", "tier", "votes_count")


def stream_alert_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Messages about today's launches, sent as polls land; each alert enters the run's notification ledger."""
    d, run = Derived(spark, base), new_run_dir(spark, "live-alerts")
    return run_live_alerts(spark, _polls_path(base), d.landed.notifications, d.links, d.stakeholders, d.landed.short_links,
                           os.path.join(run, "state"), os.path.join(run, "checkpoint"))


def milestone_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each launch from November on passes 100 votes, from its first two hours."""
    return forecast.milestone_forecast(LandedTables(spark, base).post_polls)
