"""Milestone alerts: daily reports, the due gate, the outbox and replay.

A launch is past a milestone when its votes are strictly above it; only the
highest milestone passed (its *tier*) counts. The notification ledger records
the vote count at which each alert was sent, and an alert is due when the
tier is above the largest recorded count. The ledger stores vote counts but
is compared with tiers, so an alert sent at exactly 100 votes (tier 50)
also holds back tier 100.

:func:`notify` renders one message per due launch and stakeholder handle into
the outbox and appends the due launches to the ledger, whether or not a
message could be sent, so a second run on the same state emits nothing.

:func:`replay` computes which alerts checking after every poll would have
fired. Once an alert fires, the state becomes that poll's vote count, which
is above its tier, and the state only grows. So only the first poll of each
(product, tier) can fire, and folding those at most three candidates per
product in poll order gives the exact sequence.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchpulse.config import DEFAULT_AS_OF, DEFAULT_RULES, AlertRules
from launchpulse.functions.milestones import milestone_tier, render_message, template_index
from launchpulse.functions.timecols import local_day_start
from launchpulse.operators.keyed import append_new_pairs
from launchpulse.operators.sequence import global_positions
from launchpulse.sources.landed import poll_posts

REPORT_COLUMNS = ["id", "name", "created_at", "votes_count", "comments_count", "notified_votes"]


def created_after(products: DataFrame, as_of: datetime = DEFAULT_AS_OF, days_back: int = 0,
                  rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Products created strictly after local midnight ``days_back`` days before ``as_of``'s day.

    The cutoff is a literal instant, so it reaches the scan of a stored table
    as a pushed filter. There is no upper bound.
    """
    cutoff = local_day_start(as_of, rules.local_tz, days_back)
    return products.where(F.col("created_at") > F.lit(cutoff))


def notified_levels(ledger: DataFrame) -> DataFrame:
    """Distinct (product_id, num_votes) pairs of the ledger; a NULL count is a value."""
    return ledger.select("product_id", "num_votes").distinct()


def notified_high_water(ledger: DataFrame) -> DataFrame:
    """Largest notified vote count per product (NULL counts ignored)."""
    return ledger.groupBy("product_id").agg(F.max("num_votes").alias("notified"))


def daily_report(products: DataFrame, ledger: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                 days_back: int = 0, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Products of the day with counts and one row per distinct past notified count.

    A product without any ledger row appears once with NULL ``notified_votes``.
    ``products`` is the product report of the ingest job.
    """
    levels = notified_levels(ledger).withColumnRenamed("num_votes", "notified_votes")
    today = created_after(products, as_of, days_back, rules)
    joined = today.join(levels, today["id"] == levels["product_id"], "left")
    return joined.select(*REPORT_COLUMNS)


def due_milestones(products: DataFrame, ledger: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   rules: AlertRules = DEFAULT_RULES, history: str = "max") -> DataFrame:
    """Products of the day whose tier is above what was already notified.

    ``history='max'`` compares with the largest notified count (one row per
    due product). ``history='each'`` runs the gate once per distinct past
    count, so a product can be due several times.
    Columns: ``id, name, redirect_url, votes_count, notified_votes, tier``.
    """
    today = created_after(products, as_of, 0, rules)
    if history == "max":
        high = notified_high_water(ledger).withColumnRenamed("notified", "notified_votes")
        rows = today.join(high, today["id"] == high["product_id"], "left")
    elif history == "each":
        levels = notified_levels(ledger).withColumnRenamed("num_votes", "notified_votes")
        rows = today.join(levels, today["id"] == levels["product_id"], "left")
    else:
        raise ValueError("history must be 'max' or 'each'")
    tier = milestone_tier(F.col("votes_count"), rules.thresholds)
    return (rows.withColumn("tier", tier)
            .where(F.col("tier") > F.coalesce(F.col("notified_votes"), F.lit(0)))
            .select("id", "name", "redirect_url", "votes_count", "notified_votes", "tier"))


def usable_recipients(links: DataFrame, stakeholders: DataFrame) -> DataFrame:
    """``(product_id, user_id, handle)`` for every link row and stakeholder with a handle.

    Link rows are not de-duplicated: a product linked twice to a company
    reaches each of its people twice.
    """
    people = stakeholders.where(F.col("twitter_handle").isNotNull() & (F.col("twitter_handle") != ""))
    return (links.where(F.col("al_company_id").isNotNull())
            .join(people, "al_company_id")
            .select("product_id", "user_id", F.col("twitter_handle").alias("handle")))


def outbox_messages(due: DataFrame, links: DataFrame, stakeholders: DataFrame,
                    short_links: DataFrame, rules: AlertRules = DEFAULT_RULES,
                    parts: int | None = None) -> DataFrame:
    """One message per due product and recipient handle, with its send offset.

    Needs a short link; ``send_offset_s`` is the send interval times the
    message's 1-based position in (product_id, handle, user_id) order. The
    numbering uses ``parts`` range partitions (default: the session's shuffle
    partitions).
    """
    if parts is None:
        parts = int(due.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shorts = short_links.where(F.col("short_url").isNotNull())
    due_links = links.join(due.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    rec = usable_recipients(due_links, stakeholders)
    rows = (due.join(shorts, "redirect_url")
            .join(rec, due["id"] == rec["product_id"]))
    n = F.coalesce(*[F.when(F.col("tier") == t, len(choices)) for t, choices in rules.templates.items()])
    idx = template_index(F.col("product_id"), F.col("tier"), F.col("handle"), n)
    msg = render_message(rules.templates, F.col("tier"), idx, F.col("handle"),
                         F.col("name"), F.col("short_url"))
    msgs = rows.select("product_id", "user_id", "tier", "votes_count", "handle",
                       msg.alias("message"))
    numbered = global_positions(msgs, ["product_id", "handle", "user_id"], parts)
    return numbered.select(
        "product_id", "user_id", "tier", "votes_count", "handle", "message",
        (F.col("position") * F.lit(rules.send_interval_s)).cast("bigint").alias("send_offset_s"))


def record_alerts(ledger: DataFrame, due: DataFrame) -> DataFrame:
    """The ledger with (product, current votes) of every due product appended once."""
    sent = due.select(F.col("id").alias("product_id"), F.col("votes_count").alias("num_votes"))
    return append_new_pairs(ledger, sent, ["product_id", "num_votes"])


def recorded_alerts(before: DataFrame, after: DataFrame, outbox: DataFrame,
                    rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Alerts that a ledger gained between two states, each with the number of its messages in ``outbox``."""
    new = (notified_levels(after).where("num_votes IS NOT NULL").join(notified_levels(before), ["product_id", "num_votes"], "left_anti")
           .select("product_id", milestone_tier(F.col("num_votes"), rules.thresholds).alias("tier"), F.col("num_votes").alias("votes_count")))
    sent = outbox.groupBy("product_id", "tier").agg(F.count("*").alias("messages"))
    return new.join(sent, ["product_id", "tier"], "left").na.fill(0, ["messages"])


def silent_alerts(due: DataFrame, links: DataFrame, stakeholders: DataFrame,
                  short_links: DataFrame) -> DataFrame:
    """Due products that get no message, with the first reason that applies."""
    linked = (links.where(F.col("al_company_id").isNotNull())
              .select(F.col("product_id").alias("id"), F.lit(True).alias("_linked")).distinct())
    people = stakeholders.where(F.col("twitter_handle") != "").select("al_company_id")
    reached = (links.join(people, "al_company_id", "left_semi")
               .select(F.col("product_id").alias("id"), F.lit(True).alias("_reached")).distinct())
    shorts = (short_links.where(F.col("short_url").isNotNull())
              .select("redirect_url", F.lit(True).alias("_short")).distinct())
    flagged = (due.join(linked, "id", "left").join(reached, "id", "left")
               .join(shorts, "redirect_url", "left"))
    reason = (F.when(F.col("_linked").isNull(), "no_company")
              .when(F.col("_reached").isNull(), "no_recipients")
              .when(F.col("_short").isNull(), "no_short_link"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.col("id").alias("product_id"), "tier", "votes_count", "reason"))


# ---- replay ---------------------------------------------------------------
_CAND = T.StructType([
    T.StructField("poll_seq", T.LongType()), T.StructField("tier", T.LongType()),
    T.StructField("votes_count", T.LongType()), T.StructField("polled_at", T.TimestampType()),
])


def first_tier_polls(polls: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Per product, the first listing at each tier, as :func:`first_tiers` gives it."""
    return first_tiers(poll_posts(polls), rules)


def first_tiers(posts: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """``(product_id, cands)``: an array of at most one struct per threshold, sorted by poll."""
    posts = posts.withColumn("tier", milestone_tier(F.col("votes_count"), rules.thresholds))
    posts = posts.where(F.col("tier").isNotNull())
    key = F.struct("poll_seq", "pos")
    cand = F.struct("poll_seq", "tier", "votes_count", "polled_at")
    firsts = [F.min_by(cand, F.when(F.col("tier") == F.lit(t), key)).alias(f"c{t}")
              for t in rules.thresholds]
    agg = posts.groupBy(F.col("id").alias("product_id")).agg(*firsts)
    arr = F.array(*[F.col(f"c{t}") for t in rules.thresholds])
    return agg.select("product_id", F.array_sort(F.filter(arr, lambda c: c.isNotNull())).alias("cands"))


def fire(cands: DataFrame, seeds: DataFrame) -> DataFrame:
    """Fold each product's candidates from its seed; one row per fired alert.

    ``seeds`` holds ``(product_id, seed)``, the last alerted vote count.
    Output: ``product_id, poll_seq, tier, votes_count, polled_at``.
    """
    joined = cands.join(seeds, "product_id", "left").withColumn(
        "seed", F.coalesce(F.col("seed"), F.lit(0)).cast("bigint"))
    empty = F.filter(F.col("cands"), lambda c: F.lit(False))
    init = F.struct(F.col("seed").alias("s"), empty.alias("fired"))
    folded = F.aggregate(
        "cands", init,
        lambda acc, c: F.when(c["tier"] > acc["s"],
                              F.struct(c["votes_count"].alias("s"),
                                       F.array_append(acc["fired"], c).alias("fired")))
        .otherwise(acc))
    return (joined.select("product_id", F.explode(folded["fired"]).alias("a"))
            .select("product_id", "a.poll_seq", "a.tier", "a.votes_count", "a.polled_at"))


def ledger_seeds(ledger: DataFrame) -> DataFrame:
    return notified_high_water(ledger).select("product_id", F.col("notified").alias("seed"))


def replay(polls: DataFrame, ledger: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Alerts that checking after every poll would have fired, over the whole history."""
    return fire(first_tier_polls(polls, rules), ledger_seeds(ledger))
