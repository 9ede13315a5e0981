"""Audits of URL resolution and company matching.

These reports size where launches are lost between the feed and a company
match: redirects without a usable origin, origins shared by many launches,
companies sharing a site, and the stage at which matching stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchpulse.config import DEFAULT_RULES, AlertRules
from launchpulse.functions.timecols import local_date
from launchpulse.functions.urls import SCHEME_RE, company_domain, has_scheme
from launchpulse.operators.keyed import pending
from launchpulse.plans.matching import origin_decisions
from launchpulse.plans.stakeholders import kept_roles
from launchpulse.sources.landed import LandedTables, company_docs, redirect_locations

_BLANK_RE = r"^\s*$"


def unresolved_urls(products: DataFrame, redirects: DataFrame) -> DataFrame:
    """Resolved products without a usable origin, with the location used and why."""
    lost = products.where(F.col("url_attempted") & F.col("product_url").isNull())
    located = lost.join(redirect_locations(redirects), "redirect_url", "left")
    loc = F.col("location")
    cause = (F.when(loc.isNull(), "null")
             .when(loc.rlike(_BLANK_RE), "empty")
             .otherwise("relative"))
    return located.select("id", "location", cause.alias("cause"))


def url_resolution_outcomes(redirects: DataFrame) -> DataFrame:
    """Count landed redirect responses by what their location yields."""
    loc = F.col("location")
    authority = F.regexp_extract(loc, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    host_port = F.regexp_replace(authority, r"^.*@", "")
    host = F.lower(F.regexp_replace(host_port, r":[0-9]+$", ""))
    labels = F.size(F.split(host, r"\."))
    outcome = (F.when(loc.isNull(), "null")
               .when(loc.rlike(_BLANK_RE), "empty")
               .when(~loc.rlike(SCHEME_RE), "relative")
               .when(F.instr(authority, "@") > 0, "credentials")
               .when(host_port.rlike(r":[0-9]+$"), "port")
               .when((labels >= 3) & (F.split(host, r"\.")[0] != "www"), "subdomain")
               .otherwise("plain"))
    return redirects.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def origin_skew(products: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` origins with the most products and their share of resolved products."""
    resolved = products.where(F.col("product_url").isNotNull())
    # The product report has one row per product id, so a row count is a product count.
    per_origin = resolved.groupBy(F.col("product_url").alias("origin")).agg(
        F.count(F.lit(1)).alias("products"))
    leaders = per_origin.orderBy(F.desc("products"), F.asc("origin")).limit(top)
    # The denominator is one number, aggregated on the executors and read as a literal.
    total = resolved.agg(F.count(F.lit(1))).first()[0]
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("products"), F.asc("origin"))))
    share = F.col("products") / F.lit(total) if total else F.lit(None).cast("double")
    return ranked.select("rank", "origin", "products", share.cast("double").alias("share"))


def pending_url_resolution(facts: DataFrame, redirects: DataFrame) -> DataFrame:
    """Ids of products whose first-poll redirect URL has no landed redirect row."""
    landed = redirects.select("redirect_url").distinct()
    return pending(facts.select("id", "redirect_url"), landed, "redirect_url").select("id")


def fetch_queue(products: DataFrame, links: DataFrame, landed: LandedTables, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Every lookup the jobs wait for, once: ``kind``, ``key`` and the number of launches held up.

    Launches are counted per site and per company before anything is looked up,
    so a marketplace shared by many launches is one row in every join.
    """
    launches = F.sum("launches").alias("launches")
    redirects = (products.where(~F.col("url_attempted") & F.col("redirect_url").isNotNull())
                 .groupBy(F.lit("redirect").alias("kind"), F.col("redirect_url").alias("key"))
                 .agg(F.count("id").alias("launches")))
    sites = products.where(F.col("product_url").isNotNull()).groupBy("product_url").agg(F.count("id").alias("launches"))
    decisions = origin_decisions(sites.select("product_url"), landed.search_results, landed.slug_lookups, landed.startups, rules)
    lookups = (decisions.where(F.col("waits_for").isNotNull()).join(sites, "product_url")
               .groupBy(F.regexp_replace("stage", "_pending$", "").alias("kind"), F.col("waits_for").alias("key")).agg(launches))

    companies = (links.where(F.col("al_company_id").isNotNull()).groupBy(F.col("al_company_id").alias("startup_id"))
                 .agg(F.count("product_id").alias("launches")))
    roles = pending(companies, landed.startup_roles, "startup_id").select(
        F.lit("roles").alias("kind"), F.col("startup_id").cast("string").alias("key"), "launches")
    people = kept_roles(landed.startup_roles, rules).select("startup_id", "user_id").distinct().join(companies, "startup_id")
    profiles = (pending(people, landed.profiles, "user_id")
                .groupBy(F.lit("profile").alias("kind"), F.col("user_id").cast("string").alias("key")).agg(launches))
    return redirects.unionByName(lookups).unionByName(roles).unionByName(profiles)


def company_domain_index(startups: DataFrame) -> DataFrame:
    """Company documents grouped by normalised web domain."""
    docs = company_docs(startups)
    usable = docs.where(F.col("doc_id").isNotNull() & (F.col("doc_id") != 0)
                        & has_scheme(F.col("company_url")))
    keyed = usable.select(company_domain(F.col("company_url")).alias("domain"), "doc_id")
    return (keyed.where(F.col("domain").isNotNull()).groupBy("domain")
            .agg(F.count_distinct("doc_id").alias("companies"), F.min("doc_id").alias("min_id")))


def company_match_funnel(stages: DataFrame) -> DataFrame:
    return stages.select("product_id", "stage", "al_company_id")


def match_rate_by_day(products: DataFrame, links: DataFrame,
                      rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Per local launch day: products matched, missed and still pending."""
    outcome = links.select("product_id", F.when(F.col("al_company_id").isNotNull(), "matched")
                           .otherwise("missed").alias("outcome"))
    joined = products.join(outcome, products["id"] == outcome["product_id"], "left")
    day = local_date(F.col("created_at"), rules.local_tz)
    agg = joined.groupBy(day.alias("launch_day")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("outcome") == "matched", 1)).alias("matched"),
        F.count(F.when(F.col("outcome") == "missed", 1)).alias("missed"),
        F.count(F.when(F.col("outcome").isNull(), 1)).alias("pending"))
    decided = F.col("matched") + F.col("missed")
    return agg.withColumn("match_rate", F.when(decided > 0, F.col("matched") / decided))


def company_launch_summary(products: DataFrame, links: DataFrame,
                           rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Per matched company: linked launches, their votes and milestones passed."""
    linked = links.where(F.col("al_company_id").isNotNull()).join(
        products.select(F.col("id").alias("product_id"), "votes_count", "created_at"), "product_id")
    over = [F.count_distinct(F.when(F.col("votes_count") > t, F.col("product_id"))).alias(f"over_{t}")
            for t in rules.thresholds]
    return linked.groupBy("al_company_id").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("votes_count").alias("total_votes"), *over,
        F.min("created_at").alias("first_launch"))
