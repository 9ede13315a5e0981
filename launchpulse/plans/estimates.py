"""Approximate dashboard reports over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse import schemas as S
from launchpulse.config import DEFAULT_RULES, AlertRules
from launchpulse.functions.timecols import local_date
from launchpulse.functions.urls import url_origin
from launchpulse.operators.sketches import distinct_estimate, heavy_hitters, quantiles
from launchpulse.plans.observations import product_facts
from launchpulse.sources.landed import poll_posts


def approx_distinct_hunters(polls: DataFrame) -> DataFrame:
    """Estimated distinct hunters and products per feed day; repeated polls change nothing."""
    posts = poll_posts(polls).select("day", "id", F.from_json("user_json", S.HUNTER)["id"].alias("hunter"))
    return posts.groupBy("day").agg(
        distinct_estimate(F.col("hunter")).alias("hunters"),
        distinct_estimate(F.col("id")).alias("products"))


def approx_vote_quantiles(polls: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Approximate median, 90th and 99th percentile of final votes per local launch day."""
    facts = product_facts(polls).where(F.col("votes_count").isNotNull())
    day = local_date(F.col("created_at"), rules.local_tz)
    agg = facts.groupBy(day.alias("launch_day")).agg(
        F.count(F.lit(1)).alias("products"),
        quantiles(F.col("votes_count"), (0.5, 0.9, 0.99)).alias("_q"))
    return agg.select("launch_day", "products", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_origins(redirects: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Origins holding at least ``min_share`` of the redirect rows that have a scheme."""
    origins = redirects.select(url_origin(F.col("location")).alias("origin")).where(
        F.col("origin").isNotNull())
    return heavy_hitters(origins, "origin", min_share)
