"""Launch reports: leaderboards, daily statistics, hunters and launch hours.

A product's launch day and hour are local (``AlertRules.local_tz``) calendar
values of its ``created_at`` from its first poll; its final votes are those
of its last poll. All reports aggregate the one-row-per-product summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchpulse import schemas as S
from launchpulse.config import DEFAULT_RULES, AlertRules
from launchpulse.functions.timecols import local_date, local_hour
from launchpulse.plans.observations import product_facts


def launch_facts(polls: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    facts = product_facts(polls)
    hunter = F.from_json("user_json", S.HUNTER)
    return facts.select(
        "id", "name", "created_at", "votes_count", "maker_inside",
        local_date(F.col("created_at"), rules.local_tz).alias("launch_day"),
        local_hour(F.col("created_at"), rules.local_tz).alias("local_hour"),
        hunter["id"].alias("hunter_id"), hunter["name"].alias("hunter_name"))


def daily_leaderboard(polls: DataFrame, top: int = 10, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Top ``top`` launches per local launch day by final votes (ties: smaller id).

    The rank filter lets Spark keep only each day's leaders before the shuffle,
    so a busy day does not gather all its launches in one task.
    """
    facts = launch_facts(polls, rules).where(F.col("votes_count").isNotNull())
    w = Window.partitionBy("launch_day").orderBy(F.desc("votes_count"), F.asc("id"))
    return (facts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("launch_day", "rank", F.col("id").alias("product_id"), "name", "votes_count"))


def daily_launch_stats(polls: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    facts = launch_facts(polls, rules)
    over = [F.count(F.when(F.col("votes_count") > t, 1)).alias(f"over_{t}") for t in rules.thresholds]
    return facts.groupBy("launch_day").agg(
        F.count(F.lit(1)).alias("launches"), *over,
        F.sum("votes_count").alias("total_votes"), F.max("votes_count").alias("max_votes"),
        (F.count(F.when(F.col("maker_inside"), 1)) / F.count(F.lit(1))).alias("maker_share"))


def hunter_activity(polls: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    facts = launch_facts(polls, rules).where(F.col("hunter_id").isNotNull())
    return facts.groupBy("hunter_id").agg(
        F.min_by("hunter_name", "id").alias("hunter_name"),
        F.count(F.lit(1)).alias("launches"),
        F.count(F.when(F.col("votes_count") > 100, 1)).alias("over_100"),
        F.avg("votes_count").alias("avg_votes"))


def launch_time_profile(polls: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    facts = launch_facts(polls, rules).where(F.col("local_hour").isNotNull())
    return facts.groupBy("local_hour").agg(
        F.count(F.lit(1)).alias("launches"), F.avg("votes_count").alias("avg_votes"),
        F.count(F.when(F.col("votes_count") > 100, 1)).alias("over_100"))
