"""Early forecast: will a launch pass 100 votes, judged from its first two hours?

Features use only the listings polled within ``horizon_h`` hours of launch
and the post's own fields: the latest and highest votes in that window, the
comments, how many polls listed it, how long after launch the last of them
was taken, the vote rate, whether a maker posted it and the local launch
hour. A logistic regression (Spark ML, trained with distributed gradient
aggregation) is fitted on launches of local days before ``split_day`` and
scores every later launch that has at least one early listing. Logistic
regression keeps the scores calibrated, so their mean tracks the share of
launches that pass the milestone.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.config import DEFAULT_RULES, AlertRules
from launchpulse.functions.timecols import local_date, local_hour, parse_instant
from launchpulse.plans.observations import by_product
from launchpulse.session import checkpoint_root
from launchpulse.sources.landed import poll_posts

FEATURES = ["log_votes", "log_max_votes", "log_comments", "polls", "hours_seen",
            "log_rate", "maker", "hour_sin", "hour_cos"]


def early_features(polls: DataFrame, horizon_h: float = 2.0, target: int = 100,
                   rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """One row per product with early-window features, its label and launch day."""
    posts = poll_posts(polls).select(F.col("id").alias("product_id"), "poll_seq", "pos", "polled_at", "votes_count",
                                     "comments_count", "created_at_text", "maker_inside")
    posts = posts.withColumn("first", F.first(F.struct("created_at_text", "maker_inside")).over(by_product()))
    posts = posts.withColumn("created_at", parse_instant(F.col("first.created_at_text")))
    early = F.unix_micros("polled_at") <= F.unix_micros("created_at") + F.lit(int(horizon_h * 3_600_000_000))
    neg_pos = (-F.col("pos")).alias("neg_pos")
    agg = posts.groupBy("product_id").agg(
        F.first("created_at").alias("created_at"), F.first("first.maker_inside").alias("maker_inside"),
        F.max_by("votes_count", F.struct("poll_seq", neg_pos)).alias("final_votes"),
        F.max_by(F.struct("votes_count", "comments_count", "polled_at"),
                 F.when(early, F.struct("polled_at", "poll_seq", neg_pos))).alias("last"),
        F.max(F.when(early, F.col("votes_count"))).alias("max_votes"),
        F.count_distinct(F.when(early, F.col("poll_seq"))).alias("polls")).where("polls > 0")
    hours = F.greatest(
        (F.unix_micros("last.polled_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000),
        F.lit(0.05))
    hour = local_hour(F.col("created_at"), rules.local_tz).cast("double")
    votes = F.coalesce(F.col("last.votes_count"), F.col("max_votes"), F.lit(0)).cast("double")
    return agg.select(
        "product_id",
        local_date(F.col("created_at"), rules.local_tz).alias("launch_day"),
        F.log1p(votes).alias("log_votes"),
        F.log1p(F.coalesce(F.col("max_votes"), F.lit(0)).cast("double")).alias("log_max_votes"),
        F.log1p(F.coalesce(F.col("last.comments_count"), F.lit(0)).cast("double")).alias("log_comments"),
        F.col("polls").cast("double").alias("polls"),
        hours.alias("hours_seen"),
        F.log1p(votes / hours).alias("log_rate"),
        F.when(F.col("maker_inside"), 1.0).otherwise(0.0).alias("maker"),
        F.sin(F.coalesce(hour, F.lit(0.0)) * F.lit(3.141592653589793 / 12)).alias("hour_sin"),
        F.cos(F.coalesce(hour, F.lit(0.0)) * F.lit(3.141592653589793 / 12)).alias("hour_cos"),
        F.when(F.col("final_votes") > target, 1.0).otherwise(0.0).alias("label"))


def milestone_forecast(polls: DataFrame, split_day: date = date(2024, 11, 1),
                       horizon_h: float = 2.0, target: int = 100,
                       rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """``(product_id, p_over_100)`` for launches on or after ``split_day``."""
    # Written once to the checkpoint folder: training iterates over it, scoring reads it again.
    checkpoint_root(polls.sparkSession)
    feats = (early_features(polls, horizon_h, target, rules)
             .where(F.col("launch_day").isNotNull()).checkpoint())
    train = feats.where(F.col("launch_day") < F.lit(split_day))
    score = feats.where(F.col("launch_day") >= F.lit(split_day))
    n, positives = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if n == 0 or positives in (0, n):
        # Nothing to separate: score with the smoothed base rate of the training launches.
        rate = (positives + 1.0) / (n + 2.0)
        return score.select("product_id", F.lit(rate).alias("p_over_100"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.05),
    ]).fit(train)
    scored = model.transform(score)
    return scored.select("product_id",
                         vector_to_array("probability")[1].alias("p_over_100"))
