"""Per-product views of the polled feed.

* :func:`observations` - one row per (product, poll): the product as listed in
  that poll, first array element when a poll lists it twice, each poll once.
* :func:`product_facts` - one row per product: fields from its first poll
  (smallest ``poll_seq``) and counts from its last poll (largest ``poll_seq``).

``product_facts`` uses ``min_by``/``max_by`` on ``(poll_seq, pos)``, which Spark
aggregates partially before the shuffle, so repeated poll rows and hot feed
days cost nothing extra. ``observations`` removes repeats with one window per
product ordered by ``(poll_seq, pos)``; later windows with the same partitioning
reuse that exchange and sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchpulse.functions.timecols import parse_instant
from launchpulse.sources.landed import poll_posts


def by_product():
    """Observations of one product in landing order."""
    return Window.partitionBy("product_id").orderBy("poll_seq", "pos")


def observations(polls: DataFrame) -> DataFrame:
    """One row per (product_id, poll_seq), ordered per product by landing."""
    posts = poll_posts(polls).withColumnRenamed("id", "product_id")
    prev = F.lag("poll_seq").over(by_product())
    return (posts.withColumn("_prev_seq", prev)
            .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("poll_seq")))
            .drop("_prev_seq"))


_FIRST_FIELDS = ("name", "tagline", "created_at_text", "day_text", "discussion_url",
                 "redirect_url", "screenshot_url_json", "current_user_json",
                 "maker_inside", "user_json")


def product_facts(polls: DataFrame) -> DataFrame:
    """One row per distinct post id: first-poll fields and last-poll counts.

    Columns: ``id``, the first poll's listed fields, ``created_at`` (instant),
    ``day`` (date), ``first_seq``/``first_pos``, ``votes_count``,
    ``comments_count`` and ``last_seq``/``last_pos`` of the latest listing.
    """
    return fact_columns(poll_posts(polls).groupBy("id").agg(*first_and_last()))


def first_and_last() -> list[Column]:
    """Aggregates of a product's posts: ``f``, its first listing, and ``l``, the counts of its last."""
    first_key = F.struct("poll_seq", "pos")
    last_key = F.struct("poll_seq", (-F.col("pos")).alias("neg_pos"))
    return [F.min_by(F.struct(*_FIRST_FIELDS, "poll_seq", "pos"), first_key).alias("f"),
            F.max_by(F.struct("votes_count", "comments_count", "poll_seq", "pos"), last_key).alias("l")]


def fact_columns(products: DataFrame, *more: str) -> DataFrame:
    """The columns of :func:`product_facts` from ``id`` and :func:`first_and_last`, and ``more``."""
    return products.select(
        "id", "f.name", "f.tagline",
        parse_instant(F.col("f.created_at_text")).alias("created_at"),
        F.col("f.day_text").try_cast("date").alias("day"),
        "f.discussion_url", "f.redirect_url", "f.screenshot_url_json",
        "f.current_user_json", "f.maker_inside", "f.user_json",
        F.col("f.poll_seq").alias("first_seq"), F.col("f.pos").alias("first_pos"),
        "l.votes_count", "l.comments_count",
        F.col("l.poll_seq").alias("last_seq"), F.col("l.pos").alias("last_pos"), *more,
    )
