"""Health of the landed launch feed: repeats, late landings, gaps and bad bodies.

The feed is polled per day and responses land in ``poll_seq`` order, but some
land hours or days late, some twice, and some bodies cannot be read. These
reports find them so ingest can set them aside and the feed can be watched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchpulse import schemas as S
from launchpulse.operators.sequence import prefix_max_before
from launchpulse.plans.observations import fact_columns, first_and_last
from launchpulse.sources.landed import listed_posts, parsed_body, post_rows

_BLANK_RE = r"^\s*$"


def duplicate_polls(polls: DataFrame) -> DataFrame:
    """``poll_seq`` values landed on more than one row, and whether the rows are identical.

    Rows are compared by two independent hashes of the whole row (96 bits;
    NULLs hash as NULLs), so only three numbers per row cross the shuffle, not
    the response bodies. Two different rows agree on both hashes with
    probability about 2^-96.
    """
    cols = [F.col(c) for c in polls.columns]
    fingerprint = F.struct(F.xxhash64(*cols).alias("a"), F.hash(*cols).alias("b"))
    return (polls.select("poll_seq", fingerprint.alias("_f"))
            .groupBy("poll_seq")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("_f").alias("_lo"), F.max("_f").alias("_hi"))
            .where(F.col("copies") > 1)
            .select("poll_seq", "copies", (F.col("_lo") == F.col("_hi")).alias("identical")))


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per ``poll_seq``; rows equal in ``poll_seq`` are copies of one response.

    Callers project to the columns they need first, so the de-duplication
    shuffle does not carry response bodies.
    """
    return polls.dropDuplicates(["poll_seq"])


def _classified_rows(polls: DataFrame) -> DataFrame:
    polls = polls.withColumn("_parsed", parsed_body(F.col("body"), S.POLL_BODY))
    posts = F.get("_parsed", F.lit(0))["posts"]
    body = F.col("body")
    # JSON of another shape than a poll's, such as a number, also gives no two entries above.
    value = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",{}]")))
    entry = lambda i: F.try_variant_get(value, f"$[{i}]", "variant")
    other_json = entry(1).isNotNull() & entry(2).isNull()
    n_bad = F.size(F.filter(posts, lambda p: p.isNull() | p["id"].isNull()))
    reason = (F.when(body.isNull(), "null_body")
              .when(body.rlike(_BLANK_RE), "empty")
              .when(F.coalesce(F.size("_parsed") != 2, F.lit(True)) & ~other_json, "malformed")
              .when(posts.isNull() | (F.size(posts) == 0), "no_posts")
              .when(n_bad > 0, "post_without_id"))
    return polls.select(
        "*", reason.alias("reason"),
        F.when(reason == "post_without_id", n_bad).cast("bigint").alias("n_bad"),
        F.coalesce(F.size(posts), F.lit(0)).alias("n_posts"),
        F.when(F.size("_parsed") == 2, posts).alias("posts")).drop("_parsed")


def classify_polls(polls: DataFrame) -> DataFrame:
    """Each distinct poll with ``reason`` (NULL when ingestible as a whole), ``n_bad``, ``n_posts``.

    Bodies are classified where they are read; only the small result columns
    are de-duplicated.
    """
    return distinct_polls(_classified_rows(polls).select(
        "poll_seq", "day", "polled_at", "reason", "n_bad", "n_posts"))


def quarantined_polls(polls: DataFrame) -> DataFrame:
    """``(poll_seq, day, reason, n_bad)`` of each poll that cannot be ingested as a whole."""
    # Tested after the grouping: a filter on the reason before it would have each body parsed twice.
    return (_classified_rows(polls).groupBy("poll_seq").agg(F.max(_set_aside()).alias("bad"))
            .where(F.col("bad").isNotNull()).select("poll_seq", "bad.*"))


def _set_aside() -> Column:
    return F.when(F.col("reason").isNotNull(), F.struct("day", "reason", "n_bad"))


def split_facts(polls: DataFrame, materialize=None) -> tuple[DataFrame, DataFrame]:
    """``(facts, quarantine)``: the product summaries that feed ingest, and the polls set aside.

    A poll with some posts lacking an id is quarantined for those posts and still
    feeds its good posts to ingest. Both come from one grouping, to which
    ``materialize`` is applied, so each body is parsed once: whatever cannot be
    ingested has no product id and is grouped by its poll instead.
    """
    rows = post_rows(_classified_rows(polls), "poll_seq", "day", "reason", "n_bad", without_id=True)
    bad_seq = F.when(F.col("id").isNull(), F.col("poll_seq"))
    groups = rows.groupBy("id", bad_seq.alias("bad_seq")).agg(
        *first_and_last(), F.max(F.when(F.col("id").isNull(), _set_aside())).alias("bad"))
    groups = fact_columns(groups, "bad_seq", "bad")
    if materialize is not None:
        groups = materialize(groups)
    quarantine = groups.where(F.col("bad").isNotNull()).select(F.col("bad_seq").alias("poll_seq"), "bad.*")
    return groups.where(F.col("id").isNotNull()).drop("bad_seq", "bad"), quarantine


def late_polls(polls: DataFrame) -> DataFrame:
    """Polls that landed after a poll of the same feed day taken later, and by how much."""
    distinct = (distinct_polls(polls.select("poll_seq", "day", "polled_at"))
                .where(F.col("polled_at").isNotNull()))
    with_prev = prefix_max_before(distinct, "day", "poll_seq", "polled_at", "_latest_before")
    earlier = F.floor((F.unix_micros("_latest_before") - F.unix_micros("polled_at")) / 1_000_000)
    return (with_prev.withColumn("earlier_by_s", earlier.cast("bigint"))
            .where(F.col("earlier_by_s") > 0)
            .select("poll_seq", "day", "polled_at", "earlier_by_s"))


def feed_day_coverage(polls: DataFrame) -> DataFrame:
    """Per feed day: polls, usable polls, distinct posts, polling range, late polls."""
    ids = listed_posts(F.col("body"), S.POST_IDS)["id"]
    listed = polls.select("day", "poll_seq", "polled_at", ids.alias("ids")).select(
        "day", "poll_seq", "polled_at", (F.size("ids") > 0).alias("usable"), F.explode_outer("ids").alias("id"))
    per_day = listed.groupBy("day").agg(
        F.count_distinct("poll_seq").alias("polls"),
        F.count_distinct(F.when(F.col("usable"), F.col("poll_seq"))).alias("usable"),
        F.count_distinct("id").alias("posts"),
        F.min("polled_at").alias("first_polled_at"), F.max("polled_at").alias("last_polled_at"))
    late = late_polls(polls).groupBy("day").agg(F.count(F.lit(1)).alias("late"))
    return (per_day.join(late, "day", "left")
            .select("day", "polls", "usable", "posts", "first_polled_at", "last_polled_at",
                    F.coalesce("late", F.lit(0)).alias("late")))


def poll_gaps(polls: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Stretches longer than ``gap_s`` seconds with no poll, over the whole history.

    Two poll instants in the same ``gap_s``-wide bucket are never more than
    ``gap_s`` apart, so only the last instant of a bucket and the first of the
    next non-empty bucket can bound a gap. One row per non-empty bucket is
    ordered globally: their number depends on the time span, not on the
    number of polls.
    """
    ts = polls.where(F.col("polled_at").isNotNull()).select("polled_at")
    buckets = ts.groupBy(F.floor(F.unix_seconds("polled_at") / gap_s).alias("_b")).agg(
        F.min("polled_at").alias("_first"), F.max("polled_at").alias("_last"))
    nxt = F.lead("_first").over(Window.orderBy("_b"))
    pairs = buckets.select(F.col("_last").alias("gap_start"), nxt.alias("gap_end"))
    secs = F.floor((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1_000_000).cast("bigint")
    return (pairs.where(F.col("gap_end").isNotNull())
            .where(F.unix_micros("gap_end") - F.unix_micros("gap_start") > gap_s * 1_000_000)
            .select("gap_start", "gap_end", secs.alias("gap_s")))
