"""Reading landed tables and parsing the responses they hold.

A landed table has one row per completed request: the request key and the
response body as JSON text. A missing row means the request has not completed
yet; a body without the wanted field means "not found". Every reader declares
its schema, so nothing is inferred and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchpulse import schemas as S


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(S.LANDED[name]).parquet(os.path.join(base, f"{name}.parquet"))


@dataclass
class LandedTables:
    """Lazy accessors for the landed tables of one folder."""

    spark: SparkSession
    base: str

    def __getattr__(self, name):
        if name in S.LANDED:
            return read_landed(self.spark, self.base, name)
        raise AttributeError(name)


def parsed_body(body: Column, schema: T.StructType) -> Column:
    """``body`` as an array: the parsed JSON value, then an empty mark.

    Any other length, or NULL, means that the text is no JSON value, or that more
    follows after it, which Spark's parser would not notice by itself.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})


def listed_posts(body: Column, schema: T.StructType = S.POLL_BODY) -> Column:
    """The array of posts in a poll body; NULL if there is none. The lambda keeps Spark from parsing a body twice."""
    return F.transform(F.array(parsed_body(body, schema)), lambda x: F.when(F.size(x) == 2, x[0]["posts"]))[0]


def poll_posts(polls: DataFrame) -> DataFrame:
    """One row per post of every parseable poll body.

    Null, empty, malformed and post-less bodies give no rows, and posts with a
    NULL id are dropped. Of a post listed twice in a poll the first listing counts; of
    a JSON key given twice, the last value. ``pos`` is the element's position in its poll, so that
    "first in the poll" is well defined. Repeated copies of a poll row are not
    removed here: callers either aggregate with an order on ``(poll_seq, pos)``,
    where copies are harmless, or use :func:`launchpulse.plans.observations.observations`.
    """
    bodies = polls.select("poll_seq", "day", "polled_at", listed_posts(F.col("body")).alias("posts"))
    return post_rows(bodies, "poll_seq", "day", "polled_at")


def post_rows(bodies: DataFrame, *kept: str, without_id: bool = False) -> DataFrame:
    """One row per different post in the array ``posts`` of each row, with the columns ``kept``.

    ``without_id`` adds the posts that lack an id, and a row without a post for an array that is NULL or empty.
    """
    # The outer form and ``coalesce`` keep Spark from testing the array first, which would parse each body twice.
    parsed = bodies.select(*kept, F.col("posts")["id"].alias("ids"), F.posexplode_outer("posts").alias("pos", "post"))
    wanted = F.coalesce(F.array_position("ids", F.col("post.id")), F.lit(0)) == F.col("pos") + 1
    if without_id:
        wanted = F.col("post.id").isNull() | wanted
    return parsed.where(wanted).select(
        *kept, F.col("pos").cast("bigint").alias("pos"),
        F.col("post.id").alias("id"), "post.name", "post.tagline",
        F.col("post.created_at").alias("created_at_text"),
        F.col("post.day").alias("day_text"), "post.discussion_url", "post.redirect_url",
        F.col("post.screenshot_url").alias("screenshot_url_json"),
        F.col("post.current_user").alias("current_user_json"), "post.maker_inside",
        F.col("post.user").alias("user_json"), "post.votes_count", "post.comments_count",
    )


def redirect_locations(redirects: DataFrame) -> DataFrame:
    """One row per ``redirect_url``: the location of its earliest-fetched response.

    Rows equal in ``(redirect_url, fetched_at)`` are copies, so the choice is
    unique. ``min_by`` aggregates partially before the shuffle.
    """
    return redirects.groupBy("redirect_url").agg(
        F.min_by("location", "fetched_at").alias("location"),
    )


def search_items(search_results: DataFrame) -> DataFrame:
    """Search responses as ``(query, items)``; ``items`` NULL or empty means no results."""
    return search_results.select(
        "query", F.from_json("body", S.SEARCH_BODY)["items"].alias("items"),
    )


def entity_refs(slug_lookups: DataFrame) -> DataFrame:
    """Slug lookups as ``(slug, entity_id)``; the id is NULL or 0 when not found."""
    return slug_lookups.select("slug", F.from_json("body", S.ENTITY_REF)["id"].alias("entity_id"))


def company_docs(startups: DataFrame) -> DataFrame:
    """Company documents with the fields matching reads."""
    doc = F.from_json("body", S.COMPANY_DOC)
    return startups.select(
        "startup_id", doc["id"].alias("doc_id"),
        doc["company_url"].alias("company_url"), F.col("body").alias("data"),
    )


def company_roles(startup_roles: DataFrame) -> DataFrame:
    """One row per role element of each company's roles response.

    Rows equal in ``startup_id`` are copies of one response, so each company's
    body is read once. ``role_pos`` keeps the element's position in the list.
    """
    one = startup_roles.groupBy("startup_id").agg(F.max("body").alias("body"))
    return one.select(
        "startup_id",
        F.posexplode(F.from_json("body", S.ROLES_BODY)["startup_roles"]).alias("role_pos", "r"),
    ).select(
        "startup_id", F.col("role_pos").cast("bigint").alias("role_pos"),
        F.col("r.id").alias("role_id"), F.col("r.role").alias("role"),
        F.col("r.user.id").alias("user_id"),
    )


def profile_docs(profiles: DataFrame) -> DataFrame:
    doc = F.from_json("body", S.PROFILE_DOC)
    return profiles.select(
        "user_id", doc["id"].alias("doc_id"), doc["twitter_url"].alias("twitter_url"),
        F.col("body").alias("data"),
    )
