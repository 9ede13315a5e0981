"""Edge cases of the column functions: origins, domains, slugs, handles, tiers, cutoffs."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from launchpulse.functions import (
    company_domain, local_date, local_day_start, milestone_tier, normalize_handle,
    parse_instant, product_domain, replace_first, url_origin,
)
from launchpulse.functions.urls import is_valid_slug, profile_slug


def one(spark, col_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


def test_url_origin(spark):
    values = ["HTTPS://WWW.Acme.example:8443/a?b=1#c", "http://my_app.example/a b",
              "https://promo:x@acme.example/welcome", "/relative", "", None, "https://",
              "ftp://files.example/x"]
    assert one(spark, url_origin, values) == [
        "https://www.acme.example", "http://my_app.example", "https://acme.example",
        None, None, None, None, "ftp://files.example"]


def test_domains_match_as_the_rules_say(spark):
    df = spark.createDataFrame([
        ("https://www.acme.example", "http://acme.example/about", True),
        ("http://my_app.example", "https://www.my_app.example", True),
        ("https://blog.acme.example", "https://acme.example", False),
        ("https://acme.example", "acme.example", False),
        ("https://acme.example", None, False),
    ], "p string, c string, expected boolean")
    rows = df.select(F.coalesce(product_domain(F.col("p")) == company_domain(F.col("c")),
                                F.lit(False)).alias("m"), "expected").collect()
    assert [r.m for r in rows] == [r.expected for r in rows]


def test_profile_slugs(spark):
    prefix = "https://angel.example/"
    links = ["https://angel.example/co-1", "https://angel.example/co-1/jobs",
             "https://angel.example/co-1?src=x", "https://other.example/co-1",
             "https://angel.example/https://angel.example/x", None]
    df = spark.createDataFrame([(v,) for v in links], "v string")
    rows = df.select(profile_slug(F.col("v"), prefix).alias("s")).select(
        "s", is_valid_slug(F.col("s")).alias("ok")).collect()
    assert [r.s for r in rows][:4] == ["co-1", "co-1/jobs", "co-1?src=x", "https://other.example/co-1"]
    assert [r.ok for r in rows] == [True, False, False, False, False, False]
    assert rows[4].s == "https://angel.example/x"


def test_replace_first_only_first_and_literal(spark):
    assert one(spark, lambda c: replace_first(c, "a.b"), ["xa.ba.b", "axb", "line\na.b", None]) == [
        "xa.b", "axb", "line\n", None]


@pytest.mark.parametrize("url,handle", [
    ("https://twitter.example/ann", "ann"),
    ("http://www.twitter.example/ann", "ann"),
    ("https://twitter.example/#!/ann", "ann"),
    ("https://twitter.example/ann/", "ann"),
    ("https://twitter.example/#!/ann/", "ann/"),
    ("https://twitter.example/ann?lang=en", "annlang=en"),
    ("https://mobile.twitter.example/ann", "mobile.ann"),
    ("@ann", "@ann"),
    ("ann", "ann"),
    ("https://twitter.example/", None),
    ("", None),
    (None, None),
])
def test_handles(spark, url, handle):
    assert one(spark, lambda c: normalize_handle(c, "twitter.example"), [url]) == [handle]


def test_tiers_are_strict(spark):
    votes = [None, 0, 50, 51, 100, 101, 200, 201, 5000]
    assert one(spark, lambda c: milestone_tier(c, (50, 100, 200)), votes, "bigint") == [
        None, None, None, 50, 50, 100, 100, 200, 200]


@pytest.mark.parametrize("as_of,today,yesterday", [
    ("2024-01-15 20:00:00", "2024-01-15 08:00:00", "2024-01-14 08:00:00"),
    ("2024-01-15 07:59:59", "2024-01-14 08:00:00", "2024-01-13 08:00:00"),
    ("2024-03-11 20:00:00", "2024-03-11 07:00:00", "2024-03-10 08:00:00"),
    ("2024-11-04 20:00:00", "2024-11-04 08:00:00", "2024-11-03 07:00:00"),
    ("2024-11-05 20:00:00", "2024-11-05 08:00:00", "2024-11-04 08:00:00"),
])
def test_local_midnight_cutoffs(as_of, today, yesterday):
    def utc(s):
        return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)
    tz = "America/Los_Angeles"
    assert local_day_start(utc(as_of), tz, 0) == utc(today)
    assert local_day_start(utc(as_of), tz, 1) == utc(yesterday)


def test_local_dates_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-11-05T07:59:59Z",), ("2024-11-05T08:00:00Z",),
                                ("2024-11-04T23:30:00-08:00",), ("2024-11-05 08:00:00",)], "t string")
    expr = local_date(parse_instant(F.col("t")), "America/Los_Angeles").alias("d")
    before = [r.d for r in df.select(expr).collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = [r.d for r in df.select(expr).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert [str(d) if d else None for d in before] == ["2024-11-04", "2024-11-05", "2024-11-04", None]
