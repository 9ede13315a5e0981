"""Key checks the source tables' constraints would have enforced.

Reports NULL first-column keys, first-column values on more than one row for
tables keyed by them, ledger rows naming products no poll ever listed, and
roles responses of companies without a company response. A NULL foreign key
is valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.sources.landed import LandedTables, poll_posts

NULL_CHECKED = ("post_polls", "startups", "startup_roles", "profiles", "short_links",
                "slug_lookups", "search_results", "notifications")
UNIQUE_KEYS = (("post_polls", "poll_seq"), ("startup_roles", "startup_id"),
               ("short_links", "redirect_url"), ("startups", "startup_id"),
               ("profiles", "user_id"), ("slug_lookups", "slug"), ("search_results", "query"))


def _rows(table: str, column: str, kind: str, key: F.Column, n: F.Column):
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(kind).alias("kind"), key.cast("string").alias("key_value"),
            n.cast("bigint").alias("n")]


def key_violations(t: LandedTables) -> DataFrame:
    parts = []
    for name in NULL_CHECKED:
        df = getattr(t, name)
        col = df.columns[0]
        parts.append(df.where(F.col(col).isNull()).agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 0)
                     .select(*_rows(name, col, "null_key", F.lit(None), F.col("n"))))
    for name, col in UNIQUE_KEYS:
        df = getattr(t, name)
        parts.append(df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > 1)
                     .select(*_rows(name, col, "duplicate_key", F.col(col), F.col("n"))))
    listed = poll_posts(t.post_polls).select(F.col("id").alias("product_id")).distinct()
    ledger = t.notifications.where(F.col("product_id").isNotNull())
    orphans = (ledger.join(listed, "product_id", "left_anti").groupBy("product_id")
               .agg(F.count(F.lit(1)).alias("n")))
    parts.append(orphans.select(*_rows("notifications", "product_id", "orphan",
                                       F.col("product_id"), F.col("n"))))
    roles = t.startup_roles.where(F.col("startup_id").isNotNull())
    no_company = (roles.join(t.startups.select("startup_id"), "startup_id", "left_anti")
                  .groupBy("startup_id").agg(F.count(F.lit(1)).alias("n")))
    parts.append(no_company.select(*_rows("startup_roles", "startup_id", "orphan",
                                          F.col("startup_id"), F.col("n"))))
    return reduce(DataFrame.unionByName, parts)
