"""The signup log: submitted emails appended to a ``;``-separated text log.

Every submitted email is appended as given, followed by ``;``; there is no
trimming, case folding, validation or de-duplication, and appending the same
rows twice logs them twice. Reading the log splits it on ``;`` again, so an
email that itself holds ``;`` comes back as several entries and an empty one
as none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_signups(signups: DataFrame, path: str) -> None:
    """Append each non-NULL email and a ``;`` to the log folder ``path``."""
    (signups.where(F.col("email").isNotNull()).select("email")
     .write.mode("append").option("lineSep", ";").text(path))


def read_signup_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-empty entry of the log."""
    return (spark.read.option("lineSep", ";").text(path)
            .where(F.col("value") != "").select(F.col("value").alias("email")))


def log_entries(signups: DataFrame) -> DataFrame:
    """The entries reading the log back would give, computed from the submitted rows."""
    return (signups.where(F.col("email").isNotNull())
            .select(F.explode(F.split("email", ";")).alias("email"))
            .where(F.col("email") != ""))
