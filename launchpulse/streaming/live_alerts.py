"""Live alerting: as polls land, tell the stakeholders of today's launches about new milestones.

Each micro-batch writes its own part of four tables: ``launches`` (what the first
listing of a product said), ``alerts``, ``outbox`` and ``notifications``, the
rows to add to the ledger that the notify job reads. Together the parts are the
state, and a retried micro-batch replaces only its own, so stops and restarts
neither lose nor repeat an alert.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.config import DEFAULT_RULES, AlertRules
from launchpulse.functions.timecols import is_after_local_midnight, parse_instant
from launchpulse.plans.alerts import fire, first_tiers, ledger_seeds, usable_recipients
from launchpulse.session import stored
from launchpulse.sources.landed import poll_posts
from launchpulse.streaming.source import poll_stream

TABLES = {
    "launches": "product_id long, created_at timestamp, redirect_url string",
    "alerts": "product_id long, poll_seq long, tier long, votes_count long",
    "outbox": "product_id long, poll_seq long, user_id long, tier long, votes_count long, handle string, short_url string",
    "notifications": "product_id long, num_votes long",
}


def read_parts(spark: SparkSession, folder: str, table: str, before: int | None = None) -> DataFrame:
    """A table's rows of all micro-batches, or of those ``before`` one."""
    schema = f"{TABLES[table]}, batch_id long"
    try:
        rows = spark.read.schema(schema).parquet(os.path.join(folder, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


def run_live_alerts(spark: SparkSession, polls: str, ledger: DataFrame, links: DataFrame, stakeholders: DataFrame,
                    short_links: DataFrame, folder: str, checkpoint: str, rules: AlertRules = DEFAULT_RULES,
                    file_glob: str | None = None, max_files_per_trigger: int | None = None,
                    known: DataFrame | None = None) -> DataFrame:
    """The outbox after every poll landed so far, resuming from ``checkpoint``.

    A listing counts only on its launch's own local day. An alert that reaches nobody
    still counts as sent. Files must land in the order of their polls. ``known``
    is the product table of an ingest that ended where the stream begins: what it
    says about a launch counts as the first listing.
    """
    if known is not None:
        known = known.select(F.col("id").alias("product_id"), "created_at", "redirect_url")
    shorts = short_links.where(F.col("short_url").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        def write(table: str, rows: DataFrame) -> None:
            rows.write.mode("overwrite").parquet(os.path.join(folder, table, f"batch_id={batch_id}"))

        read = lambda table, before: read_parts(batch.sparkSession, folder, table, before)
        posts = stored(poll_posts(batch).select("id", "poll_seq", "pos", "polled_at", "votes_count", "created_at_text", "redirect_url"), "posts")
        first = posts.groupBy(F.col("id").alias("product_id")).agg(
            F.min_by(F.struct("created_at_text", "redirect_url"), F.struct("poll_seq", "pos")).alias("f"))
        first = first.select("product_id", parse_instant(F.col("f.created_at_text")).alias("created_at"), "f.redirect_url")
        if known is not None:
            earlier = known.join(first, "product_id", "left_semi")
            first = first.join(known, "product_id", "left_anti").unionByName(earlier)
        write("launches", first.join(read("launches", batch_id), "product_id", "left_anti"))

        launches = read("launches", batch_id + 1)
        today = (posts.join(launches.select(F.col("product_id").alias("id"), "created_at"), "id")
                 .where(is_after_local_midnight(F.col("created_at"), F.col("polled_at"), rules.local_tz)))
        sent = ledger.unionByName(read("notifications", batch_id))
        write("alerts", fire(first_tiers(today, rules), ledger_seeds(sent)).drop("polled_at"))

        fired = read("alerts", batch_id + 1).join(read("alerts", batch_id), ["product_id", "poll_seq"], "left_anti")
        due = links.join(fired.select("product_id"), "product_id", "left_semi")
        write("outbox", fired.join(launches, "product_id").join(shorts, "redirect_url")
              .join(usable_recipients(due, stakeholders), "product_id")
              .select("product_id", "poll_seq", "user_id", "tier", "votes_count", "handle", "short_url"))
        write("notifications", fired.select("product_id", F.col("votes_count").alias("num_votes")))

    query = (poll_stream(spark, polls, file_glob, max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_parts(spark, folder, "outbox")
