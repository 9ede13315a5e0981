"""Stateful milestone alerts on the poll stream.

The state per product is one number, the vote count of the last alert. It is kept
in Spark's state store and starts from the notification ledger, so a
micro-batch costs what its own polls cost, however many alerts were fired before.
Each micro-batch writes its alerts to its own partition of the alert table. A
retried one starts from the same state and replaces only that partition, so
alerts are neither lost nor doubled, and all partitions together equal the
replay over all polls whatever the micro-batch boundaries.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from launchpulse import schemas as S
from launchpulse.config import DEFAULT_RULES, AlertRules
from launchpulse.functions.milestones import milestone_tier
from launchpulse.plans.alerts import ledger_seeds
from launchpulse.sources.landed import poll_posts
from launchpulse.streaming.source import poll_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FIRED = T.StructType([*S.ALERTS.fields, T.StructField("polled_at", T.TimestampType())])


class MilestoneState(StatefulProcessor):
    """Fires an alert when a product's tier is above the vote count of its last alert."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.alerted = handle.getValueState("alerted", "votes long")

    def handleInitialState(self, key: tuple, initialState: Row, timerValues) -> None:
        self.alerted.update((initialState.seed,))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        # Votes at an alert are above its tier, so only the first listing at each tier can fire.
        first = {}
        for row in rows:
            if row.tier not in first or (row.poll_seq, row.pos) < (first[row.tier].poll_seq, first[row.tier].pos):
                first[row.tier] = row
        before = votes = self.alerted.get()[0] if self.alerted.exists() else 0
        for row in sorted(first.values(), key=lambda row: (row.poll_seq, row.pos)):
            if row.tier > votes:
                votes = row.votes_count
                yield Row(product_id=key[0], poll_seq=row.poll_seq, tier=row.tier, votes_count=votes, polled_at=row.polled_at)
        if votes != before:
            self.alerted.update((votes,))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All committed alerts with their ``batch_id``; empty before the first commit."""
    schema = T.StructType([*FIRED.fields, T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(alerts_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_milestone_stream(spark: SparkSession, folder: str, ledger: DataFrame, alerts_path: str,
                         checkpoint: str, rules: AlertRules = DEFAULT_RULES,
                         file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Fire alerts for every poll landed so far, resuming from ``checkpoint``.

    ``ledger`` counts when the stream first starts; after that the stream knows its own alerts.
    """
    posts = poll_posts(poll_stream(spark, folder, file_glob, max_files_per_trigger))
    passed = (posts.withColumn("tier", milestone_tier(F.col("votes_count"), rules.thresholds)).where("tier IS NOT NULL")
              .select(F.col("id").alias("product_id"), "poll_seq", "pos", "tier", "votes_count", "polled_at"))
    seeds = ledger_seeds(ledger).where("product_id IS NOT NULL AND seed IS NOT NULL")
    fired = passed.groupBy("product_id").transformWithState(
        MilestoneState(), FIRED, "Append", "None", initialState=seeds.groupBy("product_id"))

    def write(alerts: DataFrame, batch_id: int) -> None:
        alerts.write.mode("overwrite").parquet(os.path.join(alerts_path, f"batch_id={batch_id}"))

    # The store is a setting of the session that a stream copies when it starts.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (fired.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return read_alerts(spark, alerts_path)
