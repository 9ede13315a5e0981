"""Continuous ingest: each micro-batch of landed polls writes what it says about its products.

Micro-batch ``k`` writes one row per product it lists to ``<state>/changes/batch_id=<k>``:
the fields of the product's first listing in the batch and the counts of its last
one. Its work grows with the batch, not with the products known so far, and a
retried batch overwrites only its own folder. When the stream has caught up, the
changes are merged by landing order, so the state equals one batch ingest of all
polls however they were split. The merged state is kept as ``<state>/merged/<k>``,
and the next run reads it and the changes after batch ``k`` instead of all changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchpulse import schemas as S
from launchpulse.plans.ingest import IngestState, empty_state, ingest_facts
from launchpulse.plans.observations import product_facts
from launchpulse.plans.state import StateDir
from launchpulse.streaming.source import poll_stream

FIRST = [f for f in S.PRODUCTS if f.name not in ("id", "product_url")]
LAST = [f for f in S.PRODUCT_COUNTS if f.name != "id"]
CHANGES = T.StructType([S.PRODUCTS["id"], *FIRST, *LAST])
BATCH = T.StructType([T.StructField("batch_id", T.LongType())])


def merged_changes(changes: DataFrame) -> DataFrame:
    """One row per product from the changes of all micro-batches."""
    landed = lambda seq, pos: F.struct(F.col(seq), pos.alias("pos"))
    return changes.groupBy("id").agg(
        F.min_by(F.struct(*[f.name for f in FIRST]), landed("first_seq", F.col("first_pos"))).alias("f"),
        F.max_by(F.struct(*[f.name for f in LAST]), landed("last_seq", -F.col("last_pos"))).alias("l"),
    ).select("id", "f.*", "l.*")


def caught_up(state: StateDir) -> DataFrame:
    """The changes of all finished micro-batches merged, starting from what was merged last time."""
    changes = state.read("changes", T.StructType([*CHANGES, *BATCH]))
    last = changes.agg(F.max("batch_id")).first()[0]
    if last is None:
        return merged_changes(changes)
    # A merged table counts once its number is noted, which happens after it is complete.
    merged = state.read("merged_up_to", BATCH).agg(F.max("batch_id")).first()[0]
    if merged is not None:
        earlier = state.read(f"merged/{merged}", CHANGES)
        if merged == last:
            return earlier
        changes = changes.where(F.col("batch_id") > merged).drop("batch_id").unionByName(earlier)
    facts = state.write(f"merged/{last}", merged_changes(changes), CHANGES)
    state.spark.createDataFrame([(last,)], BATCH).write.mode("append").parquet(state.table_path("merged_up_to"))
    return facts


def run_ingest_stream(spark: SparkSession, folder: str, redirects: DataFrame, state_root: str,
                      checkpoint: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> IngestState:
    """Ingest every poll landed so far, resuming from ``checkpoint``; returns the final state."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        StateDir(batch.sparkSession, state_root).write(
            os.path.join("changes", f"batch_id={batch_id}"), product_facts(batch), CHANGES)

    query = (poll_stream(spark, folder, file_glob, max_files_per_trigger).writeStream
             .foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return ingest_facts(empty_state(spark), caught_up(StateDir(spark, state_root)), redirects)
