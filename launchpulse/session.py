"""Where jobs keep their state and cut lineage.

State folders and checkpoints live under the shared folder the cluster names
in ``spark.checkpoint.dir``. Only a local-mode session without that setting
(tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="launchpulse-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's state and outputs."""
    return os.path.join(checkpoint_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read fixed rows: a lost executor costs a re-read, not a
    recomputation, and ids drawn while writing never change.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Succession:
    """Tables stored one after another, each made from the one before, whose files then go.

    Loops and chains of stages so take the space of two steps, however many they
    have. Only the last table can be read later on.
    """

    def __init__(self) -> None:
        self._last: str | None = None

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Like :func:`stored`; removes the table that this object stored before."""
        spark, path = df.sparkSession, new_run_dir(df.sparkSession, label)
        df.write.parquet(path)
        if self._last:
            old = spark._jvm.org.apache.hadoop.fs.Path(self._last)
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        self._last = path
        return spark.read.schema(df.schema).parquet(path)
