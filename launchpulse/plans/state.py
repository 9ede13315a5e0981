"""Job state kept as Parquet folders.

Each job reads the state tables it needs and writes every table it changes to
its own folder of the run (``<run>/<step>/<table>``). A folder that can be read
is committed: Spark's output committer only publishes files when the write
job succeeds. The next job reads what the previous one committed, so a run
that stops can resume from the last committed step, and a retried step
overwrites only its own folders. Writing a table also cuts the lineage that
the next job would otherwise recompute after an executor loss.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from launchpulse import schemas as S


class StateDir:
    """One folder of committed state tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table_path(self, name: str) -> str:
        return os.path.join(self.path, name)

    def has(self, name: str) -> bool:
        try:
            self.spark.read.schema(S.STATE.get(name) or S.ALERTS).parquet(self.table_path(name))
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema=None) -> DataFrame:
        """The committed table, or an empty one with the table's schema."""
        schema = schema or S.STATE[name]
        if self.has(name):
            return self.spark.read.schema(schema).parquet(self.table_path(name))
        return self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame, schema=None) -> DataFrame:
        """Commit ``df`` as table ``name`` (replacing a previous attempt) and read it back."""
        schema = schema or S.STATE[name]
        df.select(*schema.fieldNames()).write.mode("overwrite").parquet(self.table_path(name))
        return self.spark.read.schema(schema).parquet(self.table_path(name))
