"""Committed job results for the reports that read them.

Reports such as match rates or stakeholder reach need the tables the jobs
produce from the landed data. :class:`Derived` runs the jobs through
:class:`launchpulse.plans.run.AlertRun` and reads their committed tables, so
every report starts from Parquet files instead of re-deriving the whole job
chain in one plan. Within one application, reports on the same landed files
and parameters share one run folder: a step already committed there is read,
not recomputed. Files that land later start a new run; so does ``fresh=True``.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.config import DEFAULT_AS_OF, DEFAULT_RULES, AlertRules
from launchpulse.plans import alerts, ingest, matching
from launchpulse.plans.run import AlertRun, RunOptions
from launchpulse.session import checkpoint_root, new_run_dir
from launchpulse.sources.landed import LandedTables


def landed_files(spark: SparkSession, base: str) -> tuple:
    """A fingerprint of the landed files: it changes when one is added, replaced or removed."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
             .load(base).select("path", "modificationTime", "length"))
    return tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first())


def shared_run_dir(spark: SparkSession, base: str, as_of: datetime, rules: AlertRules) -> str:
    key = hashlib.sha1(repr((base, landed_files(spark, base), as_of.isoformat(), rules)).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "runs", f"reports-{key}")


class Derived:
    def __init__(self, spark: SparkSession, base: str, rules: AlertRules = DEFAULT_RULES,
                 as_of: datetime = DEFAULT_AS_OF, fresh: bool = False):
        self.spark = spark
        self.landed = LandedTables(spark, base)
        self.rules = rules
        self.as_of = as_of
        run_dir = new_run_dir(spark, "reports") if fresh else shared_run_dir(spark, base, as_of, rules)
        self.run = AlertRun(spark, self.landed, run_dir, options=RunOptions(as_of=as_of, rules=rules))

    @cached_property
    def products(self) -> DataFrame:
        return ingest.product_report(self.run.run_ingest())

    @cached_property
    def stages(self) -> DataFrame:
        t = self.landed
        return matching.product_stages(self.products, t.search_results, t.slug_lookups,
                                       t.startups, self.rules)

    @property
    def links(self) -> DataFrame:
        return self.run.run_match().links

    @property
    def stakeholders(self) -> DataFrame:
        return self.run.run_stakeholders().stakeholders

    @cached_property
    def due(self) -> DataFrame:
        return alerts.due_milestones(self.products, self.landed.notifications, self.as_of,
                                     self.rules, "max")

    @property
    def outbox(self) -> DataFrame:
        return self.run.run_notify()
