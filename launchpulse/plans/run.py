"""A scheduled run: ingest, match, stakeholders and notify, in that order.

Each step reads the state the previous step committed and commits its own
tables to ``<run>/<step>/``; the ingest step also sets aside polls that cannot
be ingested in ``<run>/ingest/poll_quarantine``, feeds only the rest and notes in ``polls_read`` how
far it read; a small ``done`` table marks the step finished.
Restarting the same run skips finished steps and resumes from their
committed state. A run can start from the state of an earlier run
(``previous``), in which case polls already read, ingested products, linked products,
fetched companies and recorded alerts are skipped, so rerunning on the same
input writes no new links, stakeholders, ledger rows or messages.

The notify step writes the outbox before it writes the ledger. If it stops in
between, the retry reads the old ledger, recomputes the same messages and
replaces its own outbox folder, so no message is lost or doubled.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchpulse import schemas as S
from launchpulse.config import DEFAULT_AS_OF, DEFAULT_RULES, AlertRules
from launchpulse.plans import alerts, ingest, matching, stakeholders
from launchpulse.plans.polls import split_facts
from launchpulse.plans.state import StateDir
from launchpulse.session import checkpoint_root
from launchpulse.sources.landed import LandedTables

STEPS = ("ingest", "match", "stakeholders", "notify")
_DONE = T.StructType([T.StructField("step", T.StringType())])
QUARANTINE = T.StructType([T.StructField("poll_seq", T.LongType()), T.StructField("day", T.DateType()),
                           T.StructField("reason", T.StringType()), T.StructField("n_bad", T.LongType())])

POLLS_READ = T.StructType([T.StructField("last_seq", T.LongType())])


def _checkpoint(df: DataFrame) -> DataFrame:
    """Persist an intermediate result several tables of a step are written from.

    A reliable checkpoint lives in the session's checkpoint folder, so a lost
    executor does not send the step back to the landed responses.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@dataclass
class RunOptions:
    as_of: datetime = DEFAULT_AS_OF
    rules: AlertRules = field(default_factory=lambda: DEFAULT_RULES)
    stakeholder_key: str = "person"
    mark_stakeholders_attempted: bool = True
    outbox_parts: int | None = None


class AlertRun:
    """One run folder holding each step's committed state."""

    def __init__(self, spark: SparkSession, landed: LandedTables, run_dir: str,
                 previous: str | None = None, options: RunOptions | None = None,
                 ledger: DataFrame | None = None, upstream: "AlertRun | None" = None,
                 own_steps=STEPS):
        """``upstream`` supplies the committed results of the steps not in ``own_steps``.

        A job that only needs fresh output of its own step (for example
        matching from empty link state) can take the products of an ingest
        already committed on the same landed data instead of ingesting again.
        """
        self.spark = spark
        self.landed = landed
        self.run_dir = run_dir
        self.previous = previous
        self.options = options or RunOptions()
        self._ledger = ledger
        self.upstream = upstream
        self.own_steps = tuple(own_steps)

    def _delegate(self, name: str):
        return self.upstream if self.upstream is not None and name not in self.own_steps else None

    def step(self, name: str) -> StateDir:
        return StateDir(self.spark, os.path.join(self.run_dir, name))

    def _prev(self, name: str) -> StateDir | None:
        return StateDir(self.spark, os.path.join(self.previous, name)) if self.previous else None

    def done(self, name: str) -> bool:
        return self.step(name).has("done")

    def _finish(self, name: str) -> None:
        self.step(name).write("done", self.spark.createDataFrame([(name,)], _DONE), _DONE)

    def _start(self, name: str) -> StateDir:
        prev = self._prev(name)
        return prev if prev is not None else StateDir(self.spark, os.path.join(self.run_dir, "_empty"))

    # ---- steps -----------------------------------------------------------
    def run_ingest(self) -> ingest.IngestState:
        up = self._delegate("ingest")
        if up is not None:
            return up.run_ingest()
        out = self.step("ingest")
        if not self.done("ingest"):
            before = self._start("ingest")
            start = ingest.IngestState.read(before)
            facts, quarantine = split_facts(self.new_polls(before, out), materialize=_checkpoint)
            out.write("poll_quarantine", quarantine, QUARANTINE)
            ingest.ingest_facts(start, facts, self.landed.redirects).write(out)
            self._finish("ingest")
        return ingest.IngestState.read(out)

    def new_polls(self, before: StateDir, out: StateDir) -> DataFrame:
        """Polls landed since a finished ingest in ``before``, up to the last one there is now.

        ``poll_seq`` is the order of landing, so polls taken earlier but landed late are new.
        """
        polls = self.landed.post_polls
        read = before.read("polls_read", POLLS_READ).first() if before.has("done") else None
        after = read.last_seq if read else None
        last = polls.agg(F.max("poll_seq")).first()[0]
        last = max((x for x in (after, last) if x is not None), default=None)
        out.write("polls_read", self.spark.createDataFrame([(last,)], POLLS_READ), POLLS_READ)
        polls = polls.where(F.col("poll_seq") <= F.lit(last).cast("bigint"))
        return polls if after is None else polls.where(F.col("poll_seq") > after)

    def products(self) -> DataFrame:
        return ingest.product_report(self.run_ingest())

    def run_match(self) -> matching.MatchState:
        up = self._delegate("match")
        if up is not None:
            return up.run_match()
        out = self.step("match")
        if not self.done("match"):
            products = self.products()
            start = matching.MatchState.read(self._start("match"))
            matching.match(start, products, self.landed.search_results, self.landed.slug_lookups,
                           self.landed.startups, self.options.rules,
                           materialize=_checkpoint).write(out)
            self._finish("match")
        return matching.MatchState.read(out)

    def run_stakeholders(self) -> stakeholders.StakeholderState:
        up = self._delegate("stakeholders")
        if up is not None:
            return up.run_stakeholders()
        out = self.step("stakeholders")
        if not self.done("stakeholders"):
            links = self.run_match().links
            start = stakeholders.StakeholderState.read(self._start("stakeholders"))
            stakeholders.fetch_stakeholders(
                start, links, self.landed.startup_roles, self.landed.profiles,
                self.options.rules, self.options.stakeholder_key,
                self.options.mark_stakeholders_attempted).write(out)
            self._finish("stakeholders")
        return stakeholders.StakeholderState.read(out)

    def starting_ledger(self) -> DataFrame:
        """All alerts that count as sent: those in the given ledger and those of the earlier run.

        A given ledger adds to the earlier run's, so alerts sent live in between are
        never repeated. Without either, the landed notifications count.
        """
        prev = self._prev("notify")
        earlier = prev.read("notifications") if prev is not None and prev.has("done") else None
        if earlier is None or self._ledger is None:
            return next(x for x in (earlier, self._ledger, self.landed.notifications) if x is not None)
        return alerts.notified_levels(earlier.unionByName(self._ledger.select(*earlier.columns)))

    def ledger(self) -> DataFrame:
        """The notification ledger after this run's alerts."""
        self.run_notify()
        return self.step("notify").read("notifications")

    def run_notify(self) -> DataFrame:
        up = self._delegate("notify")
        if up is not None:
            return up.run_notify()
        out = self.step("notify")
        if not self.done("notify"):
            o = self.options
            products = self.products()
            links = self.run_match().links
            people = self.run_stakeholders().stakeholders
            ledger = self.starting_ledger()
            due = alerts.due_milestones(products, ledger, o.as_of, o.rules, "max")
            outbox = alerts.outbox_messages(due, links, people, self.landed.short_links,
                                            o.rules, o.outbox_parts)
            out.write("outbox", outbox, S.OUTBOX)
            out.write("notifications", alerts.record_alerts(ledger, due))
            self._finish("notify")
        return out.read("outbox", S.OUTBOX)

    def run_all(self) -> DataFrame:
        """Run every step not yet done and return the outbox."""
        self.run_ingest()
        self.run_match()
        self.run_stakeholders()
        return self.run_notify()
