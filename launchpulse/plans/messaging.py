"""Whom to message, and when: short recipient lists and paced sending of a run's outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.config import DEFAULT_RULES, AlertRules
from launchpulse.operators.sequence import global_positions
from launchpulse.operators.skew import split_join
from launchpulse.session import Succession, stored


def fewest_recipients(outbox: DataFrame) -> DataFrame:
    """A short list of handles that together reach every launch in ``outbox``.

    The list grows by the handle that reaches the most launches not yet reached,
    ties going to the smaller handle. A handle that comes before all others with
    whom it shares such a launch will be chosen before any of them, so each round
    picks all of these at once, and the list is the same as one by one.
    Returns ``handle``, ``new_launches`` and ``all_launches``.
    """
    reaches = stored(outbox.select("product_id", "handle").distinct(), "reaches")
    everything = reaches.groupBy("handle").agg(F.count("*").alias("all_launches"))
    left, chosen, rounds = reaches, [], Succession()
    while not left.isEmpty():
        gains = left.groupBy("handle").agg(F.count("*").alias("gain"))
        ranked = rounds.store(split_join(left, gains, "handle").withColumn("order", F.struct((-F.col("gain")).alias("falling"), "handle")), "ranked")
        best = ranked.groupBy("product_id").agg(F.min("order").alias("best"))
        # Chosen if it is the best for all launches that it still reaches.
        won = best.groupBy("best.handle", (-F.col("best.falling")).alias("gain")).agg(F.count("*").alias("new_launches"))
        chosen.append(stored(won.where("new_launches = gain").select("handle", "new_launches"), "chosen"))
        reached = split_join(ranked, chosen[-1], "handle").select("product_id").distinct()
        left = rounds.store(ranked.join(reached, "product_id", "left_anti").select("product_id", "handle"), "reaches")
    if not chosen:
        return everything.select("handle", F.lit(0).cast("long").alias("new_launches"), "all_launches")
    listed = chosen[0]
    for more in chosen[1:]:
        listed = listed.unionByName(more)
    return listed.join(everything, "handle").select("handle", "new_launches", "all_launches")


def paced_outbox(outbox: DataFrame, gap_s: int = 3600, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """``outbox`` with ``planned_offset_s``, so that messages to one handle are ``gap_s`` apart and the run ends as early as that allows.

    The run has as many frames as the busiest handle has messages, each at least
    ``gap_s`` long. Messages are dealt to the frames in turn, those to busy handles
    first, so no handle has two in a frame, and each keeps its place in all of its
    frames. The last frame holds only the last messages to the busiest handles.
    """
    step, apart = rules.send_interval_s, -(-gap_s // rules.send_interval_s)
    counts = outbox.groupBy("handle").agg(F.count("*").alias("own"))
    by_count = counts.groupBy("own").agg(F.count("*").alias("handles"))
    top = by_count.agg(F.max("own").alias("m"), F.max_by("handles", "own").alias("q"), F.sum(F.col("own") * F.col("handles")).alias("n")).first()
    frames, busiest, n = top.m or 1, top.q or 0, top.n or 0
    parts = int(outbox.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = global_positions(split_join(outbox, counts, "handle").withColumn("_falling", -F.col("own")),
                             ["_falling", "handle", "product_id", "user_id"], parts, "_position")
    at, first = F.col("_position") - 1, frames * busiest  # the busiest handles' messages come first
    others, rest = max(frames - 1, 1), n - first
    frame = F.when(at < first, at % frames).otherwise((at - first) % others)
    place = F.when(at < first, F.floor(at / frames)).otherwise(busiest + F.floor((at - first) / others))
    width = busiest + rest // others
    start = frame * width + F.least(frame, F.lit(rest % others)) if width >= apart else frame * apart
    return dealt.select(*outbox.columns, (step * (start + place + 1)).cast("long").alias("planned_offset_s"))
