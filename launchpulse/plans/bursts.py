"""When a launch took off: runs of intervals in which votes came much faster than on average."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.plans.observations import product_facts
from launchpulse.sources.landed import poll_posts

BURST = "struct<started_at:timestamp,ended_at:timestamp,votes_gained:bigint>"


def vote_bursts(polls: DataFrame, faster: float = 3.0, price: float = 3.0) -> DataFrame:
    """``product_id``, ``started_at``, ``ended_at`` and ``votes_gained`` of each burst of votes.

    A launch's votes are thought to come at its average rate, and ``faster`` times
    that in a burst; an interval belongs to a burst if that makes its votes more
    likely. ``price`` is what each burst must be worth, so that chance alone gives
    none. A single pass over the intervals keeps the cheapest history that ends
    outside a burst and the cheapest that ends in one; of equally cheap ones, that
    with fewer intervals in bursts. Falling counts add nothing.
    """
    created = product_facts(polls).select(F.col("id").alias("product_id"), "created_at").where("created_at IS NOT NULL")
    seen = (poll_posts(polls).where("votes_count IS NOT NULL").select(F.col("id").alias("product_id"), "polled_at", "votes_count")
            .join(created, "product_id").where("polled_at > created_at")
            .groupBy("product_id", "created_at", "polled_at").agg(F.max("votes_count").alias("votes"))
            .groupBy("product_id", "created_at").agg(F.array_sort(F.collect_list(F.struct("polled_at", "votes"))).alias("points")))
    rate = F.greatest(F.array_max("points.votes"), F.lit(0)) / F.expr("unix_micros(element_at(points, -1).polled_at) - unix_micros(created_at)")
    # out: cost, number of intervals in bursts, bursts; inside: the same, then start and votes of the open burst.
    none = f"CAST(array() AS array<{BURST}>)"
    start = f"""named_struct('at', created_at, 'votes', 0L, 'out', struct(0D AS cost, 0 AS n, {none} AS bursts),
        'inside', struct(double('infinity') AS cost, 0 AS n, {none} AS bursts, created_at AS since, 0L AS votes))"""
    closed = """struct(s.inside.cost AS cost, s.inside.n AS n, array_append(s.inside.bursts,
        struct(s.inside.since AS started_at, s.at AS ended_at, s.inside.votes AS votes_gained)) AS bursts)"""
    gain = "greatest(p.votes - s.votes, 0L)"
    cost = f"({faster - 1} * rate * (unix_micros(p.polled_at) - unix_micros(s.at)) - {gain} * {math.log(faster)!r}D)"
    step = f"""named_struct('at', p.polled_at, 'votes', greatest(s.votes, p.votes), 'out', least(s.out, {closed}), 'inside', least(
        struct(s.out.cost + {price} + {cost} AS cost, s.out.n + 1 AS n, s.out.bursts AS bursts, s.at AS since, {gain} AS votes),
        struct(s.inside.cost + {cost} AS cost, s.inside.n + 1 AS n, s.inside.bursts AS bursts, s.inside.since AS since, s.inside.votes + {gain} AS votes)))"""
    best = F.expr(f"aggregate(points, {start}, (s, p) -> {step}, s -> least(s.out, {closed}).bursts)")
    return seen.withColumn("rate", rate).select("product_id", F.inline(best))
