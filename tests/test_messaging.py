"""Recipient lists, paced messages and vote bursts against plain loops. All rows are made up."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from launchpulse.plans.bursts import vote_bursts
from launchpulse.plans.messaging import fewest_recipients, paced_outbox
from tests.builders import T0, polls_df, post

OUTBOX = "product_id long, user_id long, handle string"


def plain_cover(reaches):
    left, listed = set(reaches), {}
    while left:
        gains = Counter(h for _, h in left)
        best = min(gains, key=lambda h: (-gains[h], h.encode()))
        listed[best] = gains[best]
        done = {p for p, h in left if h == best}
        left = {(p, h) for p, h in left if p not in done}
    return {(h, n, sum(x == h for _, x in set(reaches))) for h, n in listed.items()}


def test_recipient_list_equals_choosing_one_by_one(spark):
    rnd = random.Random(2)
    rows = [(rnd.randint(1, 60), i, rnd.choice("abcdefghijklmnopqrstuvwé") * rnd.randint(1, 2)) for i in range(200)]
    got = fewest_recipients(spark.createDataFrame(rows + rows[:5], OUTBOX)).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain_cover([(p, h) for p, _, h in rows]))
    assert fewest_recipients(spark.createDataFrame([], OUTBOX)).count() == 0


@pytest.mark.parametrize("counts", [[], [1] * 5, [3], [4, 4, 3, 3, 2, 1], [3, 3] + [2] * 400 + [1] * 50, [5] + [4] * 360 + [3] * 7])
def test_paced_messages_keep_the_gap_and_end_early(spark, counts):
    rows = [(p, h, f"h{h}") for h, own in enumerate(counts) for p in range(own)]
    got = paced_outbox(spark.createDataFrame(rows, OUTBOX)).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(rows)
    times = [r.planned_offset_s for r in got]
    assert len(set(times)) == len(times) and all(t > 0 and t % 10 == 0 for t in times)
    by_handle = defaultdict(list)
    for r in got:
        by_handle[r.handle].append(r.planned_offset_s)
    assert all(b - a >= 3600 for own in map(sorted, by_handle.values()) for a, b in zip(own, own[1:]))
    if counts:
        assert max(times) == 10 * max(len(rows), 360 * (max(counts) - 1) + counts.count(max(counts)))


def plain_bursts(points):
    """The cheapest choice of intervals by trying all."""
    rate = points[-1][1] / (points[-1][0] - points[0][0])
    steps = list(zip(points, points[1:]))
    best = (0.0, 0, [])
    for mask in range(1, 1 << len(steps)):
        cost, runs = 0.0, []
        for i, ((t, v), (u, w)) in enumerate(steps):
            if mask >> i & 1:
                cost += 2 * rate * (u - t) - (w - v) * math.log(3)
                if i and mask >> (i - 1) & 1:
                    runs[-1] = (runs[-1][0], u, runs[-1][2] + w - v)
                else:
                    cost += 3
                    runs.append((t, u, w - v))
        if (cost, mask.bit_count()) < (best[0] - 1e-9, 0):
            best = (cost, mask.bit_count(), runs)
    return best[2]


def test_bursts_equal_trying_all_choices(spark):
    rnd = random.Random(4)
    polls, expected = [], set()
    minutes = sorted(rnd.sample(range(1, 400), 9))
    votes = {p: [] for p in range(1, 40)}
    for seq in minutes:
        for p, own in votes.items():
            own.append(None if rnd.random() < 0.1 else max([v for v in own if v is not None], default=0) + rnd.choice([-3, 0, 0, 1, 2, 30, 60]))
        polls.append((seq, [post(p, own[-1]) for p, own in votes.items()]))
    for p, own in votes.items():
        points = [(0, 0)]
        for t, v in zip(minutes, own):
            if v is not None:
                points.append((t, max(v, points[-1][1])))
        if len(points) > 1:
            expected |= {(p, a, b, n) for a, b, n in plain_bursts(points)}
    at = lambda time: int((time.replace(tzinfo=T0.tzinfo) - T0) / timedelta(minutes=1))
    got = {(r.product_id, at(r.started_at), at(r.ended_at), r.votes_gained) for r in vote_bursts(polls_df(spark, polls)).collect()}
    assert got == expected and len(got) > 20
