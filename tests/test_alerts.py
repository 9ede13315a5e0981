"""The milestone gate, replay and the outbox."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from launchpulse import schemas as S
from launchpulse.config import DEFAULT_RULES
from launchpulse.plans import alerts
from tests.builders import T0, polls_df, post, table

AS_OF = datetime(2024, 11, 5, 20, 0, tzinfo=timezone.utc)


def products(spark, rows):
    """rows: (id, votes)."""
    data = [(pid, f"P{pid}", T0, f"https://launches.example/r/{pid}", v, 0) for pid, v in rows]
    return spark.createDataFrame(
        data, "id bigint, name string, created_at timestamp, redirect_url string, "
              "votes_count bigint, comments_count bigint")


def ledger(spark, rows):
    return spark.createDataFrame(rows, S.NOTIFICATIONS)


GATE = [  # votes, ledger, alerts with history='max', alerts with history='each'
    (None, [], 0, 0), (50, [], 0, 0), (51, [], 1, 1), (100, [60], 0, 0), (101, [60], 1, 1),
    (250, [], 1, 1), (150, [100], 0, 0), (130, [60, 120], 0, 1), (250, [60, 120], 1, 2),
]


@pytest.mark.parametrize("votes,history,n_max,n_each", GATE)
def test_gate(spark, votes, history, n_max, n_each):
    p = products(spark, [(1, votes)])
    led = ledger(spark, [(1, v) for v in history]) if history else spark.createDataFrame([], S.NOTIFICATIONS)
    assert alerts.due_milestones(p, led, AS_OF, DEFAULT_RULES, "max").count() == n_max
    assert alerts.due_milestones(p, led, AS_OF, DEFAULT_RULES, "each").count() == n_each


def test_cutoff_excludes_exact_midnight(spark):
    midnight = datetime(2024, 11, 5, 8, 0, tzinfo=timezone.utc)
    df = spark.createDataFrame([(1, midnight), (2, datetime(2024, 11, 5, 8, 0, 1, tzinfo=timezone.utc))],
                               "id bigint, created_at timestamp")
    assert [r.id for r in alerts.created_after(df, AS_OF).collect()] == [2]


@pytest.mark.parametrize("seq,expected", [
    ([60, 100, 150], [(1, 50, 60), (3, 100, 150)]),
    ([100, 150, 250], [(1, 50, 100), (3, 200, 250)]),
    ([40, None, 55, 49, 70, 101], [(3, 50, 55), (6, 100, 101)]),
])
def test_replay_examples(spark, seq, expected):
    polls = polls_df(spark, [(i + 1, [post(7, v)]) for i, v in enumerate(seq)])
    got = alerts.replay(polls, spark.createDataFrame([], S.NOTIFICATIONS)).collect()
    assert sorted((r.poll_seq, r.tier, r.votes_count) for r in got) == expected


def replay_by_loop(seqs, seeds):
    out = []
    for pid, votes in seqs.items():
        state = seeds.get(pid, 0)
        for i, v in enumerate(votes):
            tier = max([t for t in (50, 100, 200) if v is not None and v > t], default=None)
            if tier is not None and tier > state:
                out.append((pid, i + 1, tier, v))
                state = v
    return sorted(out)


def test_replay_equals_a_plain_loop(spark):
    import random
    rnd = random.Random(5)
    seqs = {pid: [rnd.choice([None, rnd.randrange(0, 300)]) for _ in range(12)] for pid in range(1, 40)}
    seeds = {pid: rnd.choice([0, 40, 60, 120, 199]) for pid in range(1, 40, 3)}
    polls = polls_df(spark, [(i + 1, [post(pid, seqs[pid][i]) for pid in seqs]) for i in range(12)])
    led = ledger(spark, [(p, s) for p, s in seeds.items()] + [(1, None)])
    got = alerts.replay(polls, led).collect()
    assert sorted((r.product_id, r.poll_seq, r.tier, r.votes_count) for r in got) == replay_by_loop(seqs, seeds)


def outbox_inputs(spark, name="Widget"):
    due = spark.createDataFrame(
        [(1, name, "https://launches.example/r/1", 120, None, 100),
         (2, "Gadget", "https://launches.example/r/2", 60, None, 50),
         (3, "Tool", "https://launches.example/r/3", 70, None, 50)],
        "id bigint, name string, redirect_url string, votes_count bigint, notified_votes bigint, tier bigint")
    links = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (3, None)], S.LINKS)
    people = spark.createDataFrame(
        [(10, 100, "{}", "ann"), (10, 101, "{}", "bob"), (10, 102, "{}", None), (20, 200, "{}", "")],
        S.STAKEHOLDERS)
    shorts = table(spark, "short_links", [("https://launches.example/r/1", "https://s.example/1"),
                                          ("https://launches.example/r/2", None)])
    return due, links, people, shorts


def test_outbox_messages(spark):
    due, links, people, shorts = outbox_inputs(spark, name="$$ app")
    rows = alerts.outbox_messages(due, links, people, shorts).orderBy("send_offset_s").collect()
    # Product 1 is linked twice to company 10, so each of its two handles gets two messages.
    assert [(r.product_id, r.handle, r.send_offset_s) for r in rows] == [
        (1, "ann", 10), (1, "ann", 20), (1, "bob", 30), (1, "bob", 40)]
    for r in rows:
        assert r.message.startswith("@" + r.handle + " ")
        assert r.message.count("$$ app") == 1 and r.message.count("https://s.example/1") == 1
        assert r.message in [t.format(handle=r.handle, name="$$ app", url="https://s.example/1")
                             for t in DEFAULT_RULES.templates[100]]


def test_null_name_renders_empty_and_choice_is_stable(spark):
    due, links, people, shorts = outbox_inputs(spark, name=None)
    a = {(r.user_id, r.send_offset_s): r.message for r in alerts.outbox_messages(due, links, people, shorts).collect()}
    b = {(r.user_id, r.send_offset_s): r.message
         for r in alerts.outbox_messages(due.repartition(5), links.repartition(3), people, shorts, parts=3).collect()}
    assert a == b
    assert all("None" not in m for m in a.values())


def test_silent_alerts_and_ledger(spark):
    due, links, people, shorts = outbox_inputs(spark)
    reasons = {r.product_id: r.reason for r in alerts.silent_alerts(due, links, people, shorts).collect()}
    assert reasons == {2: "no_recipients", 3: "no_company"}
    led = alerts.record_alerts(spark.createDataFrame([(1, 120)], S.NOTIFICATIONS), due)
    assert sorted(tuple(r) for r in led.collect()) == [(1, 120), (2, 60), (3, 70)]
