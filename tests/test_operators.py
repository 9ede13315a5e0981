"""Generic operators against brute-force versions on made-up rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from launchpulse.operators.graph import connected_components, link_components
from launchpulse.operators.sequence import global_positions, prefix_max_before
from launchpulse.operators.sketches import heavy_hitters
from launchpulse.operators.skew import split_join


def test_global_positions_match_row_number(spark):
    rnd = random.Random(1)
    data = [(rnd.randrange(20), rnd.choice(["a", "b", None]), rnd.randrange(5)) for _ in range(500)]
    df = spark.createDataFrame(data, "p bigint, h string, u bigint")
    got = sorted((r.p, r.h or "", r.u, r.position) for r in global_positions(df, ["p", "h", "u"], 7).collect())
    expected = sorted(data, key=lambda x: (x[0], x[1] is not None, x[1] or "", x[2]))
    assert [g[3] for g in got] == list(range(1, 501))
    by_pos = [(g[0], g[1], g[2]) for g in sorted(got, key=lambda g: g[3])]
    assert by_pos == [(p, h or "", u) for p, h, u in expected]


def test_prefix_max_before_matches_loop(spark):
    rnd = random.Random(2)
    data = [(rnd.choice([1, 2, 2, 2]), seq, rnd.randrange(1000)) for seq in range(300)]
    df = spark.createDataFrame(data, "g bigint, o bigint, v bigint")
    got = {(r.g, r.o): r.m for r in prefix_max_before(df, "g", "o", "v", "m", block=16).collect()}
    for g, o, _ in data:
        earlier = [v for g2, o2, v in data if g2 == g and o2 < o]
        assert got[(g, o)] == (max(earlier) if earlier else None)


def test_split_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, None if i % 5 == 0 else "hot" if i % 3 else f"k{i % 7}") for i in range(3000)], "id bigint, k string")
    small = spark.createDataFrame([("hot", 1), ("k1", 2), ("k3", 3)], "k string, v bigint")
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in big.join(small, "k", how).select("id", "k", "v").collect())
        salted = sorted(tuple(r) for r in split_join(big, small, "k", how).select("id", "k", "v").collect())
        assert plain == salted


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(60), rnd.randrange(40)) for _ in range(70)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for c, p in edges:
        parent[find(("c", c))] = find(("p", p))
    groups = {}
    for c, _ in edges:
        groups.setdefault(find(("c", c)), set()).add(c)
    expected = {c: min(g) for g in groups.values() for c in g}
    df = spark.createDataFrame(edges, "company bigint, person bigint")
    got = {r.company: r.component for r in connected_components(df, "company", "person").collect()}
    assert got == expected


def test_a_long_chain_of_links_is_one_component(spark):
    ids = list(range(300))
    random.Random(9).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (900, 901), (950, 950), (None, 4)], "a bigint, b bigint")
    got = {r.node: r.component for r in link_components(links, "a", "b").collect()}
    assert got == {**dict.fromkeys(ids, 0), 900: 900, 901: 900, 950: 950}


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(4)
    items = ["big"] * 3000 + ["mid"] * 150 + ["edge"] * 110 + ["small"] * 40 + [f"u{i}" for i in range(6700)]
    rnd.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "origin string").repartition(6)
    n = len(items)
    got = {r.origin: r.est_rows for r in heavy_hitters(df, "origin", 0.01).collect()}
    truth = {x: items.count(x) for x in set(items)}
    assert {x for x, c in truth.items() if c >= 0.01 * n} <= set(got)
    assert all(truth[x] >= 0.005 * n for x in got)
    assert all(truth[x] <= got[x] <= truth[x] + 0.005 * n for x in got)


def test_window_group_limit_keeps_plan_distributed(spark):
    from launchpulse.plans.launches import daily_leaderboard
    from tests.builders import polls_df, post
    polls = polls_df(spark, [(1, [post(i, i) for i in range(30)])])
    plan = daily_leaderboard(polls)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert Window is not None and F is not None
