"""Centrality against a direct solution of its equations, on a made-up graph."""

import random

import numpy as np
import pytest

from launchpulse.operators.influence import link_scores


def test_scores_equal_a_direct_solution(spark):
    rnd = random.Random(6)
    links = sorted({(rnd.randint(0, 30), int(40 * rnd.random() ** 2)) for _ in range(90)} | {(7, p) for p in range(100, 160)} | {(50, 200)})
    nodes = sorted({("c", c) for c, _ in links} | {("p", p) for _, p in links})
    at = {node: i for i, node in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for c, p in links:
        step[at["c", c], at["p", p]] = step[at["p", p], at["c", c]] = 1
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step / step.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    got = link_scores(spark.createDataFrame(links, "company long, person long"), "company", "person").collect()
    assert {r.person: r.score for r in got} == pytest.approx({p: exact[i] for (kind, p), i in at.items() if kind == "p"}, rel=1e-5)
    assert {r.person: r.links for r in got} == {p: int(step[i].sum()) for (kind, p), i in at.items() if kind == "p"}
    assert link_scores(spark.createDataFrame([], "company long, person long"), "company", "person").count() == 0
