"""Core numbers against peeling node by node, on made-up graphs."""

import random

import pytest

from launchpulse.operators.cores import core_numbers


def peeled(links):
    """Core numbers by taking off the node with the fewest links until none is left."""
    near = {}
    for c, p in links:
        near.setdefault(("c", c), set()).add(("p", p))
        near.setdefault(("p", p), set()).add(("c", c))
    cores, k = {}, 0
    while near:
        node = min(near, key=lambda n: (len(near[n]), n))
        k = max(k, len(near[node]))
        cores[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    return cores


@pytest.mark.parametrize("seed", [1, 2])
def test_core_numbers_equal_peeling(spark, seed):
    rnd = random.Random(seed)
    links = [(rnd.randint(0, 25), int(30 * rnd.random() ** 2)) for _ in range(180)]
    links += [(3, p) for p in range(100, 300)]  # many people who have no other company
    links += [(100 + i, 400 + i + j) for i in range(12) for j in (0, 1)]  # a chain
    expected = peeled(links)
    rows = links + links[:5] + [(None, 1), (1, None)]
    companies, people = core_numbers(spark.createDataFrame(rows, "company long, person long"), "company", "person")
    assert {("c", r.company): r.level for r in companies.collect()} | {("p", r.person): r.level for r in people.collect()} == expected
    assert max(expected.values()) > 3


def test_no_links_have_no_cores(spark):
    companies, people = core_numbers(spark.createDataFrame([(None, 1)], "company long, person long"), "company", "person")
    assert companies.count() == people.count() == 0
