"""Smallest keys against trying every set of columns, on made-up tables."""

import random
from itertools import combinations

import pytest

from launchpulse.plans.keys import candidate_keys


def plain_keys(columns, rows):
    rows, keys = set(rows), set()
    for width in range(1, len(columns) + 1):
        for at in combinations(range(len(columns)), width):
            if len({tuple(r[i] for i in at) for r in rows}) == len(rows) and not any(set(k) <= set(at) for k in keys):
                keys.add(at)
    return {(",".join(columns[i] for i in at), any(r[i] is None for r in rows for i in at)) for at in keys}


@pytest.mark.parametrize("seed", range(4))
def test_keys_equal_trying_all_sets(spark, seed):
    rnd = random.Random(seed)
    columns = ["a", "b.c", "d", "e", "f"]
    rows = [(rnd.randrange(6), rnd.choice("xyz"), rnd.choice([None, 1, 2, 3, 4]), rnd.choice(["", None, "u", "v"]), rnd.randrange(3 + 9 * seed)) for _ in range(40)]
    rows += rows[:3]
    df = spark.createDataFrame(rows, "a long, `b.c` string, d long, e string, f long")
    found = candidate_keys(spark, {"made_up": df}).collect()
    assert {(r.key, r.has_nulls) for r in found} == plain_keys(columns, rows)
    assert {(r.different_rows, r.copies) for r in found} == {(len(set(rows)), len(rows) - len(set(rows)))}


def test_few_rows(spark):
    keys = lambda rows: {r.key for r in candidate_keys(spark, {"t": spark.createDataFrame(rows, "a long, b string")}).collect()}
    assert keys([]) == keys([(None, None)]) == {"a", "b"}
    assert keys([(1, None), (1, "x"), (1, "x")]) == {"b"}
