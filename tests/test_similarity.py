"""Similar texts against a comparison of all with all. All names are made up."""

import json
import random

import pytest

from launchpulse import queries
from launchpulse.operators.similarity import similar_texts
from launchpulse.plans.matching import company_name_matches
from tests.builders import table


def grams(text):
    return {text[i:i + 3] for i in range(len(text) - 2)}


def plain_pairs(left, right, limit):
    found = {}
    for a in set(left) - {None}:
        for b in set(right) - {None}:
            x, y = grams(a), grams(b)
            if x and y and len(x & y) / len(x | y) >= limit:
                found[a, b] = len(x & y) / len(x | y)
    return found


@pytest.mark.parametrize("limit", [0.5, 0.8, 1.0])
def test_similar_texts_equal_comparing_all(spark, limit):
    rnd = random.Random(1)
    name = lambda: "".join(rnd.choices("abc ", k=rnd.randint(1, 12)))
    odd = [None, "", "ab", "abc", "日本語の名前", "日本語の名", "😀😀😀", "aaaaaaaaaaaa", "aaa"]
    left, right = [name() for _ in range(200)] + odd * 2, [name() for _ in range(200)] + odd
    frame = lambda texts: spark.createDataFrame([(t,) for t in texts], "text string")
    got = similar_texts(frame(left), frame(right), limit).collect()
    assert len({(r.left, r.right) for r in got}) == len(got)
    assert {(r.left, r.right): r.similarity for r in got} == pytest.approx(plain_pairs(left, right, limit))


def test_sets_are_compared_only_where_bounds_allow_a_match(spark):
    texts = spark.createDataFrame([("blue whale",), ("white whale",)], "text string")
    plan = similar_texts(texts, texts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("array_intersect(") == plan.count("THEN array_intersect(") > 0


def test_names_are_compared_without_case_and_extra_space(spark):
    products = spark.createDataFrame([(1, " Blue\t\nWhale "), (2, "blue whale"), (3, None), (4, " \n"), (5, "Blue Whale"), (6, "x")], "id long, name string")
    links = spark.createDataFrame([(5, 9), (2, None)], "product_id long, al_company_id long")
    body = lambda i, n: json.dumps({"id": i, "name": n})
    startups = table(spark, "startups", [(9, body(9, "BLUE whale")), (8, body(0, "blue whale")), (7, body(7, None)), (6, body(6, "X")), (5, "{}")])
    got = {tuple(r) for r in company_name_matches(products, links, startups).collect()}
    assert got == {(1, 9, 1.0), (2, 9, 1.0), (6, 6, 1.0)}


def test_name_matches_of_all_landed_tables(spark, root):
    base = str(root / "sf0.01")
    found = queries.company_name_matches(spark, base)
    linked = queries.match_job(spark, base).where("al_company_id IS NOT NULL")
    assert found.count() > 0 and found.join(linked, "product_id").isEmpty()
