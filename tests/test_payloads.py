"""The inventory of JSON fields on made-up bodies."""

from launchpulse.plans.payloads import payload_fields


def test_fields_of_odd_bodies(spark):
    bodies = [(1, '{"a": 1, "A": null, "b": [1.5, "x", [true], {"a.b": {}}]}'), (1, '{"a": 1, "A": null, "b": [1.5, "x", [true], {"a.b": {}}]}'),
              (2, '{"a": "text", "a": 7}'), (3, None), (4, ""), (5, "{} {}"), (6, '{"a": NaN}'), (7, "{'a': 1}"), (8, " null "),
              (9, '{"a": ' + "9" * 5000 + "}"), (10, r'{"\ud800": 1}'), (11, "[" * 500_000), (12, "[]")]
    got = {tuple(r) for r in payload_fields(spark.createDataFrame(bodies, "id long, body string"), "id").collect()}
    assert got == {("$", "object", 4, 4), ("$", "null", 1, 1), ("$", "array", 1, 1), ("$.a", "number", 3, 3), ("$.A", "null", 1, 1),
                   ("$.b", "array", 1, 1), ("$.b[]", "number", 1, 1), ("$.b[]", "string", 1, 1), ("$.b[]", "array", 1, 1),
                   ("$.b[][]", "boolean", 1, 1), ("$.b[]", "object", 1, 1), ("$.b[].a.b", "object", 1, 1), ("$.?", "number", 1, 1)}


def test_no_rows_have_no_fields(spark):
    assert payload_fields(spark.createDataFrame([], "body string")).isEmpty()
