"""What the landed JSON bodies hold: every field with its kinds and how often they occur.

Services change their answers without notice. A field that disappears, turns
from a number into text or appears for the first time shows in this inventory
before a job misses it. Bodies are read without a schema, so nothing is overlooked.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.sources.landed import LandedTables

#: Tables with a body, each with the column by which repeated rows are copies, if it has any.
BODIES = {"post_polls": "poll_seq", "search_results": None, "slug_lookups": None, "startups": None,
          "startup_roles": "startup_id", "profiles": None}
KINDS = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
FIELDS = pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string()), ("n", pa.int64())]))


def _no_number(name: str):
    raise ValueError(f"{name} is no JSON number")


def body_fields(body: str | None) -> Counter:
    """How often each ``(path, kind)`` occurs in a body; empty if it is no JSON value or too deeply nested to parse.

    Of a field given twice in an object the last one counts.
    """
    found = Counter()
    try:
        left = [("$", json.loads(body or "", parse_int=float, parse_constant=_no_number))]
    except (ValueError, RecursionError):
        return found
    while left:
        path, value = left.pop()
        found[path, KINDS[type(value)]] += 1
        if isinstance(value, dict):
            left.extend((f"{path}.{name}", inner) for name, inner in value.items())
        elif isinstance(value, list):
            left.extend((f"{path}[]", inner) for inner in value)
    return found


def payload_fields(bodies: DataFrame, key: str | None = None) -> DataFrame:
    """``path``, ``kind``, ``occurrences`` and ``bodies`` (those with at least one) over the column ``body``.

    Rows equal in ``key`` are copies and count once. Bodies are reduced to their
    fields before copies are looked for, so they aren't shuffled themselves.
    """
    @F.arrow_udf("array<struct<path:string,kind:string,n:bigint>>")
    def fields(texts: pa.Array) -> pa.Array:
        plain = lambda path: path.encode("utf-8", "replace").decode()  # half a surrogate pair is no text
        return pa.array([[{"path": plain(path), "kind": kind, "n": n} for (path, kind), n in body_fields(text.as_py()).items()]
                         for text in texts], FIELDS)

    found = bodies.select(*[key] if key else [], fields("body").alias("fields"))
    found = found.dropDuplicates([key]) if key else found
    # The outer form keeps Spark from testing the array first, which would read each body twice.
    return (found.select(F.inline_outer("fields")).where("path IS NOT NULL").groupBy("path", "kind")
            .agg(F.sum("n").alias("occurrences"), F.count("*").alias("bodies")))


def payload_profile(landed: LandedTables) -> DataFrame:
    """The fields of all landed bodies by table."""
    profile = None
    for name, key in BODIES.items():
        part = payload_fields(getattr(landed, name), key).select(F.lit(name).alias("table_name"), "*")
        profile = part if profile is None else profile.unionByName(part)
    return profile
