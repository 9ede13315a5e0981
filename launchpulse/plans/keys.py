"""Which columns identify a row: the smallest sets of columns whose values never repeat.

Loads and joins rely on keys that landed tables don't declare. A service that
starts to answer twice for one request shows here as a key that is gone.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchpulse.session import stored

KEYS = "table_name string, key string, has_nulls boolean, different_rows long, copies long"


def _short(df: DataFrame, column: str) -> Column:
    """The column, with a text as its digest, so that long bodies aren't shuffled."""
    name = f"`{column}`"
    return (F.unhex(F.sha2(name, 256)) if dict(df.dtypes)[column] == "string" else F.col(name)).alias(column)


def minimal_keys(rows: DataFrame, n: int) -> list[tuple[str, ...]]:
    """All sets of columns that tell the ``n`` different ``rows`` apart and have no smaller such set inside.

    Sets are tried by their number of columns, all of one size in a single pass. A
    set has at most as many different values as its parts multiplied, so sets for
    which that is less than ``n`` aren't counted. NULL counts as a value. In a
    table of at most one row every column is a key.
    """
    sizes, keys = {(): 1}, []
    for width in range(1, len(rows.columns) + 1):
        open_sets = [s for s in combinations(rows.columns, width) if not any(set(k) <= set(s) for k in keys)]
        bounds = {s: min(sizes[s[:i] + s[i + 1:]] * sizes.get(s[i:i + 1], n) for i in range(width)) for s in open_sets}
        counted = [s for s in open_sets if bounds[s] >= n]
        if counted:
            different = [F.count_distinct(F.struct(*[f"`{c}`" for c in s])) for s in counted]
            bounds.update(zip(counted, rows.agg(*different).first()))
        keys += [s for s in counted if bounds[s] == n]
        sizes.update(bounds)
    return keys


def candidate_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Each table's smallest keys, their columns joined by commas.

    Rows that landed more than once, alike in all columns, count once; ``copies``
    says how many more there were. ``has_nulls`` tells whether any column of the key holds NULL.
    """
    found = []
    for name, df in tables.items():
        rows = stored(df.select(*[_short(df, c) for c in df.columns]).groupBy(*[f"`{c}`" for c in df.columns]).agg(F.count("*").alias("_times")), "rows")
        own = rows.drop("_times")
        n, landed, *filled = rows.agg(F.count("*"), F.sum("_times"), *[F.count(f"`{c}`") for c in own.columns]).first()
        partly = {c for c, k in zip(own.columns, filled) if k < n}
        found += [(name, ",".join(key), not partly.isdisjoint(key), n, (landed or 0) - n) for key in minimal_keys(own, n)]
    return spark.createDataFrame(found, KEYS)
