"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_join(big: DataFrame, small: DataFrame, keys, how: str = "inner") -> DataFrame:
    """``big.join(small, keys, how)`` in a form whose hot keys Spark can split at run time.

    Adaptive execution splits an oversized join partition only when both sides
    are shuffled for the join itself. ``small`` often comes out of a
    ``groupBy`` on the same keys and would skip that shuffle, so both sides are
    joined on a one-to-one rewriting of the keys (integers or text). ``small``
    must hold at most one row per key; its other columns must not clash. Rows of
    ``big`` with a NULL key, which a left join keeps, are split like any others.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)

    def rewritten(df: DataFrame, key: str):
        return (F.concat(F.col(key), F.lit("|")) if dict(df.dtypes)[key] == "string"
                else F.bitwise_not(F.col(key)))

    left = big.withColumns({f"_join_{k}": rewritten(big, k) for k in keys})
    right = small.select(*[rewritten(small, k).alias(f"_join_{k}") for k in keys],
                         *[c for c in small.columns if c not in keys])
    names = [f"_join_{k}" for k in keys]
    return left.join(right.hint("merge"), names, how).drop(*names)
