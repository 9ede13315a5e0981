"""Keyed writes over immutable DataFrames.

A keyed table here is a DataFrame with a key; a write is a function
``(state, batch) -> new state``. Each helper first expects the batch reduced to
one row per key (by an explicit order such as ``poll_seq``), then combines it
with the state using anti joins and unions, so Spark plans each write as one
shuffle on the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys):
    return [keys] if isinstance(keys, str) else list(keys)


def insert_if_absent(state: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Rows of ``batch`` whose key is new are added; existing rows are never changed."""
    keys = _keys(keys)
    new = batch.join(state.select(*keys), keys, "left_anti")
    return state.unionByName(new.select(*state.columns))


def upsert(state: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Rows of ``batch`` replace the state's rows with the same key, or are added."""
    keys = _keys(keys)
    kept = state.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*state.columns))


def update_from(state: DataFrame, updates: DataFrame, keys, columns) -> DataFrame:
    """Set ``columns`` from ``updates`` on rows whose key matches; never inserts.

    A matched NULL is a legal new value, so this is not a ``coalesce``.
    """
    keys = _keys(keys)
    marked = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                            F.lit(True).alias("_matched"))
    joined = state.join(marked, keys, "left")
    out = [F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
           if c in columns else F.col(c) for c in state.columns]
    return joined.select(*out)


def pending(work: DataFrame, ledger: DataFrame, work_keys, ledger_keys=None) -> DataFrame:
    """Rows of ``work`` with no entry in ``ledger``: a work queue as an anti join."""
    work_keys = _keys(work_keys)
    ledger_keys = _keys(ledger_keys or work_keys)
    cond = reduce(lambda a, b: a & b,
                  [work[w] == ledger[l] for w, l in zip(work_keys, ledger_keys)])
    return work.join(ledger, cond, "left_anti")


def append_new_pairs(ledger: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Append distinct ``rows`` whose full key (NULL-safe) is not in the ledger yet."""
    keys = _keys(keys)
    fresh = rows.select(*keys).distinct()
    cond = reduce(lambda a, b: a & b, [fresh[k].eqNullSafe(ledger[k]) for k in keys])
    return ledger.unionByName(fresh.join(ledger.select(*keys), cond, "left_anti"))


def keep_latest(state: DataFrame, batch: DataFrame, keys, order) -> DataFrame:
    """Upsert where the row with the largest ``order`` per key wins.

    Unlike :func:`upsert`, a late copy of an old observation cannot overwrite a
    newer one, so applying batches in any grouping gives the same table.
    ``order`` is a list of columns compared left to right.
    """
    keys = _keys(keys)
    cols = [c for c in state.columns]
    both = state.unionByName(batch.select(*cols))
    key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    rest = [c for c in cols if c not in keys]
    return (both.groupBy(*keys).agg(F.max_by(F.struct(*rest), key).alias("_r"))
            .select(*keys, "_r.*"))
