"""Mergeable sketches for dashboard-grade counts over all history.

Each helper is a single aggregate expression that Spark evaluates partially
on every task and merges after the shuffle, so a hot group (one feed day, one
marketplace origin) costs one small sketch per task, never its rows.

* :func:`distinct_estimate` - HyperLogLog (DataSketches, ``lg_k`` = 14: about
  0.8 % standard error, and exact in practice for small sets, which the
  sketch keeps as a list of coupons).
* :func:`quantiles` - Greenwald-Khanna ``percentile_approx``: the returned
  value's rank is within ``n / accuracy`` of the exact rank.
* :func:`heavy_hitters` - frequent-items sketch (``approx_top_k``): estimates
  never fall below the true count and exceed it by a small fraction of all
  rows, bounded by ``max_tracked``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: Column, lg_k: int = 14) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def quantiles(col: Column, qs, accuracy: int = 10000) -> Column:
    return F.percentile_approx(col, list(qs), accuracy)


def heavy_hitters(df: DataFrame, item: str, min_share: float, report_share: float | None = None,
                  max_tracked: int = 10000) -> DataFrame:
    """Items holding at least ``min_share`` of the rows, with estimated counts.

    Items are reported when their estimate reaches ``report_share`` of all
    rows (default: three quarters of ``min_share``). An estimate exceeds the
    true count by at most about ``3.5 / (0.75 * max_tracked)`` of all rows, so
    every item at ``min_share`` is reported and no item far below it is.
    """
    report_share = min_share * 0.75 if report_share is None else report_share
    k = int(1 / report_share) + 1
    sketch = df.agg(
        F.count(F.col(item)).alias("_n"),
        F.expr(f"approx_top_k({item}, {k}, {max_tracked})").alias("_top"))
    return (sketch.select("_n", F.explode("_top").alias("_t"))
            .where(F.col("_t.count") >= F.col("_n") * F.lit(report_share))
            .select(F.col("_t.item").alias(item), F.col("_t.count").cast("bigint").alias("est_rows")))
