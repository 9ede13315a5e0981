"""Order-dependent operators that stay distributed.

* :func:`global_positions` numbers rows 1..n in a total order without moving
  all rows into one task: rows are range-partitioned on the order, numbered
  within their range, and each range adds the sizes of the ranges before it.
  The ranges are written once: drawn again, their bounds could differ.
  Only one row per range (at most ``parts`` rows) is ever gathered.
* :func:`prefix_max_before` gives, per row, the maximum of a value over the
  earlier rows of its group. Rows are cut into fixed-size blocks of the order
  key, so a hot group spreads over many tasks; one row per block carries the
  maxima of the earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchpulse.session import stored


def global_positions(df: DataFrame, order_cols, parts: int, name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_cols`` order."""
    ranged = stored(df.repartitionByRange(parts, *order_cols).withColumn("_pid", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: bounded by ``parts``, so the running sum may use one task.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_base") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_base"))


def prefix_max_before(df: DataFrame, group: str, order: str, value: str, out: str,
                      block: int = 100_000) -> DataFrame:
    """Add ``out``: max of ``value`` over rows of the same ``group`` with smaller ``order``.

    ``order`` must be an integer column unique within a group. NULL when there
    is no earlier row.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / block))
    in_block = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    per_block = blocked.groupBy(group, "_blk").agg(F.max(value).alias("_bmax"))
    earlier_blocks = Window.partitionBy(group).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_block.select(group, "_blk", F.max("_bmax").over(earlier_blocks).alias("_carry"))
    return (blocked.withColumn("_inb", F.max(value).over(in_block))
            .join(carry, [group, "_blk"], "left")
            .withColumn(out, F.greatest("_inb", "_carry"))
            .drop("_blk", "_inb", "_carry"))
