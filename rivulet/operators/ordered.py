"""Order-dependent running values computed without one task per group.

Arrival order matters for latest-value tables, changelog positions, as-of
lookups and partition time. A plain window over a whole key or log partition
puts every row of that group in one task, which does not scale when a key or
a partition carries a large share of the data. These helpers split each group
into blocks that are monotone in the order (for example one second of log
time), compute the running value inside each block with a window over
(group, block), and combine it with an exclusive prefix over per-block
summaries. The prefix table has one row per (group, block), so it grows with
the time span, not with the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK = "_blk"


def time_block(ts: Column, block_ms: int) -> Column:
    """Block number of a timestamp: its epoch milliseconds divided by ``block_ms``."""
    return F.floor(F.unix_millis(ts) / F.lit(block_ms)).cast("long")


def prior_max(df: DataFrame, by: list[str], order: list[Column | str], block: Column, value: Column,
              out: str) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows of the same ``by`` group strictly earlier in ``order``.

    ``block`` must be non-decreasing along ``order`` within a group and
    ``order`` must be a total order within a group. Null values are ignored;
    ``out`` is null when no earlier row has a value. A struct value whose first
    fields are the order columns yields the latest earlier row's payload.
    """
    d = df.withColumns({_BLK: block, "_pv": value})
    blocks = d.groupBy(*by, _BLK).agg(F.max("_pv").alias("_bmax"))
    before = blocks.withColumn(
        "_before", F.max("_bmax").over(Window.partitionBy(*by).orderBy(_BLK)
                                       .rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_bmax")
    inside = d.withColumn(
        "_inside", F.max("_pv").over(Window.partitionBy(*by, _BLK).orderBy(*order)
                                     .rowsBetween(Window.unboundedPreceding, -1)))
    joined = inside.join(before, on=[*by, _BLK], how="left")
    return joined.withColumn(out, F.greatest("_inside", "_before")).drop(_BLK, "_pv", "_inside", "_before")


def running_position(df: DataFrame, by: list[str], order: list[Column | str], block: Column, out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row among its ``by`` group in ``order``.

    Same block requirement as :func:`prior_max`; rows must already be one per record.
    """
    d = df.withColumn(_BLK, block)
    blocks = d.groupBy(*by, _BLK).agg(F.count(F.lit(1)).alias("_bn"))
    before = blocks.withColumn(
        "_before", F.coalesce(F.sum("_bn").over(Window.partitionBy(*by).orderBy(_BLK)
                                                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_bn")
    inside = d.withColumn("_inside", F.row_number().over(Window.partitionBy(*by, _BLK).orderBy(*order)))
    joined = inside.join(before, on=[*by, _BLK], how="left")
    return joined.withColumn(out, (F.col("_before") + F.col("_inside")).cast("long")).drop(_BLK, "_inside", "_before")
