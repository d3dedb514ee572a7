"""Runs of log offsets: what a partition's log holds, kept as ranges in place of single records.

A log partition numbers its records without gaps, so what was read of it is a few
ranges, however long the log. Offsets are worked on in blocks of fixed size, which
spreads one busy partition over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Offsets in a block: few enough for one task to sort a block's whole records in memory.
BLOCK = 1 << 16

_PARTITION = ["topic", "part_no"]
#: How figures of neighbouring runs add up.
_MEASURES = {"row_count": F.sum, "repeat_count": F.sum, "first_ts": F.min, "last_ts": F.max}


def _block(offset: str, block: int) -> Column:
    return F.floor(F.col(offset) / block)


def in_blocks(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Records with the block of their offset as ``_block``. One they have is kept: rows cached by block are then not shuffled by it again."""
    return records if "_block" in records.columns else records.withColumn("_block", _block("log_offset", block))


def join_runs(runs: DataFrame, by: list[str] = _PARTITION) -> DataFrame:
    """Join runs (``first_offset, last_offset``) that follow each other without a gap inside ``by``; none may overlap."""
    order = Window.partitionBy(*by).orderBy("first_offset")
    begins = F.when(F.lag("last_offset").over(order) == F.col("first_offset") - 1, None).otherwise(F.col("first_offset"))
    marked = runs.withColumn("_begins", begins).withColumn("_run", F.max("_begins").over(order))
    return marked.groupBy(*by, "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        *[total(name).alias(name) for name, total in _MEASURES.items() if name in runs.columns]).drop("_run")


def offset_runs(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """The unbroken runs of offsets in every log partition, each as long as possible.

    Returns ``topic, part_no, first_offset, last_offset``; ``row_count`` with copies,
    ``repeat_count`` (rows beyond the first of an offset), ``first_ts`` and
    ``last_ts``. Runs are found inside blocks, and only those that reach a block's
    edge are then joined, so no task sees a whole partition however many gaps it has.
    """
    offsets = records.groupBy(*_PARTITION, "log_offset").agg(F.count("*").alias("row_count"), F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts"))
    single = offsets.select(*_PARTITION, _block("log_offset", block).alias("_block"), F.col("log_offset").alias("first_offset"), F.col("log_offset").alias("last_offset"),
                            "row_count", (F.col("row_count") - 1).alias("repeat_count"), "first_ts", "last_ts")
    runs = join_runs(single, [*_PARTITION, "_block"]).drop("_block").withColumn(
        "_edge", (F.pmod("first_offset", F.lit(block)) == 0) | (F.pmod("last_offset", F.lit(block)) == block - 1))
    return join_runs(runs.where("_edge").drop("_edge")).unionByName(runs.where("not _edge").drop("_edge"))


def add_seen(seen: DataFrame, records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Ranges of seen offsets with those of ``records``, none of which they held before."""
    offset = F.col("log_offset")
    fresh = join_runs(in_blocks(records, block).select(*_PARTITION, "_block", offset.alias("first_offset"), offset.alias("last_offset")), [*_PARTITION, "_block"])
    return join_runs(seen.select(*_PARTITION, "first_offset", "last_offset").unionByName(fresh.drop("_block")))


def unseen(records: DataFrame, seen: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each record once, without those whose offset lies in a range of ``seen``.

    Records and ranges are sorted together by block, and a record is new if all
    that comes before it ends before it.
    """
    given = seen.select(*_PARTITION, F.explode(F.sequence(_block("first_offset", block), _block("last_offset", block))).alias("_block"),
                        F.col("first_offset").alias("_first"), F.col("last_offset").alias("_last"), F.lit(False).alias("_record"))
    rows = in_blocks(records, block).withColumns({"_first": F.col("log_offset"), "_last": F.col("log_offset"), "_record": F.lit(True)})
    before = Window.partitionBy(*_PARTITION, "_block").orderBy("_first", "_record").rowsBetween(Window.unboundedPreceding, -1)
    both = rows.unionByName(given, allowMissingColumns=True).withColumn("_before", F.max("_last").over(before))
    return both.where("_record and (_before is null or _before < log_offset)").select(records.columns)
