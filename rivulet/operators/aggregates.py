"""Per-key aggregates over keyed records.

Records with a null key or a null value are skipped, as a keyed log aggregate
does. Ordered folds run in two levels: values are ordered and combined inside
each (key, block of log time) in parallel, then the per-block pieces are
joined in block order, so one hot key does not sort all of its values in a
single task.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import time_block
from rivulet.schemas import ARRIVAL_ORDER


def keyed(df: DataFrame) -> DataFrame:
    """Records usable by a keyed aggregate: key and value both present."""
    return df.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def count_per_key(df: DataFrame) -> DataFrame:
    """Records per key."""
    return keyed(df).groupBy("key").agg(F.count(F.lit(1)).alias("record_count"))


def count_per_value(df: DataFrame) -> DataFrame:
    """Regroup on a derived key, the value itself, and count records per value."""
    return (df.where(F.col("value").isNotNull()).groupBy(F.col("value").alias("word"))
            .agg(F.count(F.lit(1)).alias("record_count")))


def _ordered_pieces(df: DataFrame, piece: Column, block_ms: int) -> DataFrame:
    """Per (key, block): the block's values in arrival order as an array of ``piece``."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    blocks = (df.withColumn("_blk", time_block(F.col("log_ts"), block_ms))
              .groupBy("key", "_blk")
              .agg(F.array_sort(F.collect_list(F.struct(order.alias("o"), piece.alias("p")))).alias("_s"),
                   F.count(F.lit(1)).alias("_n")))
    return blocks.withColumn("_s", F.transform("_s", lambda x: x["p"]))


def values_in_order(df: DataFrame, block_ms: int = 1000) -> DataFrame:
    """Per key, all its values in arrival order, repeats kept."""
    pieces = _ordered_pieces(keyed(df), F.col("value"), block_ms)
    return (pieces.groupBy("key")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("_blk").alias("b"), F.col("_s").alias("s"))))
                 .alias("_a"))
            .select("key", F.flatten(F.transform("_a", lambda x: x["s"])).alias("values")))


def reduce_concat_upper(df: DataFrame, block_ms: int = 1000) -> DataFrame:
    """Fold each key's values in arrival order with ``upper(acc) || upper(v)``, the first value as seed.

    A key with one value keeps it unchanged; otherwise the fold equals the
    upper-cased concatenation of all values in order. Columns: key, reduced, record_count.
    """
    k = keyed(df)
    pieces = (_ordered_pieces(k, F.struct(F.col("value").alias("raw"), F.upper("value").alias("up")), block_ms)
              .select("key", "_blk", "_n", F.array_join(F.transform("_s", lambda x: x["up"]), "").alias("_up"),
                      F.element_at("_s", 1)["raw"].alias("_first")))
    return join_pieces(pieces)


def join_pieces(pieces: DataFrame) -> DataFrame:
    """The fold of :func:`reduce_concat_upper` from each block's part of it.

    ``pieces`` has, per ``key`` and block ``_blk``, the upper-cased text ``_up``,
    the first value ``_first`` as it was and the number of values ``_n``.
    """
    per_key = pieces.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_blk").alias("b"), F.col("_up").alias("u")))).alias("_a"),
        F.min_by("_first", "_blk").alias("_first"),
        F.sum("_n").alias("record_count"))
    reduced = F.when(F.col("record_count") == 1, F.col("_first")).otherwise(
        F.array_join(F.transform("_a", lambda x: x["u"]), ""))
    return per_key.select("key", reduced.alias("reduced"), F.col("record_count").cast("long"))


def distinct_values_and_count(df: DataFrame) -> DataFrame:
    """Per key, its distinct values sorted by code point and its record count (repeats included).

    Counting per (key, value) first spreads a hot key over its values before
    the per-key collection.
    """
    pairs = keyed(df).groupBy("key", "value").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("key").agg(F.array_sort(F.collect_list("value")).alias("words"),
                                    F.sum("_n").cast("long").alias("running_count"))


class Fold(NamedTuple):
    """A fold over a key's records in arrival order, in steps that can run on parts of them.

    ``start`` is the state before any record; ``add(state, record)`` takes a record
    with ``value, log_ts, part_no, log_offset``; ``merge(earlier, later)`` joins the
    states of two neighbouring stretches. All three have the same type.
    """

    start: Column
    add: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def ordered_fold(df: DataFrame, fold: Fold, block_ms: int = 1000, fan: int = 1000) -> DataFrame:
    """Per key, the ``state`` that ``fold`` reaches over all its values in arrival order.

    Records are folded inside blocks of log time, and up to ``fan`` neighbouring
    states are merged at a time, so no task holds all records of a frequent key.
    """
    record = F.struct(*ARRIVAL_ORDER, "value")
    states = (keyed(df).groupBy("key", time_block(F.col("log_ts"), block_ms).alias("_at")).agg(F.array_sort(F.collect_list(record)).alias("_all"))
              .select("key", "_at", F.aggregate("_all", fold.start, fold.add).alias("state")))
    for level in (1, 2, 3):
        # The last level takes whatever is left; block numbers of a hundred years end before it.
        at = F.floor(F.col("_at") / fan) if level < 3 else F.lit(0)
        parts = states.groupBy("key", at.cast("long").alias("_next")).agg(F.array_sort(F.collect_list(F.struct("_at", "state"))).alias("_all"))
        states = parts.select("key", F.col("_next").alias("_at"), F.aggregate("_all", fold.start, lambda a, x: fold.merge(a, x["state"])).alias("state"))
    return states.select("key", "state")


def _streaks(**fields: Column) -> Column:
    """State of :func:`longest_streak`: number of records, and its first, last and longest streak."""
    return F.struct(fields["n"].cast("long").alias("n"), *[fields[x].alias(x) for x in ("first", "last", "best")])


def _streak(word: Column, length: Column, since: Column) -> Column:
    return F.struct(word.cast("string").alias("word"), length.cast("long").alias("length"), since.cast("timestamp").alias("since"))


def _merge_streaks(a: Column, b: Column) -> Column:
    first, last = b["first"], a["last"]
    same = last["word"] == first["word"]
    joined = _streak(last["word"], last["length"] + first["length"], last["since"])
    longer = lambda x, y: F.when(x["length"] >= y["length"], x).otherwise(y)  # the earlier one if equal
    merged = _streaks(n=a["n"] + b["n"], first=F.when(same & (a["first"]["length"] == a["n"]), joined).otherwise(a["first"]),
                      last=F.when(same & (b["last"]["length"] == b["n"]), joined).otherwise(b["last"]),
                      best=F.when(same, longer(longer(a["best"], joined), b["best"])).otherwise(longer(a["best"], b["best"])))
    return F.when(a["n"] == 0, b).when(b["n"] == 0, a).otherwise(merged)


def _one_record(record: Column) -> Column:
    streak = _streak(record["value"], F.lit(1), record["log_ts"])
    return _streaks(n=F.lit(1), first=streak, last=streak, best=streak)


def longest_streak() -> Fold:
    """The longest run of one value in a row, the earliest of equally long ones, as ``state.best``."""
    none = _streak(F.lit(None), F.lit(0), F.lit(None))
    return Fold(_streaks(n=F.lit(0), first=none, last=none, best=none), lambda state, record: _merge_streaks(state, _one_record(record)), _merge_streaks)
