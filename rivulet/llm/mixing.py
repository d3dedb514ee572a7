"""Interleaving documents of several sources at target weights, by Pfair scheduling.

Each source's documents are cut into blocks. With a weight of ``w`` of all
slots, block ``i`` may run from slot ``floor(i / w)`` on and must have run by slot
``ceil((i + 1) / w)``. Of the blocks whose time has come, the one with the earliest
deadline takes each slot, so a source is never a whole block ahead of or behind
its weight. Weights are whole shares of a cycle, so one cycle is scheduled and
repeats exactly; a source that has run out leaves its slots to the others. A
cycle is long enough for the smallest weight to have a slot of its own.

Everything is DataFrame expressions. The schedule depends on the shares alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Slots of a cycle, at least.
CYCLE = 1000
BLOCK = 64


def _schedule(shares: Column, period: Column) -> Column:
    """For each slot of one cycle its source number ``i``, by earliest deadline first, and every source's blocks ``before`` it."""

    def slot(state: Column, t: Column) -> Column:
        ready = F.filter(F.transform(F.sequence(F.lit(0), F.size(shares) - 1), lambda i: F.struct(
            (state.done[i] * period < (t + 1) * shares[i]).alias("released"),
            F.ceil((state.done[i] + 1) * period / F.nullif(shares[i], F.lit(0).cast("long"))).alias("deadline"), i.alias("source"))), lambda x: x.released)
        return F.transform(F.array(F.array_min(ready).source), lambda i: F.struct(
            F.transform(state.done, lambda n, k: n + F.when(k == i, 1).otherwise(0)).alias("done"), F.array_append(state.slots, F.struct(i.alias("i"), state.done.alias("before"))).alias("slots")))[0]

    def stretch(state: Column, first: Column) -> Column:
        """The next ``CYCLE`` slots; appending to one long array would copy it each time."""
        slots = F.aggregate(F.sequence(first, F.least(first + CYCLE, period) - 1), F.struct(state.done.alias("done"), F.array().cast(kind).alias("slots")), slot)
        return F.transform(F.array(slots), lambda x: F.struct(x.done.alias("done"), F.array_append(state.stretches, x.slots).alias("stretches")))[0]

    kind = "array<struct<i:int, before:array<bigint>>>"
    start = F.struct(F.transform(shares, lambda _: F.lit(0).cast("long")).alias("done"), F.array().cast(f"array<{kind}>").alias("stretches"))
    return F.flatten(F.aggregate(F.sequence(F.lit(0).cast("long"), period - 1, F.lit(CYCLE).cast("long")), start, stretch).stretches)


def targets(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Each source with its number of documents and its whole share of a cycle.

    Without ``weights`` a source's weight is the square root of its size, which
    lifts small sources. A source that ``weights`` does not name, or whose weight is
    not above zero, has no share; if that is so for all, their weights are equal. A
    null source is a source of its own. A cycle has as many slots as the weights'
    sum is times the smallest, and is held in memory.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.sqrt("n")
    else:
        named = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(named[F.coalesce("source", F.lit(""))], F.lit(0.0))
    every = Window.partitionBy()  # one row for each source
    sizes = sizes.withColumn("w", F.when(weight > 0, weight.cast("double"))).withColumn("w", F.when(F.max("w").over(every).isNull(), 1.0).otherwise(F.col("w")))
    sizes = sizes.withColumn("total", F.sum("w").over(every)).withColumn("cycle", F.greatest(F.lit(CYCLE), F.ceil(F.col("total") / F.min("w").over(every))))
    share = F.greatest(F.lit(1), F.round(F.col("cycle") * F.col("w") / F.col("total")))
    return sizes.select("source", "n", F.when(F.col("w").isNull(), 0).otherwise(share).cast("long").alias("share"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK, seed: int = 42) -> DataFrame:
    """Give every document its place in the mixture.

    Takes ``doc_id``, ``source`` and any other columns, and adds ``position`` (in
    place of a column of that name), a number from 0 without gaps or ties. Within a source, documents are in a
    random order fixed by ``seed``. No row is dropped or repeated: when a source
    ends, the others share its slots at their own proportions. Sources without a
    share come last, one after another. Sources are few
    (up to some thousands); one that holds most rows is numbered in many tasks.
    """
    spark = docs.sparkSession
    table = targets(docs, weights).agg(F.array_sort(F.collect_list(F.struct("source", "n", "share"))).alias("sources")).where(F.size("sources") > 0)
    table = table.withColumn("slots", _schedule(F.col("sources.share"), F.aggregate("sources.share", F.lit(0).cast("long"), lambda a, x: a + x)))
    slots = table.select("sources", F.explode("slots").alias("slot")).select(
        F.col("sources")[F.col("slot.i")].source.alias("of"), F.col("sources")[F.col("slot.i")].share.alias("share"), F.col("slot.before")[F.col("slot.i")].alias("turn"),
        F.zip_with("sources", "slot.before", lambda x, b: F.struct(x.n.alias("n"), x.share.alias("share"), b.alias("before"))).alias("sources"), F.lit(0).cast("long").alias("first"))
    # A source without a share begins where all others, and those without a share that are listed before it, have ended.
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    earlier = F.filter("sources", lambda x, i: (x.share > 0) | (i < F.col("at")))
    slots = slots.union(table.select("sources", F.posexplode("sources").alias("at", "own")).where("own.share = 0").select(
        "own.source", one, none, F.array(F.struct(F.col("own.n"), one, none)), F.aggregate(earlier, none, lambda a, x: a + x.n)))

    # Rank within the source in two steps: ranges of the random key are numbered apart and then put end to end.
    ranges = min(1 << 16, 16 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    part = F.floor(F.shiftright(key, 47) * ranges / (1 << 16)).cast("int")
    sizes = docs.select("source", part.alias("part")).groupBy("source", "part").agg(F.count("*").alias("n"))
    starts = sizes.select(F.col("source").alias("of"), "part", (F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")).alias("start"))
    rows = docs.select("source", F.col("doc_id"), key.alias("key"), part.alias("part"), F.struct(*[c for c in docs.columns if c.lower() != "position"]).alias("row"))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("source", "part").orderBy("key", "doc_id")) - 1)
    rows = rows.join(starts, F.col("source").eqNullSafe(starts["of"]) & (rows["part"] == starts["part"])).select("source", "row", (F.col("rank") + F.col("start")).alias("rank"))

    # As many rows as a cycle has slots: few, unless weights are very far apart.
    number = F.floor(F.col("rank") / block)
    placed = rows.join(F.broadcast(slots), F.col("source").eqNullSafe(F.col("of")) & (number % F.col("share") == F.col("turn")))
    cycle = F.floor(number / F.col("share"))
    ahead = F.aggregate("sources", F.lit(0).cast("long"), lambda a, x: a + F.least(x.n, block * (cycle * x.share + x.before)))
    return placed.select("row", (F.col("first") + ahead + F.col("rank") % block).alias("position")).select("row.*", "position")
