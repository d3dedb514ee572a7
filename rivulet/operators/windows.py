"""Event-time windows with grace, and keyed window counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.time import local_to_instant_ms
from rivulet.operators.ordered import prior_max, time_block


def with_event_time(df: DataFrame, local: str = "ordered_at", utc_offset_minutes: int = -360,
                    block_ms: int = 1000, by: str = "part_no", seen: DataFrame | None = None) -> DataFrame:
    """Assign event time the way a per-partition timestamp extractor does.

    ``event_time`` is the local date-time read at a fixed UTC offset, cut to
    milliseconds. ``partition_time`` is the greatest event time among earlier
    rows of the same log partition in arrival order (log_ts, log_offset); a
    row without a local time falls back to it (``from_fallback``) and is
    dropped when there is none. Rows must be one per record. ``seen`` gives, by
    partition, the greatest event time (``seen_time``) of rows before these.
    """
    d = df.withColumn("_own_time", local_to_instant_ms(F.col(local), utc_offset_minutes))
    d = prior_max(d, [by], ["log_ts", "log_offset"], time_block(F.col("log_ts"), block_ms),
                  F.col("_own_time"), "partition_time")
    if seen is not None:
        before = seen.select(F.col(by).alias("_by"), "seen_time")
        d = (d.join(before, d[by] == before["_by"], "left")
             .withColumn("partition_time", F.greatest("partition_time", "seen_time")).drop("_by", "seen_time"))
    return (d.withColumn("from_fallback", F.col("_own_time").isNull())
            .withColumn("event_time", F.coalesce("_own_time", "partition_time"))
            .where(F.col("event_time").isNotNull())
            .drop("_own_time"))


def tumbling(ts: Column, size: str) -> Column:
    """Epoch-aligned tumbling window [start, start + size) of a timestamp."""
    return F.window(ts, size)


def within_grace(window_end: Column, partition_time: Column, grace_seconds: int) -> Column:
    """True unless the window closed: end + grace <= the partition time seen so far."""
    closes = window_end + F.make_dt_interval(secs=F.lit(grace_seconds))
    return partition_time.isNull() | (closes > partition_time)


def keyed_window_counts(df: DataFrame, ts: str, size_seconds: int, slide_seconds: int | None = None) -> DataFrame:
    """Records per key and event-time window (tumbling, or sliding when ``slide_seconds`` is given).

    Null keys are ignored; every record counts (no late drops).
    """
    size = f"{size_seconds} seconds"
    w = F.window(ts, size) if slide_seconds is None else F.window(ts, size, f"{slide_seconds} seconds")
    return (df.where(F.col("key").isNotNull())
            .groupBy("key", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "record_count"))
