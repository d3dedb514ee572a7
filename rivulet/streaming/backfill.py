"""Repairing stored windowed results after late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.windows import tumbling, with_event_time, within_grace
from rivulet.plans.orders import GRACE_SECONDS, TIMED_COLS, WINDOW, decoded_orders
from rivulet.schemas import MONEY_SUM, RECORD_ID
from rivulet.session import materialize
from rivulet.sources.topics import read_orders
from rivulet.streaming.jobs import repaired_windows, window_results, with_window_date
from rivulet.streaming.runner import job_dir

LOG_TABLES = ("order_log", "order_log_next")


def continued_orders(spark: SparkSession, data_dir: str, log_tables: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """Valid orders with event and partition time over a log kept in several tables, oldest first.

    Each table goes on from the partition times of those before it. A record
    delivered again in a later table counts in the first that holds it.
    """
    parts, delivered, seen = [], None, None
    for table in log_tables:
        raw = read_orders(spark, data_dir, table)
        fresh = raw if delivered is None else raw.join(delivered, RECORD_ID, "left_anti")
        part = materialize(with_event_time(materialize(decoded_orders(fresh, columns=TIMED_COLS)), seen=seen))
        ids = raw.select(*RECORD_ID)
        delivered = ids if delivered is None else delivered.unionByName(ids)
        newest = part.select("part_no", F.col("event_time").alias("seen_time"))
        newest = newest if seen is None else newest.unionByName(seen)
        seen = newest.groupBy("part_no").agg(F.max("seen_time").alias("seen_time"))
        parts.append(part)
    orders = parts[0]
    for part in parts[1:]:
        orders = orders.unionByName(part)
    return orders


def late_orders_backfill(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Complete count and revenue of every 30-second window that lost orders to the grace rule.

    The complete values go into the windowed results stored under ``state_dir``
    (see :func:`~rivulet.streaming.jobs.order_window_results_stream`), where
    :func:`~rivulet.streaming.jobs.window_results` shows them; other windows stay
    as they are. Where nothing is stored yet, the windows are stored first as the
    grace rule leaves them. A window that is complete already is not written again.
    """
    base = job_dir(spark, "order_window_results", state_dir)
    w = tumbling(F.col("event_time"), WINDOW)
    kept = within_grace(w.end, F.col("partition_time"), grace_seconds)
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)
    windows = materialize(continued_orders(spark, data_dir).groupBy("location_id", "order_type", w.alias("w")).agg(
        F.count_if(kept).alias("kept_count"), total(F.when(kept, F.col("final_amount"))).alias("kept_revenue"),
        F.count(F.lit(1)).alias("order_count"), total(F.col("final_amount")).alias("revenue")
    ).select("location_id", "order_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "kept_count", "kept_revenue", "order_count", "revenue"))
    late = windows.where(F.col("order_count") > F.col("kept_count"))

    repairs = repaired_windows(base)
    if window_results(spark, base).isEmpty():
        repairs.append(with_window_date(windows.where(F.col("kept_count") > 0).select(
            "location_id", "order_type", "window_start", "window_end",
            F.col("kept_count").alias("order_count"), F.col("kept_revenue").alias("revenue"))))
    complete = with_window_date(late).select(*repairs.schema.names)
    stored = window_results(spark, base).select(*repairs.schema.names)
    changed = materialize(complete.join(stored, repairs.schema.names, "left_anti"))
    if not changed.isEmpty():
        repairs.append(changed)
    return late
