"""Retail order analytics over the order log.

Orders are decoded from JSON, collapsed to one row per log record, and
aggregated per store (``location_id``) and order type. Aggregates use
``count`` and exact decimal ``sum`` so Spark combines them map-side before the
shuffle; a store with a large share of the orders therefore costs one partial
row per task, not a hot reducer.
"""

from __future__ import annotations

from operator import ge, le

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.codec import ANALYTICS, OrderRules, decode_orders
from rivulet.functions.time import instant_to_local
from rivulet.operators.windows import tumbling, with_event_time, within_grace
from rivulet.schemas import MONEY_SUM
from rivulet.session import materialize
from rivulet.sources.topics import one_per_record, read_orders

# Result-type names used by the order queries and the order types they select.
RESULT_TYPES = {"general_orders": "GENERAL", "restaurant_orders": "RESTAURANT"}

WINDOW = "30 seconds"
GRACE_SECONDS = 15

_ORDER_COLS = ["part_no", "log_offset", "log_ts", "key", "order_id", "location_id", "order_type",
               "final_amount", "ordered_at"]


def order_type_of(result_type: str) -> str:
    """Order type for a result-type name; anything else is an error."""
    if result_type not in RESULT_TYPES:
        raise ValueError(f"unknown order result type {result_type!r}; expected one of {sorted(RESULT_TYPES)}")
    return RESULT_TYPES[result_type]


# Decoded columns the store aggregates need, and those event-time jobs need.
TOTALS_COLS = ["location_id", "order_type", "final_amount"]
TIMED_COLS = ["log_ts", "location_id", "order_type", "final_amount", "ordered_at"]


def decoded_orders(raw: DataFrame, rules: OrderRules = ANALYTICS, extra: list[str] | None = None,
                   columns: list[str | Column] | None = None) -> DataFrame:
    """Valid orders of a raw order log, one row per record, narrow columns only.

    The payload is parsed before de-duplication so the de-duplicating shuffle
    carries decoded fields rather than whole JSON texts. ``columns`` limits
    the decoded columns carried (the record id is always kept), so the scan and
    the shuffle hold only what the job uses; it may also name columns made from them.
    """
    keep = _ORDER_COLS if columns is None else ["part_no", "log_offset", *columns]
    cols = ["topic", *keep, "is_valid", *(extra or [])]
    decoded = one_per_record(decode_orders(raw, rules, keep_invalid=True).select(*cols))
    # Filtering after the de-duplicating aggregate keeps Catalyst from pushing the
    # validity test into the scan, where it would re-parse the payload per field.
    return decoded.where(F.col("is_valid")).drop("is_valid")


def valid_orders(spark: SparkSession, data_dir: str, rules: OrderRules = ANALYTICS,
                 extra: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Valid orders read from the ``order_log`` table of a data folder."""
    raw = read_orders(spark, data_dir)
    return decoded_orders(raw, rules, extra, columns)


# ---------------------------------------------------------------- running totals

def count_per_store(orders: DataFrame) -> DataFrame:
    """Order count per (location_id, order_type)."""
    return orders.groupBy("location_id", "order_type").agg(F.count(F.lit(1)).alias("order_count"))


def revenue_per_store(orders: DataFrame) -> DataFrame:
    """Order count and exact revenue (sum of final amounts) per (location_id, order_type)."""
    return orders.groupBy("location_id", "order_type").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("final_amount").cast(MONEY_SUM).alias("revenue"))


def orders_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders per store and order type over the whole log."""
    return count_per_store(valid_orders(spark, data_dir, columns=TOTALS_COLS)).select(
        "location_id", "order_type", "order_count")


def orders_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order count and exact revenue per store and order type."""
    return revenue_per_store(valid_orders(spark, data_dir, columns=TOTALS_COLS)).select(
        "location_id", "order_type", F.col("order_count").alias("running_order_count"),
        F.col("revenue").alias("running_revenue"))


# ---------------------------------------------------------------- event time and windows

def event_time_extract(spark: SparkSession, data_dir: str, utc_offset_minutes: int = -360) -> DataFrame:
    """Event time per order: orderedDateTime at fixed UTC-6, else its log partition's time so far."""
    rules = OrderRules(strict=False, order_type="string", location=False)
    timed = with_event_time(materialize(valid_orders(spark, data_dir, rules, columns=["log_ts", "ordered_at"])),
                            utc_offset_minutes=utc_offset_minutes)
    return timed.select("part_no", "log_offset", "event_time", "from_fallback")


def timed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders with event time and partition time (see :func:`with_event_time`)."""
    return with_event_time(materialize(valid_orders(spark, data_dir, columns=TIMED_COLS)))


def windowed(orders: DataFrame, revenue: bool) -> DataFrame:
    """Order count, and revenue if asked for, per store, type and event-time window."""
    w = tumbling(F.col("event_time"), WINDOW)
    aggs = [F.count(F.lit(1)).alias("order_count")]
    if revenue:
        aggs.append(F.sum("final_amount").cast(MONEY_SUM).alias("revenue"))
    g = orders.groupBy("location_id", "order_type", w.alias("w")).agg(*aggs)
    measures = ["order_count", "revenue"] if revenue else ["order_count"]
    return g.select("location_id", "order_type", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), *measures)


def with_grace(orders: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Keep orders whose window is still open: window end + grace > partition time."""
    end = tumbling(F.col("event_time"), WINDOW).end
    return orders.where(within_grace(end, F.col("partition_time"), grace_seconds))


def window_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders per store, type and 30-second event-time window; no late drops."""
    return windowed(timed_orders(spark, data_dir), revenue=False)


def window_tumbling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and exact revenue per store, type and 30-second window; no late drops."""
    return windowed(timed_orders(spark, data_dir), revenue=True)


def window_grace(spark: SparkSession, data_dir: str, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Windowed counts and revenue where orders count until 15 s after their window ends."""
    return windowed(with_grace(timed_orders(spark, data_dir), grace_seconds), revenue=True)


def window_bounds_local(spark: SparkSession, data_dir: str, zone: str = "America/Chicago") -> DataFrame:
    """Windowed order counts with bounds shown as wall-clock time in ``zone`` (daylight saving included)."""
    w = window_tumbling_count(spark, data_dir)
    return w.select("location_id", "order_type",
                    instant_to_local(F.col("window_start"), zone).alias("start_local"),
                    instant_to_local(F.col("window_end"), zone).alias("end_local"),
                    "order_count")


def late_orders_by_store(spark: SparkSession, data_dir: str, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Per store and type: orders on time, late but within grace, and dropped as too late.

    Only orders with their own orderedDateTime are classified.
    """
    t = timed_orders(spark, data_dir).where(~F.col("from_fallback"))
    end = tumbling(F.col("event_time"), WINDOW).end
    pt = F.col("partition_time")
    status = (F.when(pt.isNull() | (end > pt), "on_time")
              .when(within_grace(end, pt, grace_seconds), "late_kept")
              .otherwise("dropped"))
    s = t.withColumn("status", status)
    return s.groupBy("location_id", "order_type").agg(
        F.count_if(F.col("status") == "on_time").alias("on_time"),
        F.count_if(F.col("status") == "late_kept").alias("late_kept"),
        F.count_if(F.col("status") == "dropped").alias("dropped"))


# ---------------------------------------------------------------- queries over results
#
# Each takes ``stored``, a maintained result table (location_id, order_type, order_count, revenue and, for
# windows, window_start and window_end), and reads only that. Without it, the results come from the order log.

def _totals(spark: SparkSession, data_dir: str | None, stored: DataFrame | None) -> DataFrame:
    return revenue_per_store(valid_orders(spark, data_dir, columns=TOTALS_COLS)) if stored is None else stored


def query_count_by_type(spark: SparkSession, data_dir: str | None, result_type: str = "general_orders",
                        stored: DataFrame | None = None) -> DataFrame:
    """Every store's order count for one order type."""
    t = order_type_of(result_type)
    return query_count_all(spark, data_dir, stored).where(F.col("order_type") == t).select("location_id", "order_count")


def query_count_by_location(spark: SparkSession, data_dir: str | None, result_type: str = "general_orders",
                            location_id: str = "store_17", stored: DataFrame | None = None) -> DataFrame:
    """One store's order count for one type; no row when the store has none."""
    return query_count_by_type(spark, data_dir, result_type, stored).where(F.col("location_id") == location_id)


def query_count_all(spark: SparkSession, data_dir: str | None, stored: DataFrame | None = None) -> DataFrame:
    """Counts for both order types, one row per store and type, tagged with the type."""
    return _totals(spark, data_dir, stored).select("location_id", "order_count", "order_type")


def query_revenue_by_type(spark: SparkSession, data_dir: str | None, result_type: str = "general_orders",
                          stored: DataFrame | None = None) -> DataFrame:
    """Every store's running count and revenue for one order type."""
    t = order_type_of(result_type)
    return query_revenue_all(spark, data_dir, stored).where(F.col("order_type") == t)


def query_revenue_by_location(spark: SparkSession, data_dir: str | None, result_type: str = "general_orders",
                              location_id: str = "store_17", stored: DataFrame | None = None) -> DataFrame:
    """One store's running count and revenue for one type; no row when the store has none."""
    return query_revenue_by_type(spark, data_dir, result_type, stored).where(F.col("location_id") == location_id)


def query_revenue_all(spark: SparkSession, data_dir: str | None, stored: DataFrame | None = None) -> DataFrame:
    """Running count and revenue for both order types."""
    return _totals(spark, data_dir, stored).select("location_id", "order_type", F.col("order_count").alias("running_order_count"),
                                                   F.col("revenue").alias("running_revenue"))


def _window_totals(spark: SparkSession, data_dir: str | None, stored: DataFrame | None) -> DataFrame:
    g = window_grace(spark, data_dir) if stored is None else stored
    return g.select("location_id", "order_count", "order_type", F.col("window_start").alias("start_window"),
                    F.col("window_end").alias("end_window"), "revenue")


def query_window_count_by_type(spark: SparkSession, data_dir: str | None, result_type: str = "general_orders",
                               stored: DataFrame | None = None) -> DataFrame:
    """30-second windowed order counts (with grace) of one order type."""
    t = order_type_of(result_type)
    return query_window_count_all(spark, data_dir, stored).where(F.col("order_type") == t)


def query_window_count_all(spark: SparkSession, data_dir: str | None, stored: DataFrame | None = None) -> DataFrame:
    """30-second windowed order counts (with grace) of both types."""
    return _window_totals(spark, data_dir, stored).drop("revenue")


def query_window_count_range(spark: SparkSession, data_dir: str | None, from_time: str | None = None,
                             to_time: str | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Windowed counts whose window start lies in [from_time, to_time] (UTC, both ends inclusive).

    A missing bound leaves that side open; a reversed range gives no rows. Of a
    stored table kept by ``window_date``, only the range's dates are read.
    """
    bounds = [(ge, from_time), (le, to_time)]
    if stored is not None and "window_date" in stored.columns:
        for holds, time in bounds:
            stored = stored if time is None else stored.where(holds(F.col("window_date"), F.lit(time).cast("timestamp_ntz").cast("date")))
    w = query_window_count_all(spark, data_dir, stored)
    for holds, time in bounds:
        w = w if time is None else w.where(holds(F.col("start_window"), _utc(time)))
    return w


def _utc(text: str):
    """A UTC timestamp literal independent of the session time zone."""
    wall = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.lit(text).cast("timestamp_ntz"))
    return wall.cast("timestamp")


def query_window_revenue_by_type(spark: SparkSession, data_dir: str | None, result_type: str = "general_orders",
                                 stored: DataFrame | None = None) -> DataFrame:
    """30-second windowed order count and revenue (with grace) of one order type."""
    t = order_type_of(result_type)
    g = _window_totals(spark, data_dir, stored).where(F.col("order_type") == t)
    return g.select("location_id", F.col("order_count").alias("running_order_count"),
                    F.col("revenue").alias("running_revenue"), "order_type", "start_window", "end_window")
