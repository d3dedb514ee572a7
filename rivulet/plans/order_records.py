"""Record-level jobs over the order log: decode, encode, route, project, explode, re-key and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.codec import (ANALYTICS, REVENUE, STRICT, OrderRules, decode_orders, encode_order,
                                     order_outcome)
from rivulet.operators.quality import skip_counted
from rivulet.operators.windows import with_event_time
from rivulet.plans.orders import TOTALS_COLS, decoded_orders, revenue_per_store, valid_orders
from rivulet.plans.stores import STORE_COLUMNS, current_stores
from rivulet.plans.stores import sink_print as stores_printed
from rivulet.schemas import MONEY_SUM
from rivulet.session import materialize
from rivulet.sources.sinks import envelope, print_lines, publish, read_topic, write_topic
from rivulet.sources.topics import one_per_record, read_orders
from rivulet.streaming.runner import job_dir

ROUTES = [("general_orders", "GENERAL"), ("restaurant_orders", "RESTAURANT")]


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``orders`` topic as read (copies included)."""
    return read_orders(spark, data_dir)


def whole_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order record, with its payload as read."""
    return one_per_record(order_log(spark, data_dir).select("topic", "part_no", "log_offset", "log_ts", "key", "payload"))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order record decoded under strict rules, invalid ones marked with an error instead of dropped."""
    d = decode_orders(order_log(spark, data_dir), STRICT, keep_invalid=True)
    out = d.select("topic", "part_no", "log_offset", "is_valid", "order_id", "location_id", "final_amount",
                   "order_type", "line_items", "ordered_at", "error")
    return one_per_record(out).drop("topic")


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly valid orders re-encoded as compact JSON in the producer's layout."""
    d = decoded_orders(order_log(spark, data_dir), STRICT, extra=["line_items"])
    return d.select("part_no", "log_offset",
                    encode_order(F.col("order_id"), F.col("location_id"), F.col("final_amount"),
                                 F.col("order_type"), F.col("line_items"), F.col("ordered_at")).alias("json"))


def decode_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per log partition and decode outcome (null, empty, malformed, invalid, ok)."""
    recs = one_per_record(order_outcome(order_log(spark, data_dir)).select("topic", "part_no", "log_offset",
                                                                          "outcome"))
    return recs.groupBy("part_no", "outcome").agg(F.count(F.lit(1)).alias("record_count"))


_SKIP_RULES = OrderRules(strict=False, order_type="exact_or_null", location=False)


def decode_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable orders only; dropped records are counted, never fatal."""
    return decode_skip_observed(spark, data_dir)[0]


def decode_skip_observed(spark: SparkSession, data_dir: str):
    """:func:`decode_skip` plus the Observation holding kept and dropped counts after an action."""
    recs = one_per_record(order_log(spark, data_dir).select("topic", "part_no", "log_offset", "key", "payload"))
    d = decode_orders(recs, _SKIP_RULES, keep_invalid=True)
    kept, obs = skip_counted(d, F.col("is_valid"), "order_decode")
    return kept.select("part_no", "log_offset", "order_id", "location_id", "order_type", "final_amount"), obs


DEAD_LETTER_TOPIC = "recovererDLQ"
CHECKED_TOPIC = "orders_checked"


def dead_letter(spark: SparkSession, data_dir: str, out_dir: str | None = None, main_topic: str = CHECKED_TOPIC) -> DataFrame:
    """Write decodable order records to ``main_topic`` and the rest to the dead-letter topic; return the latter.

    One pass and one partitioned write: each record goes to exactly one topic
    folder with its partition number, offset and key; dead letters keep the
    payload byte for byte and add a ``reason``. Null payloads are deletes, not
    errors, and stay in the main topic. Unknown fields are tolerated.
    """
    out_dir = job_dir(spark, "dead_letter", out_dir)
    d = decode_orders(whole_records(spark, data_dir), _SKIP_RULES, keep_invalid=True)
    bad = F.col("payload").isNotNull() & ~F.col("is_valid")
    write_topic(d.select(F.when(bad, F.lit(DEAD_LETTER_TOPIC)).otherwise(F.lit(main_topic)).alias("topic"),
                         "part_no", "log_offset", "log_ts", "key", "payload", F.when(bad, F.col("error")).alias("reason")), out_dir)
    return read_topic(spark, out_dir, DEAD_LETTER_TOPIC, "reason").select("part_no", "log_offset", "key", "payload", "reason")


def split_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each strictly valid order to the first matching branch; unmatched orders drop."""
    rules = OrderRules(strict=True, order_type="string", location=False)
    d = decoded_orders(order_log(spark, data_dir), rules)
    branch = (F.when(F.col("order_type") == "GENERAL", "general")
              .when(F.col("order_type") == "RESTAURANT", "restaurant"))
    return d.select("part_no", "log_offset", branch.alias("branch")).where(F.col("branch").isNotNull())


def project_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each strictly valid order as a revenue record (location, final amount), keeping its key."""
    d = decoded_orders(order_log(spark, data_dir), REVENUE)
    return d.select("part_no", "log_offset", "key", "location_id", "final_amount")


def _route(order_type):
    """Output topic of an order type: general_orders, restaurant_orders, or null (dropped)."""
    return F.when(order_type == "GENERAL", ROUTES[0][0]).when(order_type == "RESTAURANT", ROUTES[1][0])


def order_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly valid orders routed by type to general_orders or restaurant_orders as revenue records."""
    d = decoded_orders(order_log(spark, data_dir), REVENUE)
    return (d.select("part_no", "log_offset", _route(F.col("order_type")).alias("out_topic"), "key", "location_id",
                     "final_amount")
            .where(F.col("out_topic").isNotNull()))


def write_order_routing(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write the routed revenue records into topic folders general_orders and restaurant_orders.

    Both topics come from one pass over the input and one partitioned write.
    Undecodable records are skipped; the returned dict holds how many.
    """
    decoded = decode_orders(order_log(spark, data_dir), REVENUE, keep_invalid=True)
    recs = one_per_record(decoded.select("topic", "part_no", "log_offset", "log_ts", "key", "location_id",
                                         "order_type", "final_amount", "is_valid"))
    kept, obs = skip_counted(recs, F.col("is_valid"), "order_routing_decode")
    r = kept.withColumn("out_topic", _route(F.col("order_type"))).where(F.col("out_topic").isNotNull())
    value = F.to_json(F.struct(F.col("location_id").alias("locationId"), F.col("final_amount").alias("finalAmount")),
                      {"ignoreNullFields": "false"})
    write_topic(envelope(r, F.col("out_topic"), F.col("key"), value, F.col("part_no"), F.col("log_offset"),
                         F.col("log_ts")), out_dir)
    return {"skipped": obs.get["dropped"]}


def flat_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line item of each valid order, keeping the order's key."""
    rules = OrderRules(strict=False, order_type="string", location=False)
    d = decoded_orders(order_log(spark, data_dir), rules, extra=["line_items"])
    return d.select("part_no", "log_offset", "key", "order_id",
                    F.posexplode("line_items").alias("pos", "li")) \
        .select("part_no", "log_offset", F.col("pos").cast("int"), "key", "order_id",
                F.col("li.item").alias("item"), F.col("li.count").alias("item_count"),
                F.col("li.amount").alias("amount"))


def select_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders re-keyed from order id to store location id."""
    rules = OrderRules(strict=False, order_type="string", location=False)
    d = decoded_orders(order_log(spark, data_dir), rules)
    return d.select("part_no", "log_offset", F.col("key").alias("old_key"), F.col("location_id").alias("key"),
                    "order_id")


def order_line_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, order type and item: units, exact line amount, line count and orders containing it."""
    d = valid_orders(spark, data_dir, ANALYTICS, extra=["line_items"], columns=["location_id", "order_type"])
    lines = d.select("location_id", "order_type", F.col("line_items.item").alias("items"), F.posexplode("line_items").alias("at", "li"))
    # An item's first line in its order stands for the order, so orders are counted without grouping by record.
    first = F.array_position("items", F.col("li.item")) == F.col("at") + 1
    return lines.where(F.col("li.item").isNotNull()).groupBy("location_id", "order_type", F.col("li.item").alias("item")).agg(
        F.sum("li.count").cast("long").alias("units"), F.sum("li.amount").cast(MONEY_SUM).alias("line_amount"),
        F.count(F.lit(1)).alias("lines"), F.count_if(first).alias("orders"))


def publish_records(spark: SparkSession, data_dir: str, partitions: int = 2, delay_seconds: int = 0,
                    out_dir: str | None = None, topic: str = "orders_copy") -> DataFrame:
    """Bulk-load every order record with a payload into a new topic and return its records.

    A record's partition is a hash of its key, offsets increase per partition,
    and log times are shifted by ``delay_seconds``.
    """
    out_dir = job_dir(spark, "publish_records", out_dir)
    p = publish(whole_records(spark, data_dir).where(F.col("payload") != ""), partitions, delay_seconds)
    write_topic(envelope(p, F.lit(topic), F.col("key"), F.col("payload"), F.col("out_partition"),
                         F.col("out_offset"), F.col("out_ts")), out_dir)
    return read_topic(spark, out_dir, topic).select("key", "payload", F.col("part_no").alias("out_partition"),
                                                    F.col("log_ts").alias("out_ts"))


def order_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the order-ingest job and return its orders, with event time and keyed by store.

    Writes under ``out_dir``: ``orders`` (the rows returned), ``stores`` (the
    current store per location id), ``printed`` (``[orders]: key, order`` and
    ``[stores]: key, payload`` text lines) and ``skipped`` (how many order
    records could not be decoded, whatever their number).
    """
    out_dir = job_dir(spark, "order_ingest", out_dir)
    rules = OrderRules(strict=False, order_type="string_or_null", location=False)
    decoded = materialize(one_per_record(decode_orders(order_log(spark, data_dir), rules, keep_invalid=True).select(
        "topic", "part_no", "log_offset", "log_ts", "order_id", "location_id", "order_type", "final_amount", "ordered_at", "is_valid")))
    decoded.agg(F.count_if(~F.col("is_valid")).alias("records")).write.mode("overwrite").parquet(f"{out_dir}/skipped")
    with_event_time(decoded.where(F.col("is_valid"))).select(
        "part_no", "log_offset", F.col("location_id").alias("key"), "order_id", "order_type", "final_amount",
        "event_time").write.mode("overwrite").parquet(f"{out_dir}/orders")
    current_stores(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/stores")
    orders = spark.read.parquet(f"{out_dir}/orders")
    order_text = F.to_json(F.struct("order_id", "order_type", "final_amount", "event_time"))
    order_lines = orders.select(print_lines(orders, "orders", F.col("key"), order_text).alias("value"))
    store_lines = stores_printed(spark, data_dir).select(F.col("line").alias("value"))
    order_lines.unionByName(store_lines).write.mode("overwrite").text(f"{out_dir}/printed")
    return orders


def join_revenue_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store and order type with the store's current address and phone; unknown stores drop."""
    revenue = revenue_per_store(valid_orders(spark, data_dir, columns=TOTALS_COLS))
    stores = current_stores(spark, data_dir).drop("updated_at")
    return revenue.join(stores, "location_id", "inner").select(
        "location_id", "order_type", "order_count", "revenue", *STORE_COLUMNS)
