"""Winning back orders that were set aside for a miswritten order type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.codec import OrderRules, decode_orders
from rivulet.operators.offsets import add_seen, unseen
from rivulet.plans.order_records import CHECKED_TOPIC, DEAD_LETTER_TOPIC, dead_letter
from rivulet.plans.orders import revenue_per_store
from rivulet.schemas import ORDER_TYPES
from rivulet.session import materialize, path_exists
from rivulet.sources.sinks import read_topic
from rivulet.streaming.jobs import order_results_stream, order_totals, recovered_totals
from rivulet.streaming.runner import job_dir, seen_offsets

_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def mended_type(order_type):
    """The order type that a text means if case and white space around it are ignored, else null."""
    plain = F.translate(F.regexp_replace(order_type, r"^\s+|\s+$", ""), _LETTERS, _LETTERS.upper())
    return F.when(plain.isin(ORDER_TYPES), plain)


def replay_dead_letters(spark: SparkSession, topics: str, orders: str) -> None:
    """Add the recoverable orders of a dead-letter topic to stored order results, and take them out of the topic.

    ``topics`` is the folder that the dead letters were written to and ``orders`` that
    of the order-results job. Each record is added once, also if a run stopped
    between the two steps or the letters are written anew.
    """
    letters = materialize(read_topic(spark, topics, DEAD_LETTER_TOPIC, "reason"))
    decoded = decode_orders(letters, OrderRules(order_type="string"), keep_invalid=True).withColumn("order_type", mended_type(F.col("order_type")))
    found = materialize(decoded.where("order_type is not null").select("topic", "part_no", "log_offset", "location_id", "order_type", "final_amount"))
    if found.isEmpty():
        return
    table, seen = recovered_totals(orders), seen_offsets(f"{orders}/recovered_orders")
    number = seen.batches(spark)
    before = seen.read(spark, number - 1)
    new = materialize(unseen(found, before))
    if not new.isEmpty():
        table.write_batch(revenue_per_store(new), number)
        seen.replace(add_seen(before, new), number)  # from here on the batch counts as done
    rest = letters.join(found.select("part_no", "log_offset"), ["part_no", "log_offset"], "left_anti").select(letters.columns)
    rest.drop("topic").write.mode("overwrite").parquet(f"{topics}/topic={DEAD_LETTER_TOPIC}")


def dead_letter_replay(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Recover orders whose type differs from a known one only in letter case or white space around it.

    Sets the undecodable orders aside and stores the totals of the others, where that
    has not been done under ``state_dir``, and then replays the dead letters. Returns,
    per store and type with a recovered order, the recovered part and the whole.
    """
    base = job_dir(spark, "dead_letter_replay", state_dir)
    topics, orders = f"{base}/topics", f"{base}/orders"
    if not all(path_exists(spark, f"{topics}/topic={topic}") for topic in (CHECKED_TOPIC, DEAD_LETTER_TOPIC)):
        dead_letter(spark, data_dir, topics)
    order_results_stream(spark, data_dir, orders)
    replay_dead_letters(spark, topics, orders)
    recovered = recovered_totals(orders).read(spark).withColumnsRenamed({"order_count": "recovered_count", "revenue": "recovered_revenue"})
    return recovered.join(order_totals(spark, orders), ["location_id", "order_type"]).select(
        "location_id", "order_type", "recovered_count", "recovered_revenue", "order_count", "revenue")
