"""Topic-folder writers: routed revenue topics, the upper-cased greetings topic and bulk publishing.

All records are made up for the tests, including the deliberately broken payloads.
"""

import json
import os

from pyspark.sql import functions as F

from rivulet.plans import order_records
from rivulet.streaming.backfill import late_orders_backfill

from logs import keyed, write_log

GENERAL = ('{"orderId":1,"locationId":"store_1","finalAmount":27.00,"orderType":"GENERAL",'
           '"orderLineItems":[],"orderedDateTime":"2022-12-05T08:55:27"}')
RESTAURANT = GENERAL.replace("GENERAL", "RESTAURANT").replace("27.00", "15.00")


def test_routing_writes_one_folder_per_topic(spark, tmp_path):
    d, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_log(spark, d, "order_log", keyed("orders", [("1", GENERAL), ("2", RESTAURANT), ("3", "{bad")]))
    assert order_records.write_order_routing(spark, d, out) == {"skipped": 1}
    assert sorted(p for p in os.listdir(out) if p.startswith("topic=")) == ["topic=general_orders", "topic=restaurant_orders"]
    rows = {r["topic"]: json.loads(r["payload"]) for r in spark.read.parquet(out).collect()}
    assert rows == {"general_orders": {"locationId": "store_1", "finalAmount": 27.0},
                    "restaurant_orders": {"locationId": "store_1", "finalAmount": 15.0}}
    raw = spark.read.parquet(out).where("topic = 'general_orders'").first()["payload"]
    assert raw == '{"locationId":"store_1","finalAmount":27.00}'


def test_publish_assigns_stable_partitions_and_dense_offsets(spark, tmp_path):
    d, out = str(tmp_path / "in"), str(tmp_path / "out")
    recs = keyed("orders", [(str(i % 5), GENERAL) for i in range(40)] + [(None, GENERAL), ("9", ""), ("8", None)],
                 step=97.0)
    write_log(spark, d, "order_log", recs)
    pub = order_records.publish_records(spark, d, partitions=3, delay_seconds=10, out_dir=out)
    assert pub.count() == 41
    per_key = pub.where("key is not null").groupBy("key").agg(F.countDistinct("out_partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    written = spark.read.parquet(out)
    offsets = written.groupBy("part_no").agg(F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi"),
                                             F.count(F.lit(1)).alias("n")).collect()
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in offsets)


def test_store_topic_takes_stores_with_a_text_id_only(spark, tmp_path):
    from rivulet.streaming import jobs

    d = str(tmp_path / "in")
    store = '{"locationId":%s,"address":null,"contactNum":"007"}'
    write_log(spark, d, "store_log", keyed("stores", [(None, store % x) for x in ("17", '"17"', "null", '{"a":1}', "true")]))
    assert [tuple(r) for r in jobs.sink_topic(spark, d).collect()] == [(0, 1, None, store % '"17"')]


def test_dead_letters_beside_main_output(spark, tmp_path):
    d, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_log(spark, d, "order_log", keyed("orders", [("1", GENERAL), ("2", "{bad"), ("3", ""), ("4", None)]))
    assert order_records.dead_letter(spark, d, out).count() == 2
    rows = {(r["topic"], r["log_offset"]): r for r in spark.read.parquet(out).collect()}
    assert set(rows) == {("orders_checked", 0), ("recovererDLQ", 1), ("recovererDLQ", 2), ("orders_checked", 3)}
    assert rows[("recovererDLQ", 2)]["payload"] == "" and rows[("recovererDLQ", 1)]["reason"]


def test_kafka_rows_map_to_the_log_envelope(spark):
    import datetime as dt

    from rivulet.functions.codec import decode_orders
    from rivulet.sources.kafka import from_kafka_rows, to_kafka_rows

    # A made-up row in the Kafka source's shape.
    rows = spark.createDataFrame(
        [(b"12345", GENERAL.encode(), "orders", 1, 42, dt.datetime(2026, 3, 2, 12, 0), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    log = from_kafka_rows(rows)
    assert log.columns == ["topic", "part_no", "log_offset", "log_ts", "key", "payload"]
    [order] = decode_orders(log).collect()
    assert order["order_id"] == 1 and order["log_offset"] == 42 and order["part_no"] == 1
    back = to_kafka_rows(log, F.lit("orders_copy")).first()
    assert bytes(back["value"]) == GENERAL.encode() and back["topic"] == "orders_copy"


def test_order_ingest_job_outputs(spark, small_dir, tmp_path):
    out = str(tmp_path / "ingest")
    rows = order_records.order_ingest(spark, small_dir, out)
    skipped = spark.read.parquet(os.path.join(out, "skipped")).first()["records"]
    decoded = order_records.json_decode(spark, small_dir)
    # Lenient ingest rules skip fewer records than strict decoding marks invalid.
    assert 0 < skipped <= decoded.where("not is_valid").count()
    orders_out = spark.read.parquet(os.path.join(out, "orders"))
    assert orders_out.count() == rows.count()
    lines = spark.read.text(os.path.join(out, "printed"))
    assert lines.where(F.col("value").startswith("[orders]: ")).count() == orders_out.count()
    assert lines.where(F.col("value").startswith("[stores]: ")).count() > 0
