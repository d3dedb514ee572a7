"""Message-broker topics through Spark's Kafka source and sink.

The Kafka connector delivers rows (key, value, topic, partition, offset,
timestamp, ...) with binary key and value. :func:`from_kafka_rows` turns them
into the log envelope every job here reads, and :func:`to_kafka_rows` shapes
job output for the Kafka sink. The connector package must be on the
classpath; without it only the two mapping functions are usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def from_kafka_rows(rows: DataFrame, value_column: str = "payload") -> DataFrame:
    """Kafka source rows as log records: topic, part_no, log_offset, log_ts, key and the value as text."""
    return rows.select(F.col("topic"), F.col("partition").cast("int").alias("part_no"),
                       F.col("offset").cast("long").alias("log_offset"), F.col("timestamp").alias("log_ts"),
                       F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias(value_column))


def to_kafka_rows(records: DataFrame, topic: Column | None = None, partition: Column | None = None,
                  value_column: str = "payload") -> DataFrame:
    """Job output (key and a text value) shaped for the Kafka sink: key, value, and optional topic and partition."""
    cols = [F.col("key").cast("binary").alias("key"), F.col(value_column).cast("binary").alias("value")]
    if topic is not None:
        cols.append(topic.alias("topic"))
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return records.select(*cols)


def read_kafka(spark: SparkSession, servers: str, topics: list[str], stream: bool = True,
               starting_offsets: str = "earliest", value_column: str = "payload") -> DataFrame:
    """Topics read through the Kafka connector, as log records (streaming by default)."""
    reader = spark.readStream if stream else spark.read
    rows = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load())
    return from_kafka_rows(rows, value_column)


def write_kafka(records: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
                value_column: str = "payload"):
    """Start a streaming write of records to Kafka; rows carry their topic unless ``topic`` is given."""
    out = to_kafka_rows(records, None if topic else F.col("topic"), value_column=value_column)
    writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    if topic:
        writer = writer.option("topic", topic)
    return writer.start()
