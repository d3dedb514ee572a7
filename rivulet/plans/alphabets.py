"""Alphabet topics: enrich abbreviation records with key descriptions.

``alphabets`` is a changelog of descriptions per key (a null value deletes);
``alphabets_abbreviations`` is a stream of words keyed the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import asof_join, interval_join
from rivulet.sources.topics import one_per_record, read_log

_COLS = ["topic", "part_no", "log_offset", "log_ts", "key", "value"]


def _topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return one_per_record(read_log(spark, data_dir, "alphabet_log", [topic]).select(*_COLS))


def join_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each abbreviation record with the description its key had when the record arrived."""
    stream = _topic(spark, data_dir, "alphabets_abbreviations")
    table = _topic(spark, data_dir, "alphabets")
    return asof_join(stream, table).select("part_no", "log_offset", "key", F.col("value").alias("abbreviation"),
                                           F.col("table_value").alias("description"))


def alphabet_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviation records enriched with their key's description as of arrival (the join job)."""
    return join_stream_table(spark, data_dir)


def join_stream_stream(spark: SparkSession, data_dir: str, within_seconds: int = 5) -> DataFrame:
    """Abbreviation and alphabet records of one key whose log times differ by less than ``within_seconds``."""
    left = _topic(spark, data_dir, "alphabets_abbreviations")
    right = _topic(spark, data_dir, "alphabets")
    pairs = interval_join(left, right, within_seconds * 1000)
    return pairs.select(F.col("l_part_no").alias("left_part_no"), F.col("l_log_offset").alias("left_offset"),
                        F.col("r_part_no").alias("right_part_no"), F.col("r_log_offset").alias("right_offset"),
                        F.col("l_key").alias("key"), F.col("l_value").alias("abbreviation"),
                        F.col("r_value").alias("description"))
