"""Topic logs as DataFrames.

A log table holds one row per delivered record. Redelivered copies agree on
(topic, part_no, log_offset); :func:`one_per_record` collapses them. Reads
always use an explicit schema so that batch and streaming readers agree and no
file is sampled for inference.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.schemas import LOG_SCHEMAS, RECORD_ID
from rivulet.session import is_dir

#: Files that one micro-batch reads, at most.
FILES_PER_BATCH = 256


def log_path(data_dir: str, table: str) -> str:
    """Location of a log table inside a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_log(spark: SparkSession, data_dir: str, table: str, topics: Iterable[str] | None = None,
             partitions: int | None = None) -> DataFrame:
    """Batch read of one log table, optionally restricted to some topics.

    The topic filter is a plain predicate on a scan column, so it reaches the
    Parquet reader as a pushed filter. ``partitions`` deals the rows out anew,
    for a log stored as a few large row groups whose payloads take long to parse.
    """
    df = _only_topics(spark.read.schema(LOG_SCHEMAS[table]).parquet(log_path(data_dir, table)), topics)
    return df.repartition(partitions) if partitions else df


def read_orders(spark: SparkSession, data_dir: str, table: str = "order_log") -> DataFrame:
    """Batch read of the ``orders`` topic, with all cores sharing the work of parsing it.

    Spark cuts files into fewer pieces than it has cores only where a log is small
    (4 MB for each core), and one piece may hold all rows. Only then are the rows dealt
    out, by record id, which also brings the copies of a record together.
    """
    df, cores = read_log(spark, data_dir, table, ["orders"]), spark.sparkContext.defaultParallelism
    pieces = df._jdf.queryExecution().toRdd().getNumPartitions()
    return df.repartition(cores, "part_no", "log_offset") if pieces < cores else df


def stream_log(spark: SparkSession, data_dir: str, table: str, topics: Iterable[str] | None = None,
               max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming read of a log table from its earliest file, with the explicit envelope schema, in bounded batches."""
    reader = spark.readStream.schema(LOG_SCHEMAS[table]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = log_path(data_dir, table)
    if is_dir(spark, path):
        df = reader.parquet(path)
    else:
        # A table stored as one file: watch its folder for that file name only.
        df = reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir)
    return _only_topics(df, topics)


def read_topics(spark: SparkSession, data_dir: str, table: str, topics: list[str]) -> DataFrame:
    """Several topics of one log read as one input, each row keeping its ``topic``.

    Topics that live in separate tables would be combined with ``unionByName``;
    here they share a table, so one scan with an ``IN`` filter does it.
    """
    return read_log(spark, data_dir, table, topics)


def one_per_record(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per (topic, part_no, log_offset).

    Copies of a record are identical rows, so whole-row ``distinct`` yields
    exactly one row per record id. It plans as a hash aggregate with no
    aggregate buffers, unlike keeping other columns with ``first``, which
    forces a sort-based aggregate for string columns. Call it after projecting
    to the columns a job needs (including the record id), so the shuffle moves
    narrow rows rather than raw payloads.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"one_per_record needs the record id columns; missing {missing}")
    return df.distinct()


def _only_topics(df: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    topics = list(topics)
    return df.where(F.col("topic").isin(topics))
