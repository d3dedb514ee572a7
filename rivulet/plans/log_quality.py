"""Checks of the message logs themselves, before results are trusted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.offsets import offset_runs
from rivulet.schemas import LOG_SCHEMAS, RECORD_ID
from rivulet.sources.topics import read_log


def log_completeness(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = tuple(LOG_SCHEMAS)) -> DataFrame:
    """The unbroken runs of offsets that arrived of every log partition, with copies counted; a partition without gaps has one.

    Tables that hold parts of one log count together.
    """
    logs = [read_log(spark, data_dir, table).select(*RECORD_ID, "log_ts") for table in tables]
    return offset_runs(reduce(DataFrame.unionByName, logs)).select(
        "topic", "part_no", "first_offset", "last_offset", "row_count", "repeat_count", "first_ts", "last_ts")
