"""Joining a stream with a table as it stands now, while another job changes the table.

Each micro-batch sees one whole state of the table. When the table has changed, the
next batch gets a new copy, without a restart. This suits lookups that want today's
value; for the value at a record's own time see :mod:`rivulet.streaming.history`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.tables import arrival, live
from rivulet.sources.topics import FILES_PER_BATCH, stream_log
from rivulet.streaming.jobs import run_into_table
from rivulet.streaming.results import ResultTable
from rivulet.streaming.runner import job_dir, read_parts, run_batches, write_part


class Lookup:
    """A copy of a stored table's newest committed state, exchanged when the table has changed.

    The copy is plain Parquet, so Spark knows its size: it broadcasts a small one
    and shuffles a large one.
    """

    def __init__(self, table: ResultTable, path: str):
        self.table, self.path = table, path.rstrip("/")
        self._version: int | None = None

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def current(self, spark: SparkSession) -> DataFrame:
        """The table's rows. Batches that read an older copy must have ended."""
        version = self.table.batches(spark)
        if version != self._version:
            self.table.read(spark, version - 1).write.mode("overwrite").parquet(self._folder(version))
            if self._version is not None:
                old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder(self._version))
                old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
            self._version = version
        return spark.read.schema(self.table.schema).parquet(self._folder(version))


def run_with_lookup(stream: DataFrame, base: str, table: ResultTable, write: Callable[[DataFrame, DataFrame, int], None]) -> None:
    """Hand every record of ``stream`` once to ``write(batch, rows of the table now, batch_id)``."""
    lookup = Lookup(table, f"{base}/lookup")
    run_batches(stream, base, lambda batch, batch_id: write(batch, lookup.current(batch.sparkSession), batch_id))


def descriptions(base: str) -> ResultTable:
    """The stored newest description per letter, null where it was deleted."""
    return ResultTable(f"{base.rstrip('/')}/descriptions", ["key"], "key string, value string")


def keep_descriptions(spark: SparkSession, data_dir: str, base: str) -> ResultTable:
    """Bring the table of descriptions up to date with the ``alphabets`` topic; files may come in any order."""
    log = stream_log(spark, data_dir, "alphabet_log", ["alphabets"]).where("key is not null")
    newest = log.groupBy("key").agg(F.max_by(F.struct("value"), arrival()).alias("v")).select("key", "v.value")
    run_into_table(newest, descriptions(base), f"{base}/descriptions_checkpoint")
    return descriptions(base)


def abbreviation_lookup_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Abbreviations with their key's description as it stood when their batch was read.

    The table is brought up to date before the first batch, so on a first run every
    abbreviation gets the newest description. Rows once given stay as they are when
    the table changes later. Abbreviations without a description are left out.
    """
    base = job_dir(spark, "abbreviation_lookup", state_dir)
    table = keep_descriptions(spark, data_dir, base)
    records = stream_log(spark, data_dir, "alphabet_log", ["alphabets_abbreviations"], max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, now: DataFrame, batch_id: int) -> None:
        known = live(now).withColumnRenamed("value", "description")
        found = batch.where("value is not null").join(known, "key")
        write_part(found.select("part_no", "log_offset", "key", F.col("value").alias("abbreviation"), "description"), f"{base}/rows", batch_id)

    run_with_lookup(records, base, table, write)
    return read_parts(spark, f"{base}/rows", "part_no int, log_offset long, key string, abbreviation string, description string").drop("batch_id")
