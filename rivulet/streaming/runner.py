"""Running streaming queries to completion and locating their durable state.

Checkpoints and result tables live under the folder the session names in
``spark.checkpoint.dir`` (shared storage on a cluster). Only a local-mode
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivulet.operators.offsets import add_seen, in_blocks, unseen
from rivulet.session import checkpoint_root, path_exists
from rivulet.streaming.results import ResultTable


def job_dir(spark: SparkSession, job: str, state_dir: str | None = None) -> str:
    """Folder for one job's checkpoint and results: ``state_dir`` when given (resumable), else a new one."""
    if state_dir:
        return state_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def run_available(writer, checkpoint: str, timeout_seconds: int | None = None):
    """Process everything available now in bounded batches, then stop.

    ``writer`` is a configured ``DataStreamWriter``. Progress is committed to
    ``checkpoint`` after every batch, so a rerun resumes where this one stopped.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_seconds)
    if q.exception() is not None:
        raise q.exception()
    return q


def seen_offsets(base: str) -> ResultTable:
    """The ranges of log offsets that a job has read, one for each log partition without gaps."""
    return ResultTable(f"{base}/seen", ["topic", "part_no", "first_offset"], "topic string, part_no int, first_offset long, last_offset long")


def run_batches(stream: DataFrame, base: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand every log record of ``stream`` to ``write(batch, batch_id)`` once, however often or late it is delivered.

    ``write`` must store what it makes of a batch under the batch's id, so that a
    retry replaces it. What was read is kept as ranges of offsets beside the
    checkpoint, in place of one id for each record.
    """
    seen = seen_offsets(base)

    def step(batch: DataFrame, batch_id: int) -> None:
        before = seen.read(batch.sparkSession, batch_id - 1)
        fresh = unseen(in_blocks(batch), before).persist()
        write(fresh.drop("_block"), batch_id)
        seen.replace(add_seen(before, fresh), batch_id)
        fresh.unpersist()

    run_available(stream.writeStream.foreachBatch(step), f"{base}/checkpoint")


def write_part(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Store one batch's rows in a folder of its own under ``path``; a retry replaces them."""
    rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{path}/batch_id={batch_id}")


def read_parts(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows of all batches under ``path``, with the ``batch_id`` that wrote them."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move a folder of finished output into the folder ``target`` in one step, so readers see all of it or nothing.

    The move is one rename, which is atomic on HDFS and on local disks.
    """
    if not path_exists(spark, staged):
        return
    source, root = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(x) for x in (staged, target))
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(root)
    name = f"{target}/run={uuid.uuid4().hex[:12]}"
    if not store.rename(source, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)):
        raise OSError(f"could not move {staged} to {name}")
