"""Result tables that a streaming query maintains and that readers can query meanwhile.

Each micro-batch writes what it changed to a folder of its own, named by the batch
and by how many batches it covers. Spark marks the folder as complete when the write
has been committed, and readers take marked folders only. A retried batch replaces
its folder. Older batches are put together, fifty at a time and then fifty of those,
so that reads stay short and a row is rewritten only a few times, however long the
stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How many folders are put together at a time.
FAN = 50


class ResultTable:
    """A keyed result table stored under ``path``.

    Of rows with equal keys the newest counts, or their sum if the batches hold
    parts that add up (``sums``). With ``partition``, one of the keys, files are
    kept apart by that column, and filters on it skip what they can. With
    ``lookup``, one of the keys, files are sorted by it and carry Bloom filters of
    it, so a reader of one value skips nearly all others.
    """

    def __init__(self, path: str, keys: list[str], schema: T.StructType | str, sums: bool = False, partition: str | None = None, fan: int = FAN,
                 lookup: str | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.sums, self.partition, self.fan, self.lookup = sums, partition, fan, lookup
        self._written: dict[str, tuple[int, int]] = {}
        self._replaced: list[str] = []

    def _write(self, rows: DataFrame, last: int, span: int) -> None:
        """Store rows that stand for ``span`` batches up to ``last``."""
        folder = f"{self.path}/batch={last}/span={span}"
        rows = rows.select(*self.schema.names)
        if self.lookup:
            rows = rows.sortWithinPartitions(*([self.partition] if self.partition else []), self.lookup)
        writer = rows.write.mode("overwrite")
        if self.lookup:
            writer = writer.option(f"parquet.bloom.filter.enabled#{self.lookup}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
        (writer.partitionBy(self.partition) if self.partition else writer).parquet(folder)
        if span > 1:
            self._drop_replaced(rows.sparkSession, last - span + 1, last)
        self._written[folder] = last, span

    def _drop_replaced(self, spark: SparkSession, first: int, last: int) -> None:
        """Delete what the last merge but this one replaced; readers that began before this one still find their files.

        Only folders that this object wrote are deleted.
        """
        for folder in self._replaced:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._replaced = [f for f, (end, span) in self._written.items() if first <= end - span + 1 and end <= last]
        for folder in self._replaced:
            del self._written[folder]

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Store one batch's rows under its id; a retry replaces them. All batches before it must be final."""
        self.compact(updates.sparkSession, batch_id - 1)
        self._write(updates, batch_id, 1)

    def batches(self, spark: SparkSession) -> int:
        """The number of the next batch, for tables that no streaming query numbers."""
        return max((last for last, _, _ in self._complete(spark, None)), default=-1) + 1

    def append(self, updates: DataFrame) -> None:
        """Store rows as the next batch."""
        self.write_batch(updates, self.batches(updates.sparkSession))

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Store the whole table as it is after a batch."""
        self._write(rows, batch_id, batch_id + 1)

    def _complete(self, spark: SparkSession, upto: int | None) -> list[tuple[int, int, str]]:
        """Last batch, span and path of the fewest committed folders that hold everything up to ``upto``."""
        marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch=*/span=*/_SUCCESS")
        found = []
        for status in marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []:
            folder = status.getPath().getParent()
            last, span = (int(p.getName().partition("=")[2]) for p in (folder.getParent(), folder))
            if upto is None or last <= upto:
                found.append((last, span, folder.toString()))
        chosen, held = [], -1
        for last, span, folder in sorted(found, key=lambda x: (x[0] - x[1], -x[1])):
            if last - span >= held:
                chosen.append((last, span, folder))
                held = last
        return chosen

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType()), T.StructField("span", T.LongType())])
        rows = spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
        values = [f for f in self.schema.fields if f.name not in self.keys]
        if self.sums:
            return rows.groupBy(*self.keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values]).select(*self.schema.names)
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*[f.name for f in values]), "batch").alias("_v"))
        return newest.select(*self.keys, *[F.col("_v")[f.name].alias(f.name) for f in values]).select(*self.schema.names)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The table's rows, up to and with batch ``upto`` if given."""
        return self._rows(spark, [folder for _, _, folder in self._complete(spark, upto)])

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Put the last batches up to ``upto`` together if they are a full set; none may be written again."""
        if upto < 0 or (upto + 1) % self.fan:
            return
        span = self.fan
        while (upto + 1) % (span * self.fan) == 0:
            span *= self.fan
        parts = [(folder, width) for last, width, folder in self._complete(spark, upto) if last - width >= upto - span]
        if len(parts) > 1:
            self._write(self._rows(spark, [folder for folder, _ in parts]), upto, span)
