"""Streaming jobs over topic logs.

Each job reads a log table as a file stream with the explicit envelope schema,
takes each record once however often it is delivered, and maintains its result under a job folder (checkpoint plus
output). A job run processes everything available and stops; running it again with the
same ``state_dir`` resumes from the checkpoint without losing or repeating
records. The functions return the job's final result as a batch DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.codec import ANALYTICS, decode_orders, decode_stores, encode_store
from rivulet.functions.time import local_to_instant_ms, utc_date
from rivulet.operators.aggregates import count_per_key
from rivulet.operators.windows import with_event_time
from rivulet.plans.orders import (GRACE_SECONDS, RESULT_TYPES, query_count_by_type, query_revenue_by_type,
                                  query_window_count_by_type, query_window_revenue_by_type, revenue_per_store, windowed, with_grace)
from rivulet.plans.stores import STORE_COLUMNS
from rivulet.schemas import JSON_LOG, MONEY_SUM
from rivulet.sources.sinks import envelope
from rivulet.sources.topics import FILES_PER_BATCH, stream_log
from rivulet.streaming.results import ResultTable
from rivulet.streaming.runner import job_dir, read_parts, run_available, run_batches, write_part


# ---------------------------------------------------------------- raw sources

def _copy_records(spark: SparkSession, stream: DataFrame, job: str, state_dir: str | None) -> DataFrame:
    base = job_dir(spark, job, state_dir)
    run_batches(stream, base, lambda batch, batch_id: write_part(batch, f"{base}/records", batch_id))
    return read_parts(spark, f"{base}/records", stream.schema)


def source_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The order log read as a stream from its earliest record, each record once, nothing decoded."""
    s = stream_log(spark, data_dir, "order_log", ["orders"])
    return _copy_records(spark, s, "source_stream", state_dir).select(
        "topic", "part_no", "log_offset", "log_ts", "key", "payload")


def source_multi_topic(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Both greeting topics read as one stream, each record once with its topic."""
    s = stream_log(spark, data_dir, "greeting_log", ["greetings", "greetings_spanish"])
    return _copy_records(spark, s, "source_multi_topic", state_dir).select(
        "topic", "part_no", "log_offset", "log_ts", "key", "payload")


# ---------------------------------------------------------------- topic sink

def sink_topic(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Decodable store records written to a topic folder as compact JSON and read back.

    Each batch has a folder of its own, so a retried batch is not written twice.
    """
    base = job_dir(spark, "sink_topic", state_dir)
    s = decode_stores(stream_log(spark, data_dir, "store_log", ["stores"]))
    s = s.select("topic", "part_no", "log_offset", "log_ts", "key", F.when(F.col("is_store"), F.col("store")).alias("store"))

    def write(batch: DataFrame, batch_id: int) -> None:
        records = envelope(batch.where("store is not null"), F.col("topic"), F.col("key"), encode_store(F.col("store")), F.col("part_no"),
                           F.col("log_offset"), F.col("log_ts"))
        write_part(records, f"{base}/topics", batch_id, "topic")

    run_batches(s, base, write)
    return read_parts(spark, f"{base}/topics", JSON_LOG).select("part_no", "log_offset", "key", F.col("payload").alias("value"))


# ---------------------------------------------------------------- materialized keyed results

_COUNT_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("record_count", T.LongType())])


def run_into_table(updates: DataFrame, table: ResultTable, checkpoint: str) -> None:
    """Run a streaming aggregate in update mode, storing each batch's changed keys in ``table``."""
    run_available(updates.writeStream.outputMode("update").foreachBatch(table.write_batch), checkpoint)


def word_count_table(base: str) -> ResultTable:
    """The stored record counts per key; each batch adds its own."""
    return ResultTable(f"{base}/word_counts", ["key"], _COUNT_SCHEMA, sums=True)


def sink_materialize(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-key record counts of the aggregate topic kept as a named, queryable result table."""
    base = job_dir(spark, "sink_materialize", state_dir)
    table = word_count_table(base)
    run_batches(stream_log(spark, data_dir, "word_log", ["aggregate"]), base, lambda batch, batch_id: table.write_batch(count_per_key(batch), batch_id))
    return table.read(spark)


_REVENUE_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()), T.StructField("order_type", T.StringType()),
    T.StructField("order_count", T.LongType()), T.StructField("revenue", MONEY_SUM)])


def order_totals_table(base: str) -> ResultTable:
    """The stored running totals of an order-results job: count and revenue per (store, type)."""
    return ResultTable(f"{base}/results/order_totals", ["location_id", "order_type"], _REVENUE_SCHEMA, sums=True, lookup="location_id")


def recovered_totals(base: str) -> ResultTable:
    """What orders won back from the dead letters add to an order-results job."""
    return ResultTable(f"{base}/results/recovered_totals", ["location_id", "order_type"], _REVENUE_SCHEMA, sums=True, lookup="location_id")


def order_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored count and revenue per store and type, orders won back later included."""
    base = state_dir.rstrip("/")
    both = order_totals_table(base).read(spark).unionByName(recovered_totals(base).read(spark))
    return both.groupBy("location_id", "order_type").agg(F.sum("order_count").alias("order_count"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


def result_view(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """A named result of an order-results job, e.g. ``general_orders_count`` or ``restaurant_orders_revenue``.

    With ``_windows`` at the end, as in ``general_orders_count_windows``, it is
    that of a windowed job. All results of a job are views over one stored table,
    so each batch writes its changed rows once and readers see one consistent batch.
    """
    kind = name.removesuffix("_windows")
    result_type, _, measure = kind.rpartition("_")
    if result_type not in RESULT_TYPES or measure not in ("count", "revenue"):
        raise ValueError(f"unknown result {name!r}")
    if kind != name:
        stored = window_results(spark, state_dir)
        query = query_window_count_by_type if measure == "count" else query_window_revenue_by_type
    else:
        stored = order_totals(spark, state_dir)
        query = query_count_by_type if measure == "count" else query_revenue_by_type
    return query(spark, None, result_type, stored=stored)


def order_stream(spark: SparkSession, data_dir: str, log_tables: tuple[str, ...] = ("order_log",), columns: tuple[str, ...] = ()) -> DataFrame:
    """Decoded orders of one log kept in several tables, with ``is_valid``, as a stream of narrow rows."""
    log = reduce(DataFrame.unionByName, [stream_log(spark, data_dir, table, ["orders"]) for table in log_tables])
    return decode_orders(log, ANALYTICS, keep_invalid=True).select(
        "topic", "part_no", "log_offset", "log_ts", "location_id", "order_type", "final_amount", *columns, "is_valid")


def order_results_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, log_tables: tuple[str, ...] = ("order_log",)) -> DataFrame:
    """Running order count and revenue per store and type, maintained as a stream.

    Each batch stores what its own orders add; :func:`result_view` gives the
    per-type count and revenue tables, readable while the stream runs.
    """
    base = job_dir(spark, "order_results", state_dir)
    table = order_totals_table(base)
    run_batches(order_stream(spark, data_dir, log_tables), base,
                lambda batch, batch_id: table.write_batch(revenue_per_store(batch.where("is_valid")), batch_id))
    return table.read(spark)


_WINDOW_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()), T.StructField("order_type", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("order_count", T.LongType()), T.StructField("revenue", MONEY_SUM), T.StructField("window_date", T.DateType())])


WINDOW_KEYS = ["location_id", "order_type", "window_start"]


def _window_table(path: str, sums: bool) -> ResultTable:
    return ResultTable(path, [*WINDOW_KEYS, "window_end", "window_date"], _WINDOW_SCHEMA, sums=sums, partition="window_date", lookup="location_id")


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add the UTC date that windows are stored under."""
    return windows.withColumn("window_date", utc_date(F.col("window_start")))


def repaired_windows(base: str) -> ResultTable:
    """Windows of a windowed order job that a later repair completed."""
    return _window_table(f"{base}/repaired", sums=False)


def window_results(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored windowed results: per store, type and window, the streamed or repaired row that counts more orders.

    Files are kept apart by ``window_date``; a filter on it reads only those dates.
    """
    base = state_dir.rstrip("/")
    both = _window_table(f"{base}/windowed", sums=True).read(spark).unionByName(repaired_windows(base).read(spark))
    best = both.groupBy(*WINDOW_KEYS, "window_end", "window_date").agg(F.max(F.struct("order_count", "revenue")).alias("v"))
    return best.select(*WINDOW_KEYS, "window_end", "v.*", "window_date")


_PARTITION_TIME_SCHEMA = T.StructType([T.StructField("part_no", T.IntegerType()), T.StructField("seen_time", T.TimestampType())])


def order_window_results_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                grace_seconds: int = GRACE_SECONDS, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """30-second windowed order counts and revenue per store and type, maintained as a stream.

    The rule for late orders is that of the batch job, whatever the batches: an
    order counts until its log partition has seen an event time of its window's
    end plus ``grace_seconds``, and an order without a time takes the greatest
    one its partition has seen. Each batch stores those partition times beside
    what its own orders add to their windows, so it never reads earlier windows.
    """
    base = job_dir(spark, "order_window_results", state_dir)
    source = stream_log(spark, data_dir, "order_log", ["orders"], max_files_per_trigger=max_files_per_trigger)
    orders = decode_orders(source, ANALYTICS, keep_invalid=True).select(
        "topic", "part_no", "log_offset", "log_ts", "location_id", "order_type", "final_amount", "ordered_at", "is_valid")
    table = _window_table(f"{base}/windowed", sums=True)
    times = ResultTable(f"{base}/partition_times", ["part_no"], _PARTITION_TIME_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        valid, seen = batch.where("is_valid"), times.read(batch.sparkSession, batch_id - 1)
        timed = with_event_time(valid, seen=seen)
        table.write_batch(with_window_date(windowed(with_grace(timed, grace_seconds), revenue=True)), batch_id)
        own = valid.select("part_no", local_to_instant_ms(F.col("ordered_at")).alias("seen_time")).where("seen_time is not null")
        times.replace(own.unionByName(seen).groupBy("part_no").agg(F.max("seen_time").alias("seen_time")), batch_id)

    run_batches(orders, base, write)
    return table.read(spark).drop("window_date")


# ---------------------------------------------------------------- store directory

_STORE_SCHEMA = T.StructType(
    [T.StructField("location_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in STORE_COLUMNS]
    + [T.StructField("updated_at", T.TimestampType()), T.StructField("deleted", T.BooleanType())])


def store_directory_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Current store directory kept in sync with the stores changelog.

    The stream keeps, per store key, its last decodable-or-delete record in
    arrival order (a streaming ``max_by``, so out-of-order files still resolve
    correctly); each batch upserts the changed stores into the directory table,
    a null payload marks the store deleted, and undecodable records change nothing.
    """
    base = job_dir(spark, "store_directory", state_dir)
    s = decode_stores(stream_log(spark, data_dir, "store_log", ["stores"]))
    s = s.where(F.col("key").isNotNull() & (F.col("payload").isNull() | F.col("is_object")))
    arrival = F.struct("log_ts", "part_no", "log_offset")
    fields = F.struct(*[F.col(c) for c in STORE_COLUMNS], F.col("log_ts").alias("updated_at"),
                      F.col("payload").isNull().alias("deleted"))
    latest = s.groupBy(F.col("key").alias("location_id")).agg(F.max_by(fields, arrival).alias("s"))
    latest = latest.select("location_id", *[F.col("s")[c].alias(c) for c in STORE_COLUMNS + ["updated_at", "deleted"]])
    run_into_table(latest, ResultTable(f"{base}/directory", ["location_id"], _STORE_SCHEMA), f"{base}/checkpoint")
    return open_stores(spark, base)


def open_stores(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored directory of a :func:`store_directory_upsert` job, deleted stores left out."""
    return ResultTable(f"{state_dir.rstrip('/')}/directory", ["location_id"], _STORE_SCHEMA).read(spark).where(~F.col("deleted")).drop("deleted")


# ---------------------------------------------------------------- revenue with store details

def revenue_with_store(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stored order totals with each store's current address and phone, as both stand now."""
    base = state_dir.rstrip("/")
    return order_totals(spark, f"{base}/orders").join(open_stores(spark, f"{base}/stores"), "location_id").select("location_id", "order_type", "order_count", "revenue", *STORE_COLUMNS)


def revenue_with_store_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running order count and revenue per store and type with the store's current record, maintained as streams.

    Orders and stores are two streams with a stored table each, and the result,
    :func:`revenue_with_store`, joins the tables as it is read. So a changed or
    deleted store shows at once in all its rows, without new orders, and orders
    that came before their store's first record, or while it was deleted, count too.
    """
    base = job_dir(spark, "revenue_with_store", state_dir)
    store_directory_upsert(spark, data_dir, f"{base}/stores")
    order_results_stream(spark, data_dir, f"{base}/orders")
    return revenue_with_store(spark, base)
