"""Pairing two topics as a stream: records of one key that come close together in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import interval_join
from rivulet.sources.topics import FILES_PER_BATCH, stream_log
from rivulet.streaming.results import ResultTable
from rivulet.streaming.runner import job_dir, read_parts, run_batches, write_part

_ID = ["part_no", "log_offset"]
_ENTRY = ["key", "value", "log_ts", *_ID]
_PAIR_SCHEMA = ("left_part_no int, left_offset long, right_part_no int, right_offset long, key string, "
                "abbreviation string, description string")


def waiting_records(base: str) -> ResultTable:
    """Records that later ones may still match, ``is_left`` those of the left topic and ``matched`` if they have a pair already."""
    return ResultTable(f"{base}/waiting", ["is_left", *_ID], "is_left boolean, part_no int, log_offset long, key string, value string, "
                       "log_ts timestamp, matched boolean")


def _unmatched(left: DataFrame) -> DataFrame:
    none = lambda kind: F.lit(None).cast(kind)
    return left.where("not matched").select(
        F.col("part_no").alias("left_part_no"), F.col("log_offset").alias("left_offset"), none("int").alias("right_part_no"),
        none("long").alias("right_offset"), "key", F.col("value").alias("abbreviation"), none("string").alias("description"))


def abbreviation_matches(spark: SparkSession, state_dir: str, ended: bool = False) -> DataFrame:
    """The stored pairs and, with nulls in place of a description, the abbreviations that can get none any more.

    With ``ended``, the log is taken to end here, and those still waiting show too.
    """
    base = state_dir.rstrip("/")
    found = read_parts(spark, f"{base}/matches", _PAIR_SCHEMA).drop("batch_id")
    return found.unionByName(_unmatched(waiting_records(base).read(spark).where("is_left"))) if ended else found


def abbreviation_match_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, within_seconds: int = 5,
                              delay_seconds: int = 0, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Pair, as a stream, each abbreviation with its key's descriptions less than ``within_seconds`` away.

    The log comes in order of time, or up to ``delay_seconds`` late. A record waits
    for partners until the log has gone on by both times; then it is forgotten, and
    an abbreviation without a pair is reported. Returns the matches as if the log
    ended here; a later run goes on from the waiting records.
    """
    base = job_dir(spark, "abbreviation_matches", state_dir)
    waiting = waiting_records(base)
    log = stream_log(spark, data_dir, "alphabet_log", ["alphabets", "alphabets_abbreviations"], max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("key is not null and value is not null").select((F.col("topic") == "alphabets_abbreviations").alias("is_left"), *_ENTRY, F.lit(False).alias("matched"))
        before = waiting.read(batch.sparkSession, batch_id - 1)
        new_left, new_right = fresh.where("is_left"), fresh.where("not is_left")
        left, right = before.where("is_left"), before.where("not is_left")
        pairs = interval_join(new_left, new_right.unionByName(right), 1000 * within_seconds).unionByName(interval_join(left, new_right, 1000 * within_seconds))
        pairs = pairs.select(F.col("l_part_no").alias("left_part_no"), F.col("l_log_offset").alias("left_offset"), F.col("r_part_no").alias("right_part_no"),
                             F.col("r_log_offset").alias("right_offset"), F.col("l_key").alias("key"), F.col("l_value").alias("abbreviation"),
                             F.col("r_value").alias("description")).persist()
        paired = pairs.select(F.lit(True).alias("is_left"), F.col("left_part_no").alias("part_no"), F.col("left_offset").alias("log_offset"), F.lit(True).alias("_now")).distinct()
        held = before.unionByName(fresh).join(paired, ["is_left", *_ID], "left").withColumn("matched", F.col("matched") | F.coalesce("_now", F.lit(False))).drop("_now")
        newest = F.lit(batch.agg(F.max("log_ts")).first()[0])
        # Without new records nothing is over yet.
        over = F.coalesce(F.col("log_ts") + F.make_dt_interval(secs=F.lit(within_seconds + delay_seconds)) <= newest, F.lit(False))
        write_part(pairs.unionByName(_unmatched(held.where(over & F.col("is_left")))), f"{base}/matches", batch_id)
        waiting.replace(held.where(~over), batch_id)
        pairs.unpersist()

    run_batches(log, base, write)
    return abbreviation_matches(spark, base, ended=True)
