"""Word topics: latest-value tables, keyed folds and event-time window counts.

Topics of ``word_log``: ``words`` (a changelog of words per key), ``aggregate``
(words to fold per key) and ``windows-words`` (words counted per window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import aggregates as agg
from rivulet.operators import tables
from rivulet.operators.windows import keyed_window_counts
from rivulet.sources.topics import one_per_record, read_log

_COLS = ["topic", "part_no", "log_offset", "log_ts", "key", "value"]


def word_records(spark: SparkSession, data_dir: str, topic: str, distinct: bool = True) -> DataFrame:
    """Records of one word topic, one row per record unless ``distinct`` is False.

    Latest-value lookups may skip de-duplication: a copy never changes which
    record is last.
    """
    df = read_log(spark, data_dir, "word_log", [topic]).select(*_COLS)
    return one_per_record(df) if distinct else df


# ---------------------------------------------------------------- tables over 'words'

def words_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest value per key of the ``words`` topic, deletes kept as null values."""
    return tables.latest(word_records(spark, data_dir, "words", distinct=False), F.col("value"))


def table_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full live words table (key, value), as a lookup copy would hold it."""
    return tables.live(words_table(spark, data_dir))


def table_filter(spark: SparkSession, data_dir: str, min_length: int = 2) -> DataFrame:
    """Words table keeping keys whose latest value has at least ``min_length`` code points."""
    return tables.filter_values(tables.live(words_table(spark, data_dir)), F.length("value") >= min_length)


def table_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words table with every live value upper-cased (full Unicode rules)."""
    return tables.live(tables.map_values(words_table(spark, data_dir), F.upper("value")))


def words_latest_table(spark: SparkSession, data_dir: str, min_length: int = 2) -> DataFrame:
    """Latest word per key, dropped if shorter than ``min_length``, upper-cased."""
    filtered = table_filter(spark, data_dir, min_length)
    return filtered.select("key", F.upper("value").alias("value"))


def table_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words table's updates: each keyed record with its 1-based position in its key's history."""
    log = tables.changelog(word_records(spark, data_dir, "words"))
    return log.select("part_no", "log_offset", "key", "value", "seq")


# ---------------------------------------------------------------- folds over 'aggregate'

def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key of the aggregate topic, all its values in arrival order."""
    return agg.values_in_order(word_records(spark, data_dir, "aggregate"))


def group_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records regrouped on the word itself, counted per word."""
    return agg.count_per_value(word_records(spark, data_dir, "aggregate"))


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key of the aggregate topic."""
    return agg.count_per_key(word_records(spark, data_dir, "aggregate"))


def agg_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the upper-casing concatenation fold of its words in arrival order."""
    return agg.reduce_concat_upper(word_records(spark, data_dir, "aggregate")).select("key", "reduced")


def agg_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, its distinct words sorted by code point and its record count."""
    return agg.distinct_values_and_count(word_records(spark, data_dir, "aggregate"))


def fold_words(spark: SparkSession, data_dir: str, fold: agg.Fold) -> DataFrame:
    """Per key of the aggregate topic, the ``state`` that the caller's fold reaches over its words in arrival order."""
    return agg.ordered_fold(word_records(spark, data_dir, "aggregate"), fold)


def word_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's longest streak of the same word in a row, and when it began."""
    best = F.col("state.best")
    return fold_words(spark, data_dir, agg.longest_streak()).select(
        "key", best["word"].alias("word"), best["length"].alias("streak_length"), best["since"].alias("started_at"))


def word_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, ordered fold and distinct-word aggregate of the aggregate topic, one row per key.

    The three results share one de-duplicated read of the topic.
    """
    recs = word_records(spark, data_dir, "aggregate")
    reduced = agg.reduce_concat_upper(recs)
    words = agg.distinct_values_and_count(recs)
    return (reduced.join(words, "key")
            .select("key", "record_count", "reduced", "words", "running_count"))


# ---------------------------------------------------------------- windows over 'windows-words'

def word_window_counts(spark: SparkSession, data_dir: str, size_seconds: int = 5) -> DataFrame:
    """Records per key in tumbling log-time windows of ``size_seconds``; null values count."""
    recs = word_records(spark, data_dir, "windows-words")
    return keyed_window_counts(recs, "log_ts", size_seconds)


def window_sliding_count(spark: SparkSession, data_dir: str, size_seconds: int = 10,
                         slide_seconds: int = 5) -> DataFrame:
    """Records per key in overlapping log-time windows of ``size_seconds`` every ``slide_seconds``."""
    if size_seconds % slide_seconds:
        raise ValueError("slide must divide size")
    recs = word_records(spark, data_dir, "windows-words")
    return keyed_window_counts(recs, "log_ts", size_seconds, slide_seconds)
