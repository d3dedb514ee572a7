"""The operators of this package applied to whole tables of a data folder.

Each function takes the session and a folder with ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages`` as Parquet, and returns a compact
table of results: digests and spans in place of texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (decontamination, filter_audit, host_rules, language_model, lexical_search, mixing, neighbours, quality, repeats, secrets,
                         simhash, toxicity, warc)
from rivulet.session import checkpoint_root, share_package


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(folds: int, held: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == held


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    return language_model.score_held_out(_read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    kept = repeats.remove_repeats(_read(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), shingle=4, distance=4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = neighbours.valid_vectors(_read(spark, folder, "embeddings"))
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, neighbours.fit(vectors), k=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be good, from its text and its site."""
    docs = _read(spark, folder, "documents")
    return quality.judge(docs, quality.fit(docs, _read(spark, folder, "labels")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and report every record as read back."""
    root = checkpoint_root(spark)
    archive = f"{root if '://' in root or root.startswith('file:') else f'file://{root}'}/warc/{uuid.uuid4().hex}"
    records = warc.payloads(warc.read_archives(spark, warc.write_archives(_read(spark, folder, "pages"), archive), archive))
    return records.select(warc.page_id(F.col("record_id")).alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                          "record_type", warc.page_id(F.col("refers_to")).alias("refers_to"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources."""
    return mixing.mix(_read(spark, folder, "documents").select("doc_id", "source"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from two thirds of the labels."""
    docs = _read(spark, folder, "documents")
    model = toxicity.fit(docs, _read(spark, folder, "labels").where(~_fold(3, 1)))
    return toxicity.score(docs, model).select("doc_id", _fold(3, 1).alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items whose passages each document holds."""
    found = decontamination.find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    names = F.concat_ws(",", F.array_sort(F.transform("items", lambda x: x.cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials and random strings in each document."""
    found = secrets.find_secrets(_read(spark, folder, "documents"))
    known = F.filter("spans", lambda x: x.kind != "random")
    line = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))))
    count = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(line(known), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The shape of every document, and whether it and its host pass the quality rules."""
    return host_rules.judge(_read(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language, in every order in which they could run."""
    return filter_audit.audit(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
