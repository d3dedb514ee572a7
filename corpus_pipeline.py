"""From raw documents to an ordered training corpus.

Stages run one after another; each reads what the one before kept. All keep the
columns of ``documents``, and the last adds each document's ``position``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import decontamination, mixing, quality, secrets, simhash
from rivulet.session import checkpoint_root, share_package


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality, judged by text and site."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts and bring ``n_chars`` up to date where a text changed."""
    rows = secrets.redact(docs.select("text", F.struct("*").alias("doc")))
    n_chars = F.when(F.length("doc.text") != F.length("text"), F.length("text")).otherwise(F.col("doc.n_chars"))
    new = {"text": F.col("text"), "n_chars": n_chars.cast(docs.schema["n_chars"].dataType)}
    return rows.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that mixes the sources evenly and lifts small ones."""
    return mixing.mix(docs).orderBy("position")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; each stage's result is written and read back."""
    share_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
