"""The corpus pipeline over sample tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import queries


def test_stages_keep_columns_and_mix_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == [*docs.columns, "position"]
    assert 0 < out.count() < docs.count() and out.select("doc_id").distinct().count() == out.count()
    assert [r.position for r in out.select("position").orderBy("position").collect()] == list(range(out.count()))
    assert out.where(F.col("text").rlike("AKIA[A-Z0-9]{16}")).count() == 0


def test_odd_rows(spark):
    """Nulls, repeated texts and missing values pass through every query and stage."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (queries.language_model_scores, queries.repeated_passages, queries.near_duplicate_groups, queries.document_quality, queries.source_mixture,
                  queries.document_toxicity, queries.benchmark_contamination, queries.document_secrets):
        assert query(spark, folder).count() == n, query.__name__
    assert queries.archived_pages(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert queries.nearest_vectors(spark, folder).count() > 0
    assert 0 < corpus_pipeline.run(spark, folder).count() < n
