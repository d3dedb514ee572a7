"""Results do not depend on file layout or row order: the sample logs, shuffled into several files, give the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import alphabets, order_records, orders, words

from compare import spark_rows

JOBS = [orders.window_grace, orders.late_orders_by_store, orders.event_time_extract, order_records.order_ingest,
        words.table_changelog, words.agg_reduce, words.group_by_key, words.words_latest_table,
        alphabets.join_stream_table, order_records.publish_records]


@pytest.fixture(scope="module")
def shuffled_dir(spark, tmp_path_factory):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    dst = str(tmp_path_factory.mktemp("shuffled"))
    for table in ("order_log", "store_log", "word_log", "alphabet_log"):
        df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
        df.orderBy(F.rand(3)).repartition(5).write.parquet(os.path.join(dst, f"{table}.parquet"))
    return dst


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_same_rows_from_shuffled_files(spark, sf_dir, shuffled_dir, job):
    a = job(spark, sf_dir)
    b = job(spark, shuffled_dir)
    if job is order_records.publish_records:
        # Partition choice is a hash of the key, so it must not move with the layout either.
        a, b = a.select("key", "payload", "out_partition"), b.select("key", "payload", "out_partition")
    assert spark_rows(a)[1] == spark_rows(b)[1]
