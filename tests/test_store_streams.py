"""Streams over orders and stores, matches and replays: any cut into files gives the result of the whole log."""

import os
import time

import pytest
from pyspark.sql import functions as F

from rivulet.plans import order_records, orders
from rivulet.plans import reference_sql as R
from rivulet.streaming import jobs, matching, replay

from compare import assert_same
from logs import keyed, write_log

ORDER = '{"orderId":%d,"locationId":"%s","finalAmount":2.00,"orderType":"%s","orderLineItems":null,"orderedDateTime":null}'
STORE = '{"locationId":"%s","address":{"addressLine1":"4 Quay ","addressLine2":null,"city":"C","state":"%s","zip":"00100"},"contactNum":"0"}'


@pytest.mark.parametrize("batches", [1, 3])
def test_matches_do_not_depend_on_batches_and_forget(spark, small_dir, tmp_path, batches):
    d, state = str(tmp_path / "d"), str(tmp_path / "s")
    log = spark.read.parquet(os.path.join(small_dir, "alphabet_log.parquet"))
    cuts = log.withColumn("file", F.expr(f"ntile({batches}) over (order by log_ts)")).persist()
    for n in range(1, batches + 1):
        cuts.where(F.col("file") == n).drop("file").coalesce(1).write.mode("append").parquet(f"{d}/alphabet_log.parquet")
        time.sleep(1.1)  # distinct modification times keep the files in this order
    out = matching.abbreviation_match_stream(spark, d, state, max_files_per_trigger=1)
    assert_same(out, small_dir, R.ABBREVIATION_MATCHES_SQL)
    waiting, end = matching.waiting_records(state).read(spark), log.agg(F.max("log_ts")).first()[0]
    assert waiting.count() == waiting.where(F.col("log_ts") > F.lit(end) - F.expr("interval 5 seconds")).count() < log.count() / 10


def test_replay_adds_once_and_keeps_the_rest(spark, tmp_path):
    """A second run, and letters written anew, change nothing. The orders are made up."""
    d, state = str(tmp_path / "d"), str(tmp_path / "s")
    kinds = ["GENERAL", " general", "Restaurant", "generál", "GENERAL "]
    write_log(spark, d, "order_log", keyed("orders", [(None, ORDER % (i, "a", kind)) for i, kind in enumerate(kinds)] + [(None, "{bad")]))
    want = [("a", "GENERAL", 2, "4.00", 3, "6.00"), ("a", "RESTAURANT", 1, "2.00", 1, "2.00")]
    for again in range(3):
        if again == 2:
            order_records.dead_letter(spark, d, f"{state}/topics")
        rows = replay.dead_letter_replay(spark, d, state).collect()
        assert sorted((r[0], r[1], r[2], str(r[3]), r[4], str(r[5])) for r in rows) == want
        letters = spark.read.parquet(f"{state}/topics").where("topic = 'recovererDLQ'")
        assert sorted(r["log_offset"] for r in letters.collect()) == [3, 5]
    counts = jobs.result_view(spark, f"{state}/orders", "general_orders_count").collect()
    assert [(r["location_id"], r["order_count"]) for r in counts] == [("a", 3)]


def test_a_time_range_reads_its_dates_only(spark, small_dir, tmp_path):
    state = str(tmp_path / "s")
    jobs.order_window_results_stream(spark, small_dir, state_dir=state)
    stored = jobs.window_results(spark, state)
    dates = [str(r[0]) for r in stored.select("window_date").distinct().orderBy("window_date").collect()]
    some = orders.query_window_count_range(spark, None, f"{dates[0]} 00:00:00", f"{dates[0]} 23:59:59", stored=stored)
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(window_date" in plan and len(dates) > 1
    assert some.count() == stored.where(F.col("window_date") == dates[0]).count() > 0
