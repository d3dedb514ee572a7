"""Streaming jobs: final results equal the batch results, restarts neither lose nor repeat records."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.plans import orders, words
from rivulet.streaming import jobs
from rivulet.streaming.backfill import late_orders_backfill
from rivulet.streaming.results import ResultTable

from compare import spark_rows


def _split_log(spark, src_dir, dst_dir, table, parts=2):
    """Copy a log table into ``parts`` files by log offset, the second repeating a few records of the first."""
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    path = os.path.join(dst_dir, f"{table}.parquet")
    first = df.where(F.col("log_offset") % parts == 0)
    second = df.where(F.col("log_offset") % parts != 0).unionByName(first.limit(5))
    first.coalesce(1).write.mode("overwrite").parquet(path)
    return lambda: second.coalesce(1).write.mode("append").parquet(path)


def test_order_results_resume_without_loss_or_double_count(spark, small_dir, tmp_path):
    data = str(tmp_path / "data")
    state = str(tmp_path / "state")
    add_second = _split_log(spark, small_dir, data, "order_log")
    jobs.order_results_stream(spark, data, state_dir=state)
    add_second()
    final = jobs.order_results_stream(spark, data, state_dir=state)
    expected = orders.orders_revenue(spark, small_dir)
    got = final.select("location_id", "order_type", F.col("order_count").alias("running_order_count"),
                       F.col("revenue").alias("running_revenue"))
    assert spark_rows(got)[1] == spark_rows(expected)[1]


def test_materialized_counts_and_idempotent_retry(spark, small_dir, tmp_path):
    state = str(tmp_path / "state")
    result = jobs.sink_materialize(spark, small_dir, state_dir=state)
    assert spark_rows(result)[1] == spark_rows(words.agg_count(spark, small_dir))[1]
    table = jobs.word_count_table(state)
    batch = spark.createDataFrame([("zz", 7)], jobs._COUNT_SCHEMA)
    table.write_batch(batch, 99)
    table.write_batch(batch, 99)  # a retried batch rewrites, never adds
    table.compact(spark, 99)
    assert table.read(spark).where("key = 'zz'").collect()[0]["record_count"] == 7
    assert table.read(spark).count() == result.count() + 1


def test_result_table_shows_committed_batches_only(spark, tmp_path):
    table = ResultTable(str(tmp_path / "t"), ["key"], jobs._COUNT_SCHEMA, fan=2)
    rows = lambda n: spark.createDataFrame([("a", n), (f"k{n}", n)], jobs._COUNT_SCHEMA)
    value = lambda upto=None: table.read(spark, upto).where("key = 'a'").first()["record_count"]
    for n in range(3):
        table.write_batch(rows(n), n)
    os.remove(tmp_path / "t/batch=2/span=1/_SUCCESS")
    assert value() == 1  # batch 2 has not been committed
    table.write_batch(rows(7), 2)  # a retry after the batches before it were put together
    assert value() == 7
    table.write_batch(rows(8), 3)
    table.write_batch(rows(9), 4)
    os.remove(tmp_path / "t/batch=3/span=4/_SUCCESS")
    assert value() == 9 and value(3) == 8 and value(1) == 1
    assert table.read(spark).count() == 6


@pytest.mark.parametrize("sums", [False, True])
def test_result_table_stays_right_and_short_over_many_batches(spark, tmp_path, sums):
    table = ResultTable(str(tmp_path / "t"), ["key", "day"], "key string, day date, n long", sums=sums, partition="day", fan=3)
    want = {}
    for batch in range(20):
        rows = [(f"k{batch % 4}", f"2026-01-0{1 + batch % 2}", batch), ("all", "2026-01-01", 1)]
        table.write_batch(spark.createDataFrame(rows, "key string, day string, n long").selectExpr("key", "date(day) day", "n"), batch)
        for key, day, n in rows:
            want[key, day] = n + (want.get((key, day), 0) if sums else 0)
    assert {(r["key"], str(r["day"])): r["n"] for r in table.read(spark).collect()} == want
    assert len(table._complete(spark, None)) <= 6


@pytest.mark.parametrize("days", [1, 8, 400])
def test_late_first_deliveries_count(spark, tmp_path, days):
    """A record of a later file counts however old it is, and its copy does not. The orders are made up."""
    from logs import keyed
    from rivulet.schemas import LOG_SCHEMAS

    data, path = str(tmp_path / "d"), str(tmp_path / "d/order_log.parquet")
    payload = '{"orderId":1,"locationId":"s","finalAmount":1.00,"orderType":"GENERAL","orderLineItems":[],"orderedDateTime":null}'
    first, second = keyed("orders", [("1", payload), ("2", payload)], step=-86400.0 * days)
    for recs in ([first], [second, first]):
        spark.createDataFrame(recs, LOG_SCHEMAS["order_log"]).coalesce(1).write.mode("append").parquet(path)
        out = jobs.order_results_stream(spark, data, state_dir=str(tmp_path / "r"))
        copied = jobs.source_stream(spark, data, state_dir=str(tmp_path / "s"))
    assert out.first()["order_count"] == 2 and copied.count() == 2


def test_source_stream_reads_each_record_once(spark, small_dir, tmp_path):
    out = jobs.source_stream(spark, small_dir, state_dir=str(tmp_path / "s"))
    raw = spark.read.parquet(os.path.join(small_dir, "order_log.parquet"))
    assert out.count() == raw.dropDuplicates(["topic", "part_no", "log_offset"]).count()
    assert out.groupBy("topic", "part_no", "log_offset").count().where("count > 1").count() == 0


def test_order_result_views(spark, small_dir, tmp_path):
    state = str(tmp_path / "state")
    jobs.order_results_stream(spark, small_dir, state_dir=state)
    view = jobs.result_view(spark, state, "general_orders_revenue")
    want = orders.query_revenue_by_type(spark, small_dir, "general_orders")
    assert spark_rows(view)[1] == spark_rows(want)[1]
    counts = jobs.result_view(spark, state, "restaurant_orders_count").select("location_id", "order_count")
    assert spark_rows(counts)[1] == spark_rows(orders.query_count_by_type(spark, small_dir, "restaurant_orders"))[1]


def _one_order_per_file(spark, folder, local_times):
    """Write each made-up order as its own file, in order, so each becomes one micro-batch."""
    import time

    from logs import keyed
    from rivulet.schemas import LOG_SCHEMAS

    path = os.path.join(folder, "order_log.parquet")
    for i, t in enumerate(local_times):
        payload = ('{"orderId":%d,"locationId":"store_1","finalAmount":1.00,"orderType":"GENERAL",'
                   '"orderLineItems":[],"orderedDateTime":"2023-02-27T%s"}' % (i, t))
        rec = keyed("orders", [(str(i), payload)], start=i)[0]
        rec = (rec[0], rec[1], i, rec[3], rec[4], rec[5])
        spark.createDataFrame([rec], LOG_SCHEMAS["order_log"]).coalesce(1).write.mode("append").parquet(path)
        time.sleep(1.1)  # distinct modification times keep the files in this order


@pytest.mark.parametrize("times, last_counted", [
    (["08:45:40", "08:46:10", "08:46:11", "08:45:31"], True),
    (["08:45:40", "08:46:20", "08:46:21", "08:45:58"], False),
])
def test_streaming_grace_one_record_per_batch(spark, tmp_path, times, last_counted):
    data = str(tmp_path / "d")
    _one_order_per_file(spark, data, times)
    out = jobs.order_window_results_stream(spark, data, state_dir=str(tmp_path / "s"), max_files_per_trigger=1)
    first_window = out.where(F.date_format("window_start", "HH:mm:ss") == "14:45:30").collect()
    counts = {r["window_start"].strftime("%H:%M:%S"): r["order_count"] for r in out.collect()}
    expected_first = 2 if last_counted else 1
    assert first_window and first_window[0]["order_count"] == expected_first, counts


@pytest.mark.parametrize("batches", [1, 3])
def test_window_stream_equals_the_batch_rule(spark, small_dir, tmp_path, batches):
    """However the log is cut into files, in log-time order, late orders are judged alike."""
    import time

    log = spark.read.parquet(os.path.join(small_dir, "order_log.parquet")).dropDuplicates(["topic", "part_no", "log_offset"])
    cuts = log.withColumn("file", F.ntile(batches).over(Window.orderBy("log_ts", "part_no", "log_offset"))).cache()
    for n in range(1, batches + 1):
        cuts.where(F.col("file") == n).drop("file").coalesce(1).write.mode("append").parquet(str(tmp_path / "d/order_log.parquet"))
        time.sleep(1.1)  # distinct modification times keep the files in this order
    out = jobs.order_window_results_stream(spark, str(tmp_path / "d"), state_dir=str(tmp_path / "s"), max_files_per_trigger=1)
    assert spark_rows(out)[1] == spark_rows(orders.window_grace(spark, small_dir))[1]


def test_backfill_completes_stored_windows_once(spark, small_dir, tmp_path):
    state = str(tmp_path / "s")
    streamed = jobs.order_window_results_stream(spark, small_dir, state_dir=state)
    keys = jobs.WINDOW_KEYS
    before = {tuple(r[k] for k in keys): (r["order_count"], r["revenue"]) for r in streamed.collect()}
    late = late_orders_backfill(spark, small_dir, state_dir=state).collect()
    complete = {tuple(r[k] for k in keys): (r["order_count"], r["revenue"]) for r in late}
    stored = jobs.window_results(spark, state)
    assert late and {tuple(r[k] for k in keys): (r["order_count"], r["revenue"]) for r in stored.collect()} == before | complete
    late_orders_backfill(spark, small_dir, state_dir=state)
    assert os.listdir(f"{state}/repaired") == ["batch=0"]  # the second run wrote nothing


def test_windowed_results_are_answered_from_the_stored_table(spark, small_dir, tmp_path):
    state = str(tmp_path / "s")
    jobs.order_window_results_stream(spark, small_dir, state_dir=state)
    for name, query in (("general_orders_count_windows", orders.query_window_count_by_type),
                        ("general_orders_revenue_windows", orders.query_window_revenue_by_type)):
        view = jobs.result_view(spark, state, name)
        assert spark_rows(view) == spark_rows(query(spark, small_dir))
        assert view.inputFiles() and not any("order_log" in f for f in view.inputFiles())
    stored = jobs.window_results(spark, state)
    day = ("2000-01-01 00:00:00", "2100-01-01 00:00:00")
    assert orders.query_window_count_range(spark, None, *day, stored=stored).count() == stored.count()


def test_store_changes_show_in_revenue_without_new_orders(spark, tmp_path):
    """All orders and stores here are made up."""
    from logs import keyed, write_log

    d, state = str(tmp_path / "d"), str(tmp_path / "s")
    order = '{"orderId":1,"locationId":"%s","finalAmount":2.50,"orderType":"GENERAL","orderLineItems":[],"orderedDateTime":null}'
    store = '{"locationId":"a","address":{"addressLine1":"1 Elm ","city":"%s","state":"S","zip":"01234"},"contactNum":"012"}'
    write_log(spark, d, "order_log", keyed("orders", [("1", order % "a"), ("2", order % "a"), ("3", order % "b")]))
    log = keyed("stores", [("a", store % "Old"), ("a", store % "New"), ("a", "{bad"), ("a", None)])
    seen = []
    for record in log:
        write_log(spark, d, "store_log", [record], mode="append")
        seen.append([(r.location_id, r.order_count, str(r.revenue), r.city, r.zip, r.address_line2)
                     for r in jobs.revenue_with_store_stream(spark, d, state_dir=state).collect()])
    row = lambda city: [("a", 2, "5.00", city, "01234", None)]
    assert seen == [row("Old"), row("New"), row("New"), []]
