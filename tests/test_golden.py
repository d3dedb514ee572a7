"""Hand-derived cases: exact JSON layout, table semantics, folds, joins, late data and error budgets.

All records are made up for the tests, including the deliberately broken payloads. The order
payloads below have the exact JSON layout that order producers use.
"""

import pytest
from pyspark.sql import functions as F
from rivulet.plans import alphabets, order_records, orders, words

from logs import keyed, ts, write_log

GENERAL = ('{"orderId":12345,"locationId":"store_1234","finalAmount":27.00,"orderType":"GENERAL",'
           '"orderLineItems":[{"item":"Rope, 5 m","count":1,"amount":18.45},{"item":"Lamp \\"Ö\\"","count":3,'
           '"amount":8.55}],"orderedDateTime":"2026-03-02T23:59:59"}')
RESTAURANT = ('{"orderId":-7,"locationId":"0042","finalAmount":0.00,"orderType":"RESTAURANT",'
              '"orderLineItems":[],"orderedDateTime":null}')


def order(oid, loc, amount, otype, when):
    when_text = "null" if when is None else f'"{when}"'
    return (f'{{"orderId":{oid},"locationId":"{loc}","finalAmount":{amount},"orderType":"{otype}",'
            f'"orderLineItems":[],"orderedDateTime":{when_text}}}')


def test_order_json_round_trip_is_exact(spark, tmp_path):
    d = str(tmp_path)
    write_log(spark, d, "order_log", keyed("orders", [("12345", GENERAL), (None, RESTAURANT)]))
    out = {r["log_offset"]: r["json"] for r in order_records.json_encode(spark, d).collect()}
    assert out == {0: GENERAL, 1: RESTAURANT}


def test_json_encode_keeps_nonzero_fraction_only(spark, tmp_path):
    d = str(tmp_path)
    payload = order(1, "s", "1.50", "GENERAL", "2026-03-02T01:02:03.250")
    write_log(spark, d, "order_log", keyed("orders", [("1", payload)]))
    [row] = order_records.json_encode(spark, d).collect()
    assert row["json"].endswith('"orderedDateTime":"2026-03-02T01:02:03.25"}')
    assert '"finalAmount":1.50' in row["json"]


def test_bad_orders_are_marked_not_dropped(spark, tmp_path):
    d = str(tmp_path)
    store = '{"locationId":"store_1","address":{"addressLine1":"1 St ","addressLine2":"","city":"C","state":"S","zip":"01234"},"contactNum":"0123"}'
    bad = ["{bad", "", None, order(1, "s", "1.00", "X", None), store,
           GENERAL[:-1] + ',"promoCode":"P1"}']
    write_log(spark, d, "order_log", keyed("orders", [("k", p) for p in bad] + [("k", GENERAL)]))
    rows = {r["log_offset"]: r for r in order_records.json_decode(spark, d).collect()}
    assert [rows[i]["is_valid"] for i in range(7)] == [False] * 6 + [True]
    assert all(rows[i]["error"] for i in range(6)) and rows[6]["error"] is None
    assert rows[6]["order_id"] == 12345 and str(rows[6]["final_amount"]) == "27.00"
    # Lenient analytics keep the unknown-field order; the rest are skipped.
    counts = {(r["location_id"], r["order_type"]): r["order_count"] for r in orders.orders_count(spark, d).collect()}
    assert counts == {("store_1234", "GENERAL"): 2}


def test_digit_string_order_id_counts_and_copies_count_once(spark, tmp_path):
    d = str(tmp_path)
    as_text = GENERAL.replace('"orderId":12345', '"orderId":"12345"')
    recs = keyed("orders", [("12345", GENERAL), ("12345", as_text)])
    write_log(spark, d, "order_log", recs + [recs[0]])  # a redelivered copy
    [row] = orders.orders_revenue(spark, d).collect()
    assert row["running_order_count"] == 2 and str(row["running_revenue"]) == "54.00"


def test_event_time_at_fixed_offset(spark, tmp_path):
    d = str(tmp_path)
    write_log(spark, d, "order_log", keyed("orders", [("1", order(1, "s", "1.00", "GENERAL", "2023-02-21T21:25:01"))]))
    [row] = orders.event_time_extract(spark, d).select(F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss").alias("t")).collect()
    assert row["t"] == "2023-02-22T03:25:01"


@pytest.mark.parametrize("highest, status", [("08:46:14", "late_kept"), ("08:46:15", "dropped")])
def test_grace_period_boundary(spark, tmp_path, highest, status):
    d = str(tmp_path)
    recs = keyed("orders", [("1", order(1, "s", "1.00", "GENERAL", f"2023-02-27T{highest}")),
                            ("2", order(2, "s", "2.00", "GENERAL", "2023-02-27T08:45:58"))])
    write_log(spark, d, "order_log", recs)
    [row] = orders.late_orders_by_store(spark, d).collect()
    assert row[status] == 1 and row["on_time"] == 1
    kept = orders.window_grace(spark, d).agg(F.sum("order_count")).first()[0]
    assert kept == (2 if status == "late_kept" else 1)


def test_missing_event_time_falls_back_to_partition_time(spark, tmp_path):
    d = str(tmp_path)
    recs = keyed("orders", [("0", order(0, "s", "1.00", "GENERAL", None)),
                            ("1", order(1, "s", "1.00", "GENERAL", "2023-02-27T08:00:00")),
                            ("2", order(2, "s", "1.00", "GENERAL", None))])
    write_log(spark, d, "order_log", recs)
    rows = {r["log_offset"]: r for r in orders.event_time_extract(spark, d).collect()}
    assert set(rows) == {1, 2}  # the first has nothing to fall back on
    assert rows[2]["from_fallback"] and rows[2]["event_time"] == rows[1]["event_time"]


def test_result_queries(spark, tmp_path):
    d = str(tmp_path)
    recs = keyed("orders", [("1", order(1, "store_1234", "27.00", "GENERAL", "2023-02-16T11:27:05")),
                            ("2", order(2, "store_1234", "15.00", "RESTAURANT", "2023-02-16T11:27:10")),
                            ("3", order(3, "store_1234", "15.00", "RESTAURANT", "2023-02-16T11:27:40"))])
    write_log(spark, d, "order_log", recs)
    with pytest.raises(ValueError):
        orders.query_count_by_type(spark, d, "takeout_orders")
    assert orders.query_count_by_location(spark, d, "general_orders", "store_9999").count() == 0
    assert orders.query_window_count_range(spark, d, "2023-02-16 17:28:00", "2023-02-16 17:27:00").count() == 0
    one = orders.query_window_count_range(spark, d, "2023-02-16 17:27:00", "2023-02-16 17:27:00").collect()
    assert sorted((r["order_type"], r["order_count"]) for r in one) == [("GENERAL", 1), ("RESTAURANT", 1)]


def test_words_table_takes_the_last_arrival_per_exact_key(spark, tmp_path):
    """At equal log times the partition number and then the offset decide; keys differ by case and spaces."""
    d = str(tmp_path)
    rows = [("words", 1, 4, ts(9), "n4", "pier"), ("words", 0, 8, ts(9), "n4", "quay"), ("words", 1, 3, ts(9), "n4", "dock"),
            ("words", 0, 1, ts(1), "N4", "ß "), ("words", 0, 2, ts(1), "n4 ", "\U0001f6a2"), ("words", 0, 3, ts(2), "gone", "jetty"),
            ("words", 0, 4, ts(3), "gone", None), ("words", 0, 5, ts(4), "back", None), ("words", 0, 6, ts(5), "back", "mole")]
    write_log(spark, d, "word_log", rows[::-1])
    table = {r["key"]: r["value"] for r in words.table_global(spark, d).collect()}
    assert table == {"n4": "pier", "N4": "ß ", "n4 ": "\U0001f6a2", "back": "mole"}
    assert {r["key"]: r["value"] for r in words.words_latest_table(spark, d).collect()} == {"n4": "PIER", "N4": "SS ", "back": "MOLE"}
    log = words.table_changelog(spark, d).where("key = 'n4'").orderBy("seq").collect()
    assert [(r["seq"], r["value"]) for r in log] == [(1, "quay"), (2, "dock"), (3, "pier")]


def test_word_aggregates_follow_log_time_not_offsets(spark, tmp_path):
    d = str(tmp_path)
    rows = [("aggregate", 0, 3, ts(50), "r2", "loam"), ("aggregate", 0, 5, ts(20), "r2", "Clay"), ("aggregate", 0, 4, ts(7000), "r2", "clay"),
            ("aggregate", 0, 9, ts(60), "r2", None), ("aggregate", 1, 0, ts(0), "s", "straße"), ("aggregate", 1, 1, ts(0), None, "marl"),
            ("aggregate", 1, 2, ts(1), "t", ""), ("aggregate", 1, 3, ts(2), "t", "")]
    write_log(spark, d, "word_log", rows + rows[:2])
    got = {r["key"]: (r["record_count"], r["reduced"], list(r["words"]), r["running_count"]) for r in words.word_aggregates(spark, d).collect()}
    assert got == {"r2": (3, "CLAYLOAMCLAY", ["Clay", "clay", "loam"], 3), "s": (1, "straße", ["straße"], 1), "t": (2, "", [""], 2)}


def test_reduce_spans_blocks_in_order(spark, tmp_path):
    d = str(tmp_path)
    vals = [("K", f"w{i}ß") for i in range(5)]
    write_log(spark, d, "word_log", keyed("aggregate", vals, step=3600.0))  # one value per hour-long block
    [row] = words.agg_reduce(spark, d).collect()
    assert row["reduced"] == "".join(f"W{i}SS" for i in range(5))


def test_stream_table_join_takes_the_value_at_arrival(spark, tmp_path):
    """At equal times the table comes first, in whatever partition; a deleted value matches nothing until the next one."""
    d = str(tmp_path)
    table = lambda n, at, value, key="q7": ("alphabets", 3, n, ts(at), key, value)
    word = lambda n, at, value, key="q7": ("alphabets_abbreviations", 0, n, ts(at), key, value)
    write_log(spark, d, "alphabet_log", [
        word(0, 4, "before any"), table(0, 5, "one"), word(1, 5, "same instant"), word(2, 9000, "much later"), table(1, 9001, None),
        word(3, 9002, "while deleted"), table(2, 9003, "two"), word(4, 9004, "after"), word(5, 9005, "other case", "Q7"), word(6, 9005, None), table(3, 9999, "three")])
    got = {r["abbreviation"]: r["description"] for r in alphabets.join_stream_table(spark, d).collect()}
    assert got == {"same instant": "one", "much later": "one", "after": "two"}


def test_interval_join_is_strict(spark, tmp_path):
    d = str(tmp_path)
    rows = [("alphabets_abbreviations", 0, 0, ts(100), "m", "tide")]
    rows += [("alphabets", 0, i, ts(100 + off), "m", f"d{off}") for i, off in enumerate([-6, -5, -4.999, 4, 5, 6])]
    write_log(spark, d, "alphabet_log", rows)
    got = sorted(r["description"] for r in alphabets.join_stream_stream(spark, d).collect())
    assert got == ["d-4.999", "d4"]


def greeting(msg, when="2026-03-02T10:00:00.123456"):
    return '{"message":"%s","timeStamp":"%s"}' % (msg, when)


def test_payload_rules(spark, tmp_path):
    """What each job takes for a valid order, store or empty payload."""
    d = str(tmp_path)
    base = order(1, "s", "1.00", "GENERAL", None)
    odd = {"nan": base[:-1] + ',"x":NaN}', "type number": base.replace('"GENERAL"', "5"), "type object": base.replace('"GENERAL"', '{"a":1}'),
           "type null": base.replace('"GENERAL"', "null"), "store number": base.replace('"s"', "17"), "items text": base.replace("[]", '"none"'),
           "tabs": "\t\n ", "digits, repeated name": base.replace('"s"', '"17"')[:-1] + ',"orderId":2}'}
    write_log(spark, d, "order_log", keyed("orders", [(None, p) for p in odd.values()]))
    names = lambda df: {list(odd)[r["log_offset"]] for r in df.collect()}
    assert names(order_records.decode_skip(spark, d)) == {"type null", "store number", "items text", "digits, repeated name"}
    assert names(order_records.project_revenue(spark, d)) == {"store number", "items text", "digits, repeated name"}
    assert [tuple(r) for r in orders.orders_count(spark, d).where("location_id = '17'").collect()] == [("17", "GENERAL", 1)]
    outcomes = {r["outcome"]: r["record_count"] for r in order_records.decode_error_summary(spark, d).collect()}
    assert outcomes == {"malformed": 1, "invalid": 3, "ok": 3, "empty": 1}


def test_ingested_order_types_are_text_or_null(spark, tmp_path):
    d = str(tmp_path)
    base = order(1, "s", "1.00", "GENERAL", "2026-03-02T10:00:00")
    write_log(spark, d, "order_log", keyed("orders", [(None, base.replace('"GENERAL"', t)) for t in ("5", '{"a":1}', "null", '"any"', "true")]))
    write_log(spark, d, "store_log", [])
    assert {r["log_offset"] for r in order_records.order_ingest(spark, d).collect()} == {2, 3}
