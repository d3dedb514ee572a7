"""Payloads that are nearly, but not exactly, one JSON object of the right types. All are made up for the test."""

import pytest

from rivulet.plans import order_records

from logs import keyed, write_log

GOOD = '{"orderId":7,"locationId":"s","finalAmount":1.50,"orderType":"GENERAL"}'


@pytest.mark.parametrize("payload, outcome, strict, skip, rekey", [
    (GOOD, "ok", True, True, True),
    (GOOD + " xyz", "malformed", False, False, False),
    (GOOD + GOOD, "malformed", False, False, False),
    (GOOD + "," + GOOD, "malformed", False, False, False),
    (GOOD + "]", "malformed", False, False, False),
    (GOOD + "],[" + GOOD, "malformed", False, False, False),
    (GOOD.replace('"', "'"), "malformed", False, False, False),
    ("[" + GOOD + "]", "malformed", False, False, False),
    ("null", "malformed", False, False, False),
    (GOOD.replace('"s"', "17"), "ok", False, True, True),
    (GOOD.replace('"GENERAL"', "5"), "invalid", False, False, False),
    (GOOD.replace("1.50", '"1.50"'), "invalid", False, False, False),
    (GOOD[:-1] + ',"orderLineItems":"x"}', "ok", False, True, True),
    (GOOD[:-1] + ',"orderLineItems":[{"item":"\\"orderType\\":5","count":1,"amount":2}]}', "ok", True, True, True),
])
def test_orders(spark, tmp_path, payload, outcome, strict, skip, rekey):
    d = str(tmp_path)
    write_log(spark, d, "order_log", keyed("orders", [("k", payload)]))
    assert [r["outcome"] for r in order_records.decode_error_summary(spark, d).collect()] == [outcome]
    [row] = order_records.json_decode(spark, d).collect()
    assert row["is_valid"] == strict and (row["error"] is None) == strict
    assert order_records.decode_skip(spark, d).count() == skip
    assert order_records.dead_letter(spark, d).count() == (not skip)
    assert order_records.select_key(spark, d).count() == rekey
