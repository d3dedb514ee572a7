"""Property: for orders written in the producer's compact layout, decode then encode gives the same text.

All orders here are generated, made-up data.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.functions import codec
from rivulet.plans import order_records

from logs import keyed, write_log

text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=40)
cents = st.integers(min_value=0, max_value=10**9)
when = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)))
item = st.tuples(text, st.integers(min_value=-(2**31), max_value=2**31 - 1), cents)
order = st.tuples(st.integers(min_value=-(2**31), max_value=2**31 - 1), st.one_of(st.none(), text), cents,
                  st.sampled_from(["GENERAL", "RESTAURANT"]), st.lists(item, max_size=4), when)


def money(c: int) -> str:
    return f"{c // 100}.{c % 100:02d}"


def layout(o) -> str:
    oid, loc, amount, otype, items, at = o
    s = json.dumps
    lines = ",".join('{"item":%s,"count":%d,"amount":%s}' % (s(i, ensure_ascii=False), n, money(a))
                     for i, n, a in items)
    when_text = "null"
    if at is not None:
        w = at.isoformat(timespec="microseconds")
        when_text = s(w.rstrip("0").rstrip("."))
    return ('{"orderId":%d,"locationId":%s,"finalAmount":%s,"orderType":"%s","orderLineItems":[%s],'
            '"orderedDateTime":%s}' % (oid, "null" if loc is None else s(loc, ensure_ascii=False),
                                       money(amount), otype, lines, when_text))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order, min_size=1, max_size=30))
def test_encode_of_decode_is_identity(spark, tmp_path_factory, orders):
    d = str(tmp_path_factory.mktemp("orders"))
    payloads = [layout(o) for o in orders]
    write_log(spark, d, "order_log", keyed("orders", [(str(o[0]), p) for o, p in zip(orders, payloads)]))
    got = {r["log_offset"]: r["json"] for r in order_records.json_encode(spark, d).collect()}
    assert got == dict(enumerate(payloads))


def test_valid_orders_are_not_checked_again_for_an_error(spark, monkeypatch):
    checked = codec.order_validity
    monkeypatch.setattr(codec, "order_validity", lambda *args: (checked(*args)[0], F.raise_error(F.lit("checked again")).cast("string")))
    order = '{"orderId":1,"locationId":"s","finalAmount":2.5,"orderType":"GENERAL","orderLineItems":null,"orderedDateTime":null}'
    row = codec.decode_orders(spark.createDataFrame([(order,)], "payload string"), codec.STRICT, keep_invalid=True).first()
    assert (row.is_valid, row.order_id, row.error) == (True, 1, None)
