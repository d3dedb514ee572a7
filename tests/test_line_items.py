"""Sales per item over odd orders. All orders are made up."""

import json
from decimal import Decimal

from rivulet.plans.order_records import order_line_item_sales

from logs import keyed, write_log


def _order(items, **more):
    return json.dumps({"orderId": 1, "locationId": "a", "finalAmount": 1, "orderType": "GENERAL", "orderLineItems": items} | more)


def _line(item, count=1, amount=1.5):
    return {"item": item, "count": count, "amount": amount}


def test_an_order_counts_once_for_each_of_its_items(spark, tmp_path):
    """Also with items named twice, lines without item, count or amount, orders without lines, and copies of records."""
    payloads = [_order([_line("x"), _line("y", 2), _line("x", 3)]), _order([None, _line(None), _line("x"), _line("X "), {"item": "y"}, _line("y")]),
                _order(None), _order([]), _order([_line("x")], locationId=None), _order([_line("x")], orderType=None), "", None]
    log = keyed("orders", [(None, p) for p in payloads])
    write_log(spark, str(tmp_path), "order_log", log + log[:1] + log)
    got = {r.item: list(r)[3:] for r in order_line_item_sales(spark, str(tmp_path)).collect()}
    assert got == {"x": [5, Decimal("4.50"), 3, 2], "y": [3, Decimal("3.00"), 3, 2], "X ": [1, Decimal("1.50"), 1, 1]}


def test_lines_are_taken_apart_in_compiled_code(spark, small_dir):
    """Functions over array elements are interpreted for every element."""
    assert "lambda" not in order_line_item_sales(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
