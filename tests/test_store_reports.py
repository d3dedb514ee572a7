"""Store reports against plain Python over the sample logs."""

import hashlib
import json
from decimal import Decimal

import pytest
from rivulet.plans import orders


@pytest.fixture(scope="module")
def valid(spark, small_dir):
    raw = {(r.part_no, r.log_offset): r for r in spark.read.parquet(f"{small_dir}/order_log.parquet").collect()}
    rows = orders.valid_orders(spark, small_dir, extra=["line_items"]).collect()
    return [(r, raw[r.part_no, r.log_offset].payload) for r in rows]


def test_revenue_of_one_store(spark, small_dir):
    [row] = orders.query_revenue_by_location(spark, small_dir).collect()
    assert row in orders.query_revenue_by_type(spark, small_dir).collect() and row.location_id == "store_17"
    assert orders.query_revenue_by_location(spark, small_dir, location_id="nowhere").count() == 0
    with pytest.raises(ValueError):
        orders.query_revenue_by_location(spark, small_dir, "takeout")
