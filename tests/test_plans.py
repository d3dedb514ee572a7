"""Plan shape: built-in expressions only, pushed filters, pruned scans, no single-task windows."""

import re

import pytest

from rivulet.plans import alphabets, orders, words


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_topic_filter_and_prunes_columns(spark, small_dir):
    text = plan_text(orders.orders_count(spark, small_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(topic,orders)" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "key:" not in read_schema and "log_ts:" not in read_schema


@pytest.mark.parametrize("job", [orders.window_grace, words.table_changelog, alphabets.join_stream_table],
                         ids=lambda f: f.__name__)
def test_row_windows_are_split_by_block(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    specs = re.findall(r"windowspecdefinition\(([^)]*?)(?:,\s*\w+#\d+L? (?:ASC|DESC))", text)
    assert specs, text[:500]
    # Every window over rows is partitioned by its group and a time block; only the
    # per-block summary windows are partitioned by the group alone.
    row_windows = [s for s in re.findall(r"Window \[(.*?)\], \[(.*?)\]", text) if "_inside" in s[0] or "row_number" in s[0]]
    assert row_windows and all("_blk" in part for _, part in row_windows)
