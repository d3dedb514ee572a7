"""Writing small made-up log tables for tests.

Every record written here is invented for the tests; none comes from real data.
"""

from __future__ import annotations

import datetime as dt
import os

from rivulet.schemas import LOG_SCHEMAS

BASE = dt.datetime(2026, 3, 2, 12, 0, 0)


def ts(seconds: float) -> dt.datetime:
    """A log time ``seconds`` after a fixed base time."""
    return BASE + dt.timedelta(seconds=seconds)


def write_log(spark, folder: str, table: str, rows: list[tuple], mode: str = "overwrite", name: str | None = None):
    """Write rows (topic, part_no, log_offset, log_ts, key, payload_or_value) as a log table.

    With ``name`` the rows go to a separate file set inside the table folder,
    so several calls build one table out of several files.
    """
    path = os.path.join(folder, f"{table}.parquet")
    df = spark.createDataFrame(rows, LOG_SCHEMAS[table]).coalesce(1)
    if name is None:
        df.write.mode(mode).parquet(path)
    else:
        df.write.mode("overwrite").parquet(os.path.join(path, name))
    return path


def keyed(topic: str, values: list[tuple], part_no: int = 0, start: float = 0.0, step: float = 1.0) -> list[tuple]:
    """Records of one topic and partition from (key, value) pairs, one ``step`` apart."""
    return [(topic, part_no, i, ts(start + i * step), k, v) for i, (k, v) in enumerate(values)]
