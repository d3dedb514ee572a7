"""Shuffling very many small integers as packed rows.

Word-level work makes several integers per word of the corpus. As one Spark row
each they would cost many times their own size, so a task packs what it sends to
one bucket into a single row of binary columns. Spark shuffles the rows by
bucket, and the receiving group unpacks them. The bytes are stored plane by
plane (all lowest bytes, then all next ones, ...), so that the shuffle's
compression removes high bytes that are alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession) -> int:
    """Four buckets for each shuffle partition, so buckets stay small as partitions grow with the input."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(values: np.ndarray, width: int | None = None) -> bytes:
    """The ``width`` lowest bytes of each integer, plane by plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return planes[:, :width].T.tobytes()


def unpack(packed: bytes, dtype: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    width = width or size
    planes = np.frombuffer(packed, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], size), np.uint8)
    out[:, :width] = planes.T
    return out.reshape(-1).view(dtype)


def deal(bucket: np.ndarray, columns: dict[str, np.ndarray], widths: dict[str, int] | None = None) -> pa.RecordBatch:
    """One row for each bucket in use, holding that bucket's values of every column."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    at = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(at[1:], len(bucket))
    out = {"bucket": pa.array(bucket[at].astype(np.int32))}
    for name, values in columns.items():
        values, width = values[order], (widths or {}).get(name)
        out[name] = pa.array([pack(values[a:b], width) for a, b in zip(at, ends)], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def gather(column: pa.ChunkedArray, dtype: type, width: int | None = None) -> np.ndarray:
    """All values of a packed column of one group; nulls hold none."""
    parts = [unpack(x, dtype, width) for x in column.to_pylist() if x]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)
