"""Writing pages as WARC archives and reading archives as a chunked record table.

Payloads can be larger than a task should hold. The writer feeds each payload to
its gzip member piece by piece, and the reader turns a record into rows of a
record id, a chunk number and at most ``chunk_bytes`` bytes, each with the length and
SHA-256 digest of the payload up to that chunk's end. The last chunk's digest is
the payload's.

A payload that was archived before is not stored again: a revisit record points
to the response that holds it. Archives of crawlers can be read too: record ids are
text, and records that hold no page are skipped.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import materialize

CHUNK = 1 << 20
#: Payloads below so many bytes are stored each time; a revisit record would save nothing.
LEAST_REVISIT = 100

_SCHEMA = "record_id string, record_type string, refers_to string, url string, declared_digest string, chunk int, data binary, bytes long, digest string"
#: Record types with a payload, or that stand for one.
TYPES = ("response", "resource", "revisit")


def _name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def page_id(record_id: Column) -> Column:
    """The page that :func:`write_archives` gave a record id to; null for ids of other archives."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def _header(page: dict) -> bytes:
    """A record up to its payload: WARC fields and, for a response, the HTTP header."""
    revisit = page["refers_to"] is not None
    http = b"" if revisit else f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n".encode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_name(page['page_id'])}", "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {urllib.parse.quote(page['url'], safe=_URL)}"] if page["url"] is not None else []),
        f"WARC-Payload-Digest: sha256:{page['digest']}",
        *([f"WARC-Refers-To: {_name(page['refers_to'])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {0 if revisit else len(http) + page['bytes']}", "", "",
    ]
    return "\r\n".join(lines).encode() + http


_URL = "".join(map(chr, range(0x21, 0x7F))).replace("%", "") + "%"


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        # A repeated task writes a file of its own; only files that a finished task reports are read.
        path, records = posixpath.join(root, f"{TaskContext.get().taskAttemptId():09d}.warc.gz"), 0
        out = None
        for batch in batches:
            payloads = batch.column("payload")
            for i, page in enumerate(batch.drop_columns(["payload"]).to_pylist()):
                out = out or store.open_output_stream(path, compression=None)
                payload = memoryview(payloads[i].as_buffer()) if page["refers_to"] is None else memoryview(b"")
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
                    member.write(_header(page))
                    for at in range(0, len(payload), CHUNK):
                        member.write(payload[at:at + CHUNK])
                    member.write(b"\r\n\r\n")
                records += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record for each page to gzip archives in ``folder``, one archive for each task.

    Takes ``page_id`` (unique, not null), ``url`` and ``html``. ``folder`` is a
    URI that the driver and all executors can write to. Of equal payloads of
    ``LEAST_REVISIT`` bytes or more, the page with the smallest id is a response
    and the others are revisits of it. A null html is an empty payload. Returns
    the archives written, ``path`` and ``records``.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    sums = pages.select("page_id", F.length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest"))
    copied = sums.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    sums = sums.join(copied, "digest", "left").withColumn("refers_to", F.when((F.col("bytes") >= LEAST_REVISIT) & (F.col("refers_to") != F.col("page_id")), F.col("refers_to")))
    return materialize(pages.join(sums, "page_id").select("page_id", "url", "digest", "bytes", "refers_to", "payload").mapInArrow(_write(folder), "path string, records long"))


def _fields(archive: io.BufferedReader) -> dict[str, str]:
    """The named fields of a record, names in lower case; a line that begins with a space goes on with the one before."""
    fields, name = {}, ""
    while line := archive.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _skip_http(archive: io.BufferedReader, left: int, size: int) -> int:
    """Read over an HTTP header, up to and with its empty line, and return how many of ``left`` bytes follow."""
    begins = True
    while left:
        line = archive.readline(min(left, size))
        left -= len(line)
        if not line or begins and not line.strip(b"\r\n"):
            break
        begins = line.endswith(b"\n")
    return left


def _records(path: str, store: fs.FileSystem, size: int) -> Iterator[dict]:
    """Stream the chunk rows of one archive."""
    with store.open_input_stream(path, compression=None) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, CHUNK) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            head = _fields(archive)
            left, kind = int(head["content-length"]), head["warc-type"].lower()
            row = {"record_id": head["warc-record-id"], "record_type": kind, "refers_to": head.get("warc-refers-to"), "url": head.get("warc-target-uri"), "declared_digest": head.get("warc-payload-digest")}
            if kind == "revisit":
                yield row | {"chunk": 0, "data": None, "bytes": None, "digest": None}
            if kind == "revisit" or kind not in TYPES:
                while left and (data := archive.read(min(left, size))):
                    left -= len(data)
                continue
            if head.get("content-type", "").lower().startswith("application/http"):
                left = _skip_http(archive, left, size)
            chunk, done, digest = 0, 0, hashlib.sha256()
            while left or not chunk:
                data = archive.read(min(left, size))
                if len(data) < min(left, size):
                    raise EOFError(f"{path} ends within record {row['record_id']}")
                digest.update(data)
                left, done = left - len(data), done + len(data)
                yield row | {"chunk": chunk, "data": data, "bytes": done, "digest": digest.hexdigest()}
                chunk += 1


def read_archives(spark: SparkSession, archives: DataFrame, folder: str, chunk_bytes: int = CHUNK) -> DataFrame:
    """Read archives (``path``, gzip if it ends in ``.gz``) as rows of at most ``chunk_bytes`` payload bytes.

    Returns ``record_id, record_type, refers_to, url, declared_digest, chunk, data,
    bytes, digest`` for records of ``TYPES``; others are skipped. ``bytes`` and
    ``digest`` cover the payload up to and with this chunk, HTTP header left out,
    and ``declared_digest`` is the payload digest that the archive states. A revisit
    record has one row without data, bytes and digest; an empty payload has one
    row. ``folder`` is a URI on the file system that holds the paths.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        held, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in _records(path, store, chunk_bytes):
                    held.append(row)
                    size += len(row["data"] or b"") + 500
                    if size >= 4 * CHUNK:
                        yield pa.RecordBatch.from_pylist(held, _ARROW)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, _ARROW)

    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(files, "path").mapInArrow(run, _SCHEMA)


_ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()), ("declared_digest", pa.string()),
                    ("chunk", pa.int32()), ("data", pa.binary()), ("bytes", pa.int64()), ("digest", pa.string())])


def payloads(chunks: DataFrame) -> DataFrame:
    """One row for each record: ``record_id, record_type, refers_to, url, bytes, digest`` of its whole payload.

    Record ids are unique. A revisit takes length and digest from a record with a
    payload of the same declared digest, and has none if ``chunks`` holds no such record.
    """
    last = F.max_by(F.struct("record_type", "refers_to", "url", "declared_digest", "bytes", "digest"), "chunk")
    records = materialize(chunks.groupBy("record_id").agg(last.alias("r")).select("record_id", "r.*"))
    again = F.col("record_type") == "revisit"
    held = records.where(~again).groupBy("declared_digest").agg(F.max(F.struct("bytes", "digest")).alias("held"))
    revisits = records.where(again).drop("bytes", "digest").join(held, "declared_digest", "left").select("*", "held.*")
    columns = ["record_id", "record_type", "refers_to", "url", "bytes", "digest"]
    return records.where(~again).select(columns).union(revisits.select(columns))
