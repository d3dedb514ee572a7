"""Archives read back as written."""

import gzip
import hashlib
import tempfile
import uuid

from pyspark.sql import functions as F

from rivulet.llm import warc
from rivulet.session import checkpoint_root


def test_round_trip(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 900
    pages = [(7, "http://a/ü?q=%20 x\ny", long), (3, None, long), (9, "u", long), (1, "u", None), (2, "u", ""), (4, "u", "short"), (5, "u", "short"), (6, "u", "x" * 100), (8, "u", "x" * 100)]
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    archives = warc.write_archives(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int"), folder)
    chunks = warc.read_archives(spark, archives, folder, chunk_bytes=1000).collect()
    full = {i: (t or "").encode() for i, _, t in pages}
    page = lambda name: warc.page_id(F.col(name)).alias(name)
    got = {r[0]: tuple(r) for r in warc.payloads(spark.createDataFrame(chunks, warc._SCHEMA)).select(page("record_id"), "bytes", "digest", "record_type", page("refers_to")).collect()}
    first = {7: 3, 9: 3, 8: 6}
    assert got == {i: (i, len(b), hashlib.sha256(b).hexdigest(), "revisit" if i in first else "response", first.get(i)) for i, b in full.items()}
    for i in full:
        rows = sorted((r for r in chunks if r.record_id == f"<urn:page:{i}>"), key=lambda r: r.chunk)
        if i not in first:
            assert b"".join(r.data for r in rows) == full[i] and all(len(r.data) <= 1000 for r in rows)
            assert [r.digest for r in rows] == [hashlib.sha256(full[i][:r.bytes]).hexdigest() for r in rows]
    files = [r.path for r in archives.collect()]
    assert sum(gzip.open(f).read().count(b"WARC-Record-ID") for f in files) == len(pages)


def test_empty_table(spark):
    folder = "file://" + tempfile.mkdtemp(prefix="warc-")
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.payloads(warc.read_archives(spark, warc.write_archives(none, folder), folder)).count() == 0


def _record(kind: str, name: str, block: bytes, *fields: str) -> bytes:
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", *fields, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def test_archives_of_a_crawler(spark, tmp_path):
    """The archive is made up: records of all types, a folded field, and a revisit without the name of its response."""
    page, http = b"<p>1\r\n\r\n2</p>" * 50, "Content-Type: application/http; msgtype=response"
    digest = "WARC-Payload-Digest: sha1:MADEUPDIGEST"
    records = [
        _record("warcinfo", "w", b"software: none\r\n", "Content-Type: application/warc-fields"),
        _record("request", "q", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        _record("response", "a", b"HTTP/1.1 200 OK\r\nX: " + b"y" * 300 + b"\r\n\r\n" + page, http, "WARC-Target-URI: http://a/", digest),
        _record("response", "b", b"HTTP/1.1 204 No Content\r\n\r\n", http),
        _record("revisit", "c", b"HTTP/1.1 200 OK\r\n\r\n", http, "WARC-Target-URI:", " http://c/", digest),
        _record("revisit", "d", b"", "WARC-Refers-To: <urn:uuid:elsewhere>", "WARC-Payload-Digest: sha1:OTHER"),
        _record("resource", "e", b"plain\n\ntext", "Content-Type: text/plain"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip.compress(r.replace(b"<urn:uuid:", b"<urn:uuid:gz-")) for r in records))
    paths = spark.createDataFrame([(str(tmp_path / "a.warc"),), (str(tmp_path / "b.warc.gz"),)], "path string")
    rows = warc.payloads(warc.read_archives(spark, paths, f"file://{tmp_path}", chunk_bytes=100)).collect()
    of = lambda data: (len(data), hashlib.sha256(data).hexdigest())
    want = {"a": ("response", "http://a/", *of(page)), "b": ("response", None, *of(b"")), "c": ("revisit", "http://c/", *of(page)),
            "d": ("revisit", None, None, None), "e": ("resource", None, *of(b"plain\n\ntext"))}
    got = {r.record_id[10:-1]: (r.record_type, r.url, r.bytes, r.digest) for r in rows}
    assert got == want | {f"gz-{k}": v for k, v in want.items()}
