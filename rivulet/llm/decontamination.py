"""Finding and removing benchmark passages in training documents.

Every run of ``window`` words of a benchmark item is put into a hash set that is
broadcast. Documents are scanned with rolling windows; a window whose hash is in
the set is checked against the item's words before it counts. A benchmark too
large for one broadcast is split into parts of a fixed size, each with a scan of
its own, and the hits are joined by document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm import hashing
from rivulet.session import materialize

WINDOW = 13
#: Characters of benchmark text that one broadcast part holds.
PART_CHARS = 16_000_000

_SPANS = pa.list_(pa.struct([("word", pa.int32()), ("end_word", pa.int32()), ("byte", pa.int32()), ("end_byte", pa.int32())]))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _index(items: list[tuple[int | None, str]], window: int) -> dict[int, tuple[np.ndarray, dict[bytes, list[int]]]]:
    """By window size: a table of hash ends for a first test, and the items of each window's words."""
    sizes: dict[int, dict[bytes, set]] = {}
    for item, text in items:
        words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            sizes.setdefault(size, {}).setdefault(b" ".join(words[i:i + size]), set()).add(item)
    out = {}
    for size, found in sizes.items():
        first = np.zeros(1 << 22, bool)
        for w in hashing.words(pa.array([k.decode("utf-8", "surrogatepass") for k in found]), hashing.ALNUM_LOWER):
            first[(hashing.windows(w.hash, size)[w.first[:-1]] & np.uint64(len(first) - 1)).astype(np.int64)] = True
        out[size] = first, {k: sorted(x for x in v if x is not None) for k, v in found.items()}
    return out


def _scan(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in hashing.words(batch.column(1), hashing.ALNUM_LOWER):
                rows = len(w.first) - 1
                steps, items = np.zeros(len(w.hash) + 1, np.int64), [set() for _ in range(rows)]
                for size, (first, found) in shared.value.items():
                    hashes = hashing.windows(w.hash, size)
                    maybe = np.flatnonzero(first[(hashes & np.uint64(len(first) - 1)).astype(np.int64)])
                    row = np.searchsorted(w.first, maybe, "right") - 1
                    within = maybe + size <= w.first[row + 1]
                    for i, r in zip(maybe[within].tolist(), row[within].tolist()):
                        words = b" ".join(w.data[a:b].tobytes() for a, b in zip(w.start[i:i + size].tolist(), w.end[i:i + size].tolist())).lower()
                        if words in found:
                            items[r].update(found[words])
                            steps[i] += 1
                            steps[i + size] -= 1
                hit = np.cumsum(steps[:-1]) > 0
                begins = np.flatnonzero(hit & ~np.append(False, hit)[:-1])
                ends = np.flatnonzero(hit & ~np.append(hit, False)[1:]) + 1
                spans = [[] for _ in range(rows)]
                for a, b in zip(begins.tolist(), ends.tolist()):
                    while a < b:  # hits of neighbouring rows can touch
                        r = int(np.searchsorted(w.first, a, "right")) - 1
                        stop = min(b, int(w.first[r + 1]))
                        at, base = int(w.first[r]), int(w.offsets[r])
                        spans[r].append({"word": a - at, "end_word": stop - at, "byte": int(w.start[a]) - base, "end_byte": int(w.end[stop - 1]) - base})
                        a = stop
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0)[w.rows], "n_words": np.diff(w.first).astype(np.int64),
                    "spans": pa.array(spans, _SPANS), "items": pa.array([sorted(x) for x in items], pa.list_(pa.int64())),
                })

    return scan


def _covered(spans: str) -> Column:
    """Number of words in the union of spans."""
    zero = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), zero, lambda a, x: F.struct(
        F.greatest(a.reach, x.end_word).alias("reach"), (a.n + F.greatest(F.lit(0), x.end_word - F.greatest(a.reach, x.word))).alias("n"))).n


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the benchmark passages in every document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Words are runs of ASCII letters and
    digits and of all other non-ASCII characters, with A-Z lower-cased. An item
    of fewer than ``window`` words is one window. Returns one row per document:
    ``doc_id, n_words, n_hit`` (words inside any occurrence), ``items`` (the ids
    of the items found, each once), ``spans`` (hits by word and by UTF-8 byte)
    and ``contaminated``, true if hits make up a twentieth of the words or more.
    Texts that are null or have no words hit nothing. Items with equal ids count
    as one, and an item without an id marks words but is not listed.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = benchmark.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    parts, scans = -(-size // PART_CHARS) or 1, []
    rows = docs
    if parts > 1:  # several scans are put together by row, since ids may repeat
        numbered = materialize(docs.withColumn("row", F.monotonically_increasing_id()))
        rows = numbered.select(F.col("row").alias("doc_id"), "text")
    for part in range(parts):
        items = [tuple(r) for r in benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]
        shared = spark.sparkContext.broadcast(_index(items, window))
        scans.append(rows.mapInArrow(_scan(shared), "doc_id long, n_words long, spans array<struct<word:int, end_word:int, byte:int, end_byte:int>>, items array<long>"))
    found = reduce(DataFrame.union, scans)
    if parts > 1:
        found = found.groupBy(F.col("doc_id").alias("row")).agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
        found = numbered.select("row", "doc_id").join(found, "row")
    found = found.withColumn("n_hit", _covered("spans"))
    return found.select("doc_id", "n_words", "n_hit", "items", "spans", ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop contaminated documents; all others keep every column. ``doc_id`` must be unique and not null."""
    bad = find_contamination(docs, benchmark, window).where("contaminated").select(F.col("doc_id").alias("_bad"))
    return docs.join(bad, docs["doc_id"] == bad["_bad"], "left_anti")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut the benchmark passages out of all texts and keep every document and column."""
    found = find_contamination(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("_hit_id"), F.array_sort("spans").alias("_hit_spans"))
    whole = F.col("text").cast("binary")
    state = F.aggregate("_hit_spans", F.struct(F.lit(0).alias("at"), F.lit(b"").alias("kept")), lambda a, x: F.struct(
        F.greatest(a.at, x.end_byte).alias("at"), F.concat(a.kept, F.substring(whole, a.at + 1, F.greatest(F.lit(0), x.byte - a.at))).alias("kept")))
    kept = F.concat(state.kept, F.substring(whole, state.at + 1, F.octet_length("text"))).cast("string")
    text = F.when(F.col("_hit_id").isNull(), F.col("text")).otherwise(kept)
    rows = docs.select("text", F.struct("*").alias("_doc")).join(found, F.col("_doc.doc_id") == F.col("_hit_id"), "left")
    return rows.select(*[(text if c.lower() == "text" else F.col("_doc")[c]).alias(c) for c in docs.columns])
