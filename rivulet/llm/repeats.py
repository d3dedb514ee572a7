"""Removing passages that occur more than once in a corpus.

A window of ``window`` consecutive words that also starts anywhere else, in the
same document or another, is a repeat, and every word it covers goes. Windows
are judged on the texts as given.

The search uses fixed-block anchors. Each document is cut into non-overlapping
blocks of half a window, so that every window holds one whole block of its own
document. The blocks are the index; every rolling window of block length, of
every document, probes it. Where a block is met by a second rolling window, the
hit is extended to both sides: the full windows around the block are compared
with those around all other hits, and overlapping repeated windows add up to the
maximal exact repeat. Text that occurs once drops out at the block step.

A passage with many copies never forms pairs: a task sends each distinct probe
at most twice, and the comparison counts equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import hashing, packed

#: Bytes of a probe's hash that travel beside its bucket; a chance hit costs some extra comparisons, no more.
_PROBE_BYTES = 3


def _send_anchors(block: int, window: int, buckets: int):
    """Per slice of texts: rolling block-length windows as probes, aligned ones as blocks."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for w in hashing.words(batch.column(1), hashing.SPACED):
                rolling = hashing.windows(w.hash, block)
                sizes = np.diff(w.first)
                row = w.row_of()[:len(rolling)]
                at = np.arange(len(rolling)) - w.first[row]
                whole = (at + block <= sizes[row]) & (sizes[row] >= window)
                rolling, row, at = rolling[whole], row[whole], at[whole]
                if not len(rolling):
                    continue
                own = np.flatnonzero(at % block == 0)
                probes, counts = np.unique(rolling, return_counts=True)
                probes = np.concatenate([probes, probes[counts > 1]])
                for keys, extra in ((probes, {}), (rolling[own], {"doc": ids[w.rows][row[own]], "at": at[own].astype(np.uint32)})):
                    name = "block" if extra else "probe"
                    sent = packed.deal(((keys >> np.uint64(24)) % np.uint64(buckets)).astype(np.int64), {name: keys} | extra, {name: _PROBE_BYTES})
                    yield pa.RecordBatch.from_pydict({c: sent[c] if c in sent.schema.names else pa.nulls(len(sent), pa.binary()) for c in ("bucket", "probe", "block", "doc", "at")})

    return send


def _meet(table: pa.Table) -> pa.Table:
    """The blocks that more than their own rolling window probes."""
    probes = np.sort(packed.gather(table["probe"], np.uint32, _PROBE_BYTES))
    shared = np.unique(probes[1:][probes[1:] == probes[:-1]])
    hit = np.isin(packed.gather(table["block"], np.uint32, _PROBE_BYTES), shared)
    return pa.table({"doc_id": packed.gather(table["doc"], np.int64)[hit], "at": packed.gather(table["at"], np.uint32)[hit].astype(np.int32)})


def _marks(w: hashing.Words, lists: pa.Array, length: int) -> np.ndarray:
    """Mark ``length`` words from each listed position on; lists hold word positions within their row."""
    steps = np.zeros(len(w.hash) + 1, np.int64)
    for row, listed in enumerate(lists):
        if listed.is_valid:
            at = np.asarray(listed.values)
            first, last = w.first[row], w.first[row + 1]
            np.add.at(steps, first + np.maximum(at, 0), 1)
            np.add.at(steps, np.minimum(first + at + length, last), -1)
    return np.cumsum(steps[:-1]) > 0


def _send_windows(block: int, window: int, buckets: int):
    """Full windows around the hit blocks, sent by hash."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for w in hashing.words(batch.column(1), hashing.SPACED):
                full = hashing.windows(w.hash, window)
                before = window - block  # a window starts at most so many words before a block that it holds
                near = _marks(w, pa.array([[x - before for x in at] for at in batch.column(2)[w.rows].to_pylist()], pa.list_(pa.int64())), before + 1)
                row = w.row_of()
                start = np.arange(len(row)) - w.first[row]
                take = np.flatnonzero(near & (start + window <= np.diff(w.first)[row]))
                if len(take):
                    keys = full[take]
                    yield packed.deal((hashing.mix(keys ^ np.uint64(window)) % np.uint64(buckets)).astype(np.int64),
                                      {"key": keys, "doc": ids[w.rows][row[take]], "start": start[take].astype(np.uint32)})

    return send


def _compare(homes: int):
    """Keep the windows whose hash occurs more than once, and send them back by document to ``homes`` buckets."""

    def compare(table: pa.Table) -> pa.Table:
        keys = packed.gather(table["key"], np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        same = keys[1:] == keys[:-1]
        order = order[np.append(same, False) | np.append(False, same)]
        order.sort()
        doc = packed.gather(table["doc"], np.int64)[order]
        start = packed.gather(table["start"], np.uint32)[order]
        home = (hashing.mix(doc.view(np.uint64)) % np.uint64(homes)).astype(np.int64)
        return pa.Table.from_batches([packed.deal(home, {"doc": doc, "start": start})])

    return compare


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document with its sorted repeated window starts."""
    doc, start = packed.gather(table["doc"], np.int64), packed.gather(table["start"], np.uint32)
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order].astype(np.int32)
    at = np.flatnonzero(np.diff(doc, prepend=doc[0] - 1)) if len(doc) else np.zeros(0, np.int64)
    return pa.table({"doc_id": doc[at], "starts": pa.ListArray.from_arrays(np.append(at, len(doc)).astype(np.int32), start)})


def _remove(window: int):
    """Join the words that no repeated window covers."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in hashing.words(batch.column(1), hashing.SPACED):
                gone = _marks(w, batch.column(2)[w.rows], window)
                kept = np.flatnonzero(~gone)
                row = w.row_of()
                sizes = w.end[kept] - w.start[kept] + 1
                ends = np.cumsum(sizes)
                text = w.data[np.minimum(np.arange(ends[-1] if len(ends) else 0) + np.repeat(w.start[kept] - ends + sizes, sizes), len(w.data) - 1)]
                text[ends - 1] = 0x20
                bounds = np.concatenate([[0], ends])[np.searchsorted(row[kept], np.arange(len(w.first)))]
                kept_words = np.bincount(row[kept], minlength=len(w.first) - 1)
                n = np.diff(w.first)
                # drop the space after each row's last word
                inside = np.ones(len(text), bool)
                inside[bounds[1:][kept_words > 0] - 1] = False
                offsets = bounds - np.concatenate([[0], np.cumsum(kept_words > 0)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0)[w.rows],
                    "n_words": pa.array(n.astype(np.int64)),
                    "n_removed": pa.array((n - kept_words).astype(np.int64)),
                    "kept_text": pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[inside])).cast(pa.string()),
                })

    return remove


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word covered by a ``window``-word sequence that starts more than once in ``docs``.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Returns ``doc_id, n_words, n_removed, kept_text``, one row per document,
    where ``kept_text`` joins the kept words by single spaces. Words lie between
    ASCII white space. A null or empty text has no words and stays empty; a text
    shorter than the window keeps all its words; copies of a whole text lose
    every copy's words.
    """
    spark = docs.sparkSession
    block, buckets, partitions = (window + 1) // 2, packed.bucket_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stated here, the filter that joins add for themselves is the same on both sides of the shared exchange.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    hits = (texts.mapInArrow(_send_anchors(block, window, buckets), "bucket int, probe binary, block binary, doc binary, at binary")
            .groupBy("bucket").applyInArrow(_meet, "doc_id long, at int")
            .groupBy("doc_id").agg(F.collect_list("at").alias("at")))
    # The texts are dealt out by document once; both joins below read that one exchange.
    by_doc = texts.repartition(partitions, "doc_id")
    starts = (by_doc.join(hits, "doc_id")
              .mapInArrow(_send_windows(block, window, buckets), "bucket int, key binary, doc binary, start binary")
              .groupBy("bucket").applyInArrow(_compare(partitions), "bucket int, doc binary, start binary")
              .groupBy("bucket").applyInArrow(_by_document, "doc_id long, starts array<int>"))
    return (by_doc.join(starts, "doc_id", "left")
            .mapInArrow(_remove(window), "doc_id long, n_words long, n_removed long, kept_text string"))
