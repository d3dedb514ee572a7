"""Rules on the shape of a text, judged for each document and for each host as a whole.

Every document is measured once. How many of a host's documents break a rule is
then summed by host. Hosts with few documents say little about themselves, so each
rate is drawn towards the rate of all hosts by a beta prior, whose strength comes
from how much hosts really differ (empirical Bayes). A host that breaks a rule
nearly always is rejected, and with it all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm import hashing
from rivulet.session import materialize

#: A document needs so many words, and may have so large a share of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: A host is rejected if this share of its documents, after shrinkage, breaks one rule.
HOST_LIMIT = 0.8
#: Parts that a host's documents are dealt into for the join with its verdict.
_SALTS = 32

_WHITE = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated_words(w: hashing.Words, size: int = 3) -> np.ndarray:
    """Words of each row that lie in a window of ``size`` words found twice or more in that row."""
    found = hashing.windows(w.hash, size)
    whole = hashing.whole_windows(w.first, size, len(found))
    row = w.row_of()
    keys = hashing.mix(found[whole] ^ hashing.mix(row[whole].astype(np.uint64) + np.uint64(1)))
    _, back, times = np.unique(keys, return_inverse=True, return_counts=True)
    steps = np.zeros(len(w.hash) + size, np.int64)
    again = whole[times[back] > 1]
    steps[again] += 1
    steps[again + size] -= 1
    return np.bincount(row, np.cumsum(steps)[:len(row)] > 0, len(w.first) - 1).astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in hashing.words(batch.column(2), hashing.SPACED):
            texts = [w.data[a:b].tobytes() for a, b in zip(w.offsets[:-1], w.offsets[1:])]
            lines = [[line for line in text.split(b"\n") if line.strip(_WHITE)] for text in texts]
            columns = [np.diff(w.first).astype(np.int64),
                       [len(text.translate(None, _WHITE + _CONTINUATION)) for text in texts],
                       [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
                       [len(x) for x in lines], [len(x) - len(set(x)) for x in lines], _repeated_words(w)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[w.rows], "host": batch.column(1)[w.rows],
                                              **{name: pa.array(x, pa.int64()) for name, x in zip(_MEASURES, columns)}})


def _broken() -> dict[str, Column]:
    """Whether a document breaks each rule."""
    n = F.col("n_words")
    return {
        "few_words": n < LEAST_WORDS,
        "repetition": F.col("n_repeat_words") > MOST_REPEATED * n,
        "symbols": F.col("n_symbols") > 0.1 * n,
        "lines": F.col("n_dup_lines") > 0.3 * F.col("n_lines"),
        "tiny_words": F.col("word_chars") < 2 * n,
    }


def host_rates(measured: DataFrame) -> DataFrame:
    """Per ``host``, the shrunken share of its documents that breaks each rule."""
    rules = _broken()
    hosts = materialize(measured.groupBy("host").agg(F.count("*").alias("n"), *[F.count_if(x).alias(name) for name, x in rules.items()]))
    sums = [F.sum(name).alias(name) for name in rules] + [F.sum(F.col(name) * F.col(name) / F.col("n")).alias(f"{name}_squares") for name in rules]
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"), *sums).first()

    def rate(name: str) -> Column:
        n, broken = total["n"] or 0, total[name] or 0
        mean = (broken + 0.5) / (n + 1)
        within = mean * (1 - mean)
        room = n - total["squares"] / n if n else 0.0
        between = (total[f"{name}_squares"] - broken * broken / n - within * (total["hosts"] - 1)) / room if room > 0 else 0.0
        strength = min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6
        return ((F.col(name) + strength * mean) / (F.col("n") + strength)).alias(name)

    return hosts.select("host", *[rate(name) for name in rules])


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure and judge every document, by itself and by its host.

    Takes ``doc_id``, ``text`` and the column ``host`` that names where a document
    comes from; other columns are ignored. Returns one row for each row of
    ``docs``: ``doc_id``; ``n_words`` (between ASCII white space), ``word_chars``
    (their characters), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words``;
    ``base_failed`` (too few words or too much repetition); ``host_failed`` (the
    host breaks a rule nearly always) and ``kept``, true if neither holds. A null
    text counts as empty and fails. Documents without a host are a host of their own.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("host"),
                        F.col("text").cast("string").alias("text"))
    measured = materialize(named.mapInArrow(_measure, "doc_id long, host string, " + ", ".join(f"{x} long" for x in _MEASURES)))
    rejected = host_rates(measured).where(F.greatest(*_broken()) > HOST_LIMIT)
    salted = rejected.select("host", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"), F.lit(True).alias("host_failed"))
    rules = _broken()
    found = measured.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)).cast("int")).join(salted, ["host", "salt"], "left")
    return found.withColumn("base_failed", rules["few_words"] | rules["repetition"]).withColumn("host_failed", F.coalesce("host_failed", F.lit(False))).select(
        "doc_id", *_MEASURES, "base_failed", "host_failed", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """Drop the documents that :func:`judge` rejects; all others keep every column. ``doc_id`` must be unique and not null."""
    dropped = judge(docs, host).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
