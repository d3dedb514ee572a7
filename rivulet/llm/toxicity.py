"""Scoring toxicity after undoing disguises, seen as a noisy channel.

Insults are disguised with look-alike characters (``1d10t``), spaces or marks
between letters and repeated letters. A disguised word is a lattice: each
character could stand for itself or for some letter, a mark also for nothing, and a run of letters for one or two. A Viterbi search picks the path
that is likeliest under a letter model learned from all documents. Words without
any sign of disguise are left as they are.

The restored text is scored by what labelled documents teach: words and word
beginnings that occur in toxic documents and hardly elsewhere form a lexicon,
and a logistic model weighs a text's worst words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import hashing, linear
from rivulet.session import materialize

#: Labelled documents of each class that the lexicon and the model are fitted on, at most.
SAMPLE = 10_000
#: Toxic documents that a lexicon entry must occur in, and entries kept, at most.
LEAST_DOCUMENTS, LEXICON = 3, 1 << 16
TOXIC = 0.7

#: Letters that a character can stand for in a disguised word.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gbi", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou"}
_MARKS = set("*.-_~^#%&=/\\'\"`:;,")
_KEEP_MARK_COST, _KEEP_COST, _SWAP_COST, _DOUBLE_COST = 1.0, 6.0, 1.0, 0.5

#: Four or more single characters with up to three spaces or marks between them.
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W\d_]|[0-9@$!|+(€])(?:[ .\-_*]{1,3}(?:[^\W\d_]|[0-9@$!|+(€])){3,}(?![^\W_])")
_GAPS = re.compile(r"[ .\-_*]+")
_RUN = re.compile(r"([^\W\d_])\1\1")
_OPENING, _CLOSING = set("@$!|+€"), set("!?.,;:)]\"'*&%#")
#: Words with anything but letters in them, apart from punctuation at their ends.
_MIXED = re.compile(r"(?<!\S)[^\w\s@$!|+€*]*+[^\W\d_]*+(?![!?.,;:)\]\"'*&%#]*+(?!\S))\S++")
_REPEATED = re.compile(r"(?<![^\W_])[^\W_]*([^\W\d_])\1\1[^\W_]*")


class Model(NamedTuple):
    """Letter costs, and the lexicon with the weights of its entries."""

    letters: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    score: linear.Logistic


_CODES = np.zeros(256, np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[192:] = 27  # the first byte of any other letter
_CODES[128:192] = -1


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(28**3, np.int64)
    for batch in batches:
        offsets, data = hashing.text_buffer(batch.column(0))
        for lo in range(int(offsets[0]), int(offsets[-1]), hashing.PIECE_BYTES):
            codes = _CODES[data[lo:min(lo + hashing.PIECE_BYTES, int(offsets[-1]))]]
            codes = codes[codes >= 0]
            total += np.bincount((codes[:-2] * 28 + codes[1:-1]) * 28 + codes[2:], minlength=28**3)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"at": at, "n": total[at]})


def letter_costs(docs: DataFrame) -> np.ndarray:
    """Cost, as minus log chance, of each letter after two others; zero stands for anything that ends a word."""
    counts = np.full(28**3, 0.1)
    for r in docs.select(F.col("text").cast("string")).mapInArrow(_letter_counts, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[r["at"]] += r["n"]
    counts = counts.reshape(28, 28, 28)
    single = counts.sum((0, 1)) / counts.sum()
    pair = (counts.sum(0) + 5 * single) / (counts.sum((0, 2)) + 5)[:, None]
    return -np.log((counts + 5 * pair) / (counts.sum(2, keepdims=True) + 5))


def _code(letter: str) -> int:
    low = letter.lower()
    return ord(low) - 96 if "a" <= low <= "z" else 27 if low.isalpha() else 0


def restore_word(word: str, costs: np.ndarray) -> str:
    """The likeliest plain word behind a possibly disguised one."""
    paths = {(0, 0): (0.0, None)}  # each with the letters so far, linked backwards
    for m in re.finditer(r"(.)\1*", word, re.DOTALL):
        char, run = m[1], len(m[0])
        if char.isalpha():
            options = [(char * run, 0.0)] if run < 3 else [(char, 0.0), (char * 2, _DOUBLE_COST)]
        else:
            options = [(x * min(run, k), _SWAP_COST) for x in LOOK_ALIKES.get(char, "") for k in (1, 2) if k <= run]
            options += [*([("", 0.0), (char * run, _KEEP_MARK_COST)] if char in _MARKS else [(char * run, _KEEP_COST)])]
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (cost, text) in paths.items():
            for letters, extra in options:
                x, y, total = a, b, cost + extra
                if len(letters) > 3:  # in a long run every letter after the third costs the same
                    z = _code(letters[0])
                    total += (len(letters) - 3) * costs[z, z, z]
                for letter in letters[:3]:
                    z = _code(letter)
                    total += costs[x, y, z]
                    x, y = y, z
                if total < after.get((x, y), (math.inf,))[0]:
                    after[x, y] = total, (text, letters)
        paths = after
    text, parts = min(((cost + costs[a, b, 0], text) for (a, b), (cost, text) in paths.items()), key=lambda x: x[0])[1], []
    while text:
        text, letters = text
        parts.append(letters)
    return "".join(reversed(parts))


def _core(word: str) -> str:
    """A word without the marks before it and the punctuation, or three and more equal marks, after it."""
    start, end = 0, len(word)
    while start < end and not (word[start].isalnum() or word[start] == "_" or word[start] in _OPENING):
        start += 1
    while start < end:
        last, run = word[end - 1], 1
        if last not in _CLOSING:
            if last.isalnum() or last == "_":
                break
            while run < end - start and word[end - 1 - run] == last:
                run += 1
            if run < 3:
                break
        end -= run
    return word[start:end]


def _spaced(match: re.Match, word: callable) -> str:
    """The word behind spaced-out characters; numbers and signs with fewer than two letters among them stay."""
    joined = _GAPS.sub("", match[0])
    return word(joined) if sum(map(str.isalpha, joined)) > 1 else match[0]


def restore(text: str | None, word: callable) -> str:
    """Undo disguises in a text; ``word`` restores one word."""
    if not text:
        return ""
    text = _SPACED.sub(lambda m: _spaced(m, word), text)

    def plain(m: re.Match) -> str:
        core = _core(m[0])
        if core.isalpha() and not _RUN.search(core) or len(core) < 3 or not any(c.isalpha() for c in core) or sum(c.isalpha() or c in LOOK_ALIKES or c in _MARKS for c in core) < len(core):
            return m[0]
        return m[0].replace(core, word(core), 1)

    return _REPEATED.sub(plain, _MIXED.sub(plain, text))


def _restorer(costs: np.ndarray):
    short = lru_cache(1 << 16)(lambda word: restore_word(word, costs))
    return lambda word: short(word) if len(word) <= 64 else restore_word(word, costs)


def _entries(w: hashing.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word, and of its beginnings of four to seven bytes; and their words."""
    keys, at = [w.hash], [np.arange(len(w.hash))]
    for size in (4, 5, 6, 7):
        longer = np.flatnonzero(w.end - w.start > size)
        if len(longer):
            codes = hashing.ALNUM_LOWER.codes
            value = np.full(len(longer), size, np.uint64)
            for k in range(size):
                value = hashing.mix(value ^ codes[w.data[w.start[longer] + k]])
            keys.append(value)
            at.append(longer)
    return np.concatenate(keys), np.concatenate(at)


def _restored(column: pa.Array, word: callable) -> pa.Array:
    """The texts with disguises undone."""
    return pa.array((restore(t.as_py(), word) for t in column), pa.large_string(), size=len(column))


def _worst(w: hashing.Words, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Features of each row: its highest word weights, and how many words are in the lexicon."""
    rows, each = len(w.first) - 1, np.zeros(len(w.hash))
    if len(keys) and len(w.hash):
        found, at = _entries(w)
        place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        hit = keys[place] == found
        np.maximum.at(each, at[hit], weights[place[hit]])
    marked = np.flatnonzero(each > 0)
    row = w.row_of()[marked]
    order = np.lexsort((-each[marked], row))
    row, value = row[order], each[marked][order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    out = np.zeros((rows, 5))
    for k in range(3):
        out[row[rank == k], k] = value[rank == k]
    out[:, 3] = np.log1p(np.bincount(row, minlength=rows))
    out[:, 4] = np.log1p(np.bincount(row, value, rows))
    return out


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn letters from all ``docs`` and toxicity from at most ``sample`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic``; other values than 0 and 1 are
    ignored. Half of the sample, by a hash of the id, makes the lexicon, and the
    other half fits the weights that its entries get in a text.
    """
    spark = docs.sparkSession
    costs = letter_costs(docs)
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    chosen = materialize(chosen[0].union(chosen[1]))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    shared = spark.sparkContext.broadcast(costs)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = _restorer(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"text": _restored(batch.column(0), word).cast(pa.string()), "toxic": batch.column(1), "half": batch.column(2)})

    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")
    texts = materialize(texts.select("text", "toxic", half.alias("half")).distinct().mapInArrow(clean, "text string, toxic int, half int"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1))
            for w in hashing.words(batch.column(0), hashing.ALNUM_LOWER):
                found, at = _entries(w)
                row = w.row_of()[at]
                order = np.lexsort((row, found))
                found, row = found[order], row[order]
                once = np.append(True, (found[1:] != found[:-1]) | (row[1:] != row[:-1]))[:len(found)]
                keys, back = np.unique(found[once], return_inverse=True)
                bad = toxic[w.rows][row[once]]
                yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "toxic": np.bincount(back, bad, len(keys)).astype(np.int64), "n": np.bincount(back, minlength=len(keys))})

    sizes = {r["toxic"]: r["n"] for r in texts.where("half = 0").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(1, 0) + 1.0, sizes.get(0, 0) + 1.0
    weight = F.log((F.col("toxic") + 0.1) / bad) - F.log((F.col("n") - F.col("toxic") + 0.5) / good)
    entries = (texts.where("half = 0").select("text", "toxic").mapInArrow(count, "key long, toxic long, n long").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
               .where(F.col("toxic") >= LEAST_DOCUMENTS).withColumn("weight", weight).where("weight > 1.5").orderBy(F.desc("weight"), "key").limit(LEXICON).toPandas())
    keys = entries["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, weights = keys[order], entries["weight"].to_numpy(float)[order]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in hashing.words(batch.column(0), hashing.ALNUM_LOWER):
                yield pa.RecordBatch.from_pydict({"x": pa.array(list(_worst(w, keys, weights)), pa.list_(pa.float64())), "toxic": batch.column(1)[w.rows]})

    rows = texts.where("half = 1").select("text", "toxic").mapInArrow(features, "x array<double>, toxic int").toPandas()
    return Model(costs, keys, weights, linear.fit(np.array(rows["x"].tolist(), float).reshape(-1, 5), rows["toxic"].to_numpy(float)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every document's whole text: ``doc_id, score`` (0 to 1) and ``toxic``, true from ``TOXIC`` on.

    Only ``doc_id`` and ``text`` are read. Null and empty texts get the score of
    a text without any suspect word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = shared.value
        word = _restorer(m.letters)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                for w in hashing.words(_restored(part.column(1), word), hashing.ALNUM_LOWER):
                    p = 1 / (1 + np.exp(-m.score.logit(_worst(w, m.keys, m.weights))))
                    yield pa.RecordBatch.from_pydict({"doc_id": part.column(0)[w.rows], "score": p, "toxic": p >= TOXIC})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double, toxic boolean")
