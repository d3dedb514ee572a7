"""Scoring texts with a word-pair language model held in a log-frequency Bloom filter.

Counts of words and word pairs are gathered from all training texts. Pair counts are
rounded to levels, exact up to ten and then within a twentieth, and put into Bloom
filters: a pair of level ``k`` is inserted once for every level up to ``k``. A reader
probes levels upward until one is missing and so gets the rounded count back. The
filter is a table of segments that grows with the number of tokens. It is never
brought together in one place: texts send the pairs they look up to the segments.
Frequent words and pairs are broadcast besides, which saves most lookups and changes
no score.

After a word seen ``n`` times, the chance of the next is its share of what followed,
mixed with the add-one model of single words, which counts like ``prior`` further
occurrences. So the chances of all next words add up to one, but for the rounding of
counts. How much the prior counts comes from how many pairs were met only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import hashing, packed
from rivulet.session import materialize

#: Bits per filter entry that keep chance hits near one in ten thousand with twelve probes.
_BITS_PER_ENTRY = 20
_PROBES = 12
#: Words and pairs whose counts are broadcast, at most: the most frequent ones.
HOT_WORDS = 1 << 19
HOT_PAIRS = 1 << 20
#: Tokens for each filter segment, about; small corpora get a few smaller ones.
_SEGMENT_TOKENS, _LEAST_SEGMENTS = 1 << 20, 16
#: The least count of every level, and the count that stands for it.
_FLOORS = np.unique(np.concatenate([np.arange(1, 11), np.ceil(10 * 1.1 ** np.arange(1, 280)).astype(np.int64)]))
_COUNTS = np.concatenate([[0], np.where(_FLOORS < 10, _FLOORS, np.sqrt(_FLOORS * np.append(_FLOORS[1:] - 1.0, _FLOORS[-1])))])
_END = np.uint64(0x5EED0FE2D)  # the hash that stands for a text's end
_KEY = np.uint64((1 << 58) - 1)


class Model(NamedTuple):
    """Counts of hot words and pairs for the workers, and the table of filter segments for all pairs."""

    tokens: int
    types: int
    prior: float
    hot: np.ndarray
    hot_counts: np.ndarray
    hot_pairs: np.ndarray
    hot_pair_levels: np.ndarray
    segments: DataFrame | None
    buckets: int


def _level(count: np.ndarray) -> np.ndarray:
    """The level of each count: one for a single occurrence, zero for none."""
    return np.searchsorted(_FLOORS, count, "right")


def _tokens(w: hashing.Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each row, and the first token of each row."""
    first = w.first + np.arange(len(w.first))
    out = np.full(first[-1], _END, np.uint64)
    out[np.arange(len(w.hash)) + w.row_of()] = w.hash
    return out, first


def _pair_keys(tokens: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it; the first has none and gets zero."""
    return np.append(np.zeros(1, np.uint64), hashing.windows(tokens, 2))[:len(tokens)]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = [np.unique(_tokens(w)[0], return_counts=True) for w in hashing.words(batch.column(0), hashing.SPACED_LOWER)]
        if seen:
            keys, back = np.unique(np.concatenate([k for k, _ in seen]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([n for _, n in seen])).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"word": keys.view(np.int64), "n": counts})


def _find(hot: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Exact counts of the keys that are hot, else zero."""
    if not len(hot):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(hot, keys), len(hot) - 1)
    return np.where(hot[at] == keys, counts[at], 0)


def _send_pairs(buckets: int):
    """Counted pairs of each slice. The top bits of a key carry the count."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in hashing.words(batch.column(0), hashing.SPACED_LOWER):
                tokens, first = _tokens(w)
                pair = np.ones(len(tokens), bool)
                pair[first[:-1]] = False
                if not pair.any():
                    continue
                keys, n = np.unique(hashing.mix(_pair_keys(tokens)[pair]) & _KEY, return_counts=True)
                repeats = (n + 62) // 63  # six bits hold a count
                last = np.cumsum(repeats) - 1
                sent = np.full(last[-1] + 1, 63, np.uint64)
                sent[last] = n - 63 * (repeats - 1)
                keys = np.repeat(keys, repeats)
                yield packed.deal((keys % np.uint64(buckets)).astype(np.int64), {"pairs": keys | (sent << np.uint64(58))})

    return send


def _sum_pairs(most: int):
    """A bucket's pairs as a filter segment, the number of those met once, and the ``most`` frequent ones as they are."""

    def total_pairs(table: pa.Table) -> pa.Table:
        sent = packed.gather(table["pairs"], np.uint64)
        sent = sent[np.argsort(sent & _KEY)]
        keys = sent & _KEY
        at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        total = np.add.reduceat((sent >> np.uint64(58)).astype(np.int64), at)
        bits = _fill(keys[at], _level(total))
        top = keys[at][np.argsort(-total, kind="stable")[:most]]
        levels = _probe(np.frombuffer(bits, np.uint8), top)  # what a lookup would find, chance hits included
        return pa.table({"bucket": table["bucket"][:1], "bits": [bits], "once": pa.array([int((total == 1).sum())], pa.int64()),
                         "hot": [packed.pack(top)], "hot_levels": [packed.pack(levels)]})

    return total_pairs


def _spread(keys: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """Random bits that give a key its places at a level."""
    return hashing.mix(keys + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _place(spread: np.ndarray, probe: int, size: int) -> np.ndarray:
    """One of the bit positions within the key's segment."""
    step = (spread >> np.uint64(32)) | np.uint64(1)
    return (((spread & np.uint64(0xFFFFFFFF)) + np.uint64(probe) * step) % np.uint64(size)).astype(np.int64)


def _fill(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """A filter segment with room for every level of every key."""
    bits = np.zeros((int(levels.sum()) * _BITS_PER_ENTRY // 8 + 1) * 8, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        spread = _spread(keys[levels >= level], level)
        for probe in range(_PROBES):
            bits[_place(spread, probe, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _probe(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The level of each key by repeated membership probes, zero if the lowest one is missing."""
    found, active = np.zeros(len(keys), np.int64), np.arange(len(keys))
    for level in range(1, len(_FLOORS) + 1):
        spread = _spread(keys[active], level)
        for probe in range(_PROBES):  # most keys are out after one or two
            at = _place(spread, probe, len(bits) * 8)
            inside = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
            active, spread = active[inside], spread[inside]
        if not len(active):
            break
        found[active] = level
    return found


def _prior(words: list[tuple[int, int]], once: int) -> float:
    """The weight of single words with which as many pairs are expected to be new as were met once.

    ``words`` has the number of words of like frequency, and their occurrences.
    """
    low, high = 1e-3, 1e6
    for _ in range(60):
        middle = (low * high) ** 0.5
        new = sum(n * middle / (n / number + middle) for number, n in words)
        low, high = (middle, high) if new < once else (low, middle)
    return low


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """Count the words and pairs of the column ``text``; returns the model and the exact word counts.

    The counts are a table ``word, n`` with the word's hash. Every text adds one
    end token. Nulls count as empty texts. At most ``HOT_WORDS`` words and
    ``HOT_PAIRS`` pairs are gathered; everything else stays in tables.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col("text").cast("string").alias("text"))
    counts = materialize(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    size = F.floor(F.log2("n") * 2).cast("int")
    by_size = {r["size"]: (r["words"], r["n"]) for r in counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()}
    tokens, types = (sum(x[k] for x in by_size.values()) for k in (1, 0))
    least, room = 128, HOT_WORDS
    while least > 0 and (room := room - by_size.get(least - 1, (0, 0))[0]) >= 0:
        least -= 1
    top = counts.where(size >= least).toArrow()
    hot, hot_counts = np.asarray(top["word"]).view(np.uint64), np.asarray(top["n"])
    order = np.argsort(hot)

    buckets = max(tokens // _SEGMENT_TOKENS, _LEAST_SEGMENTS)
    pairs = materialize(texts.mapInArrow(_send_pairs(buckets), "bucket int, pairs binary").groupBy("bucket").applyInArrow(
        _sum_pairs(HOT_PAIRS // buckets), "bucket int, bits binary, once long, hot binary, hot_levels binary"))
    once = pairs.agg(F.sum("once")).first()[0] or 0
    top = pairs.select("hot", "hot_levels").toArrow()
    hot_pairs, hot_levels = packed.gather(top["hot"], np.uint64), packed.gather(top["hot_levels"], np.int64)
    by_key = np.argsort(hot_pairs)
    return Model(tokens, types, _prior(list(by_size.values()), once), hot[order], hot_counts[order], hot_pairs[by_key], hot_levels[by_key],
                 pairs.select("bucket", "bits"), buckets), counts


def _gain(level: np.ndarray, n: np.ndarray, m: Model) -> np.ndarray:
    """What a stored pair adds to the log chance that its second word, seen ``n`` times, has without it."""
    return np.log10(1 + _COUNTS[level] * (m.tokens + m.types + 1) / (m.prior * (n + 1)))


def _score(shared):
    """Per text: the terms of its hot words and pairs, and its other words with their numbers."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = shared.value
        for batch in batches:
            for w in hashing.words(batch.column(1), hashing.SPACED_LOWER, 2 << 20):
                tokens, first = _tokens(w)
                rows = len(first) - 1
                row = np.repeat(np.arange(rows), np.diff(first))
                distinct, back = np.unique(tokens, return_inverse=True)
                n = _find(m.hot, m.hot_counts, distinct)[back]
                gain = np.log10(m.prior / (n + m.prior))
                gain[first[1:] - 1] = 0  # nothing follows the end
                hot = n > 0
                level = _find(m.hot_pairs, m.hot_pair_levels, hashing.mix(_pair_keys(tokens)) & _KEY) * hot
                level[first[:-1]] = 0
                at = np.flatnonzero(level)
                gain[at] += _gain(level[at], n[at], m)
                # other words, once for each text that has them
                other = np.flatnonzero(~hot)
                pair, times = np.unique(row[other] * len(distinct) + back[other], return_counts=True)
                bounds = np.searchsorted(pair, np.arange(rows + 1) * len(distinct)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0)[w.rows],
                    "n_tokens": np.diff(first).astype(np.int64),
                    "hot_known": np.bincount(row, hot, rows).astype(np.int64),
                    "hot_score": np.bincount(row, np.log10(n + 1.0) * hot, rows),
                    "hot_gain": np.bincount(row, gain, rows),
                    "words": pa.ListArray.from_arrays(bounds, distinct[pair % len(distinct)].view(np.int64)),
                    "times": pa.ListArray.from_arrays(bounds, times.astype(np.int64)),
                })

    return score


def _send_lookups(shared):
    """The pairs of each text that are not hot, dealt out by filter segment. A hot word is sent as its place among them."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = shared.value
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for w in hashing.words(batch.column(1), hashing.SPACED_LOWER):
                tokens, first = _tokens(w)
                distinct, back = np.unique(tokens, return_inverse=True)
                hot = _find(m.hot, np.arange(1, len(m.hot) + 1), distinct)
                word = np.where(hot > 0, (hot - 1).astype(np.uint64), distinct)[back]
                hot = hot[back] > 0
                keys = hashing.mix(_pair_keys(tokens)) & _KEY
                ask = ~(hot & (_find(m.hot_pairs, m.hot_pair_levels, keys) > 0))
                ask[first[:-1]] = False
                ask = np.flatnonzero(ask)
                if len(ask):
                    doc = np.repeat(ids[w.rows], np.diff(first))[ask]
                    yield packed.deal((keys[ask] % np.uint64(m.buckets)).astype(np.int64), {"doc": doc, "first": word[ask - 1], "second": word[ask]})

    return send


def _look_up(shared):
    """Look pairs up in their segment: gains dealt out by text, and stored pairs whose second word is not hot, so that its count is yet to be found."""

    def look_up(table: pa.Table) -> pa.Table:
        m: Model = shared.value
        doc = packed.gather(table["doc"], np.int64)
        words = np.stack([packed.gather(table[x], np.uint64) for x in ("first", "second")], 1)
        bits = [x for x in table["bits"].to_pylist() if x]
        hot = words < len(m.hot)
        place = np.where(hot, words, 0).astype(np.int64)
        if len(m.hot):
            words = np.where(hot, m.hot[place], words)
        keys = hashing.mix(hashing.windows(words.reshape(-1), 2)[::2]) & _KEY
        level = _probe(np.frombuffer(bits[0], np.uint8), keys) if bits else np.zeros(len(doc), np.int64)
        known, rare = np.flatnonzero((level > 0) & hot[:, 1]), np.flatnonzero((level > 0) & ~hot[:, 1])
        ids, back = np.unique(doc[known], return_inverse=True)
        n = m.hot_counts[place[known, 1]] if len(m.hot) else np.zeros(0, np.int64)
        gains = packed.deal(ids % m.buckets, {"doc": ids, "gain": np.bincount(back, _gain(level[known], n, m), len(ids)).astype(float)})
        pairs = {"doc_id": doc[rare], "pair": _COUNTS[level[rare]], "word": words[rare, 1].view(np.int64)}
        return pa.concat_tables([pa.Table.from_batches([gains]), pa.table(pairs)], promote_options="default")

    return look_up


def _sum_gains(table: pa.Table) -> pa.Table:
    """Each text's gains from all segments."""
    ids, back = np.unique(packed.gather(table["doc"], np.int64), return_inverse=True)
    return pa.table({"doc_id": ids, "gain": np.bincount(back, packed.gather(table["gain"], np.float64), len(ids)).astype(float)})


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Score whole texts with the model and, exactly, with the add-one model of single words.

    Takes ``doc_id`` and ``text``. Returns one row per document: ``doc_id,
    n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``base_score`` and ``score``, both log10 probabilities. A null or empty text
    is its end token alone. ``doc_id`` must be unique: rows with the same id get the
    sum of their parts. Counts of words outside the broadcast ones come from joins
    with ``counts``, one row for each such word of a text and one for each stored
    pair that ends in such a word.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model._replace(segments=None))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = materialize(docs.mapInArrow(
        _score(shared), "doc_id long, n_tokens long, hot_known long, hot_score double, hot_gain double, words array<long>, times array<long>"))
    n, size, prior = F.col("n"), float(model.tokens + model.types + 1), F.lit(model.prior)
    # The end of a text has no next word to share its chance with; it is the only token that comes once in each text.
    follows = F.when(F.col("word") == F.lit(int(_END)), 0.0).otherwise(F.log10(prior / (n + prior)))
    rare = (parts.select("doc_id", F.explode(F.arrays_zip("words", "times")).alias("w")).select("doc_id", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
            .join(counts, "word").groupBy("doc_id").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(n + 1.0)).alias("terms"), F.sum(F.col("times") * follows).alias("shares")))

    asked = docs.mapInArrow(_send_lookups(shared), "bucket int, doc binary, first binary, second binary")
    found = materialize(asked.unionByName(model.segments, allowMissingColumns=True).groupBy("bucket").applyInArrow(
        _look_up(shared), "bucket int, doc binary, gain binary, doc_id long, pair double, word long"))
    gains = (found.where("pair is not null").join(counts, "word").select("doc_id", F.log10(1 + F.col("pair") * size / (prior * (n + 1))).alias("gain"))
             .union(found.where("doc is not null").select("bucket", "doc", "gain").groupBy("bucket").applyInArrow(_sum_gains, "doc_id long, gain double")).groupBy("doc_id").agg(F.sum("gain").alias("gain")))

    base = F.col("hot_score") + F.coalesce("terms", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(size))
    return parts.join(rare, "doc_id", "left").join(gains, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("hot_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        base.alias("base_score"), (base + F.col("hot_gain") + F.coalesce("shares", F.lit(0.0)) + F.coalesce("gain", F.lit(0.0))).alias("score"))


def score_held_out(docs: DataFrame, folds: int = 7, held: int = 2) -> DataFrame:
    """Learn from all documents but one fold, by a checksum of ``doc_id``, and score every document.

    Adds ``held_out`` and ``train_tokens`` to the columns of :func:`score`.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held
    model, counts = fit(docs.where(~held_out))
    return score(docs, model, counts).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
