"""Judging document quality by its text and by the site it comes from.

A logistic model over the shape of a text (capitals, symbols, repeated words and
lines) gives each document its evidence. Sites add a prior of their own: the
mean judgement of all documents of a host is drawn towards the mean of all
hosts, and that of each section of a host towards the host's, the more so the
fewer documents it has. How strongly is estimated from how much groups really
differ (empirical Bayes), so hosts that are all alike have no say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm import hashing, linear
from rivulet.session import materialize

#: Labelled documents that the text model is fitted on, at most.
SAMPLE = 20_000
#: Documents less likely to be good than this are rejected.
LEAST_QUALITY = 0.5

_UPPER, _LETTER, _DIGIT, _SYMBOL, _LINE = range(5)
_CLASSES = np.zeros((256, 5), np.int64)
_CLASSES[65:91, _UPPER] = _CLASSES[65:91, _LETTER] = _CLASSES[97:123, _LETTER] = _CLASSES[192:, _LETTER] = 1
_CLASSES[48:58, _DIGIT] = _CLASSES[10, _LINE] = 1
_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-"], _SYMBOL] = 1
FEATURES = 9


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def _shape(w: hashing.Words) -> np.ndarray:
    """Features of each row of a slice."""
    rows = len(w.first) - 1
    base = w.offsets - w.offsets[0]
    text = w.data[w.offsets[0]:w.offsets[-1]]
    chars = np.column_stack([_sums(_CLASSES[:, k].astype(np.int8)[text], base) for k in range(5)]).astype(float)
    n = np.diff(w.first)
    row = w.row_of()
    again = np.append(False, (w.hash[1:] == w.hash[:-1]) & (row[1:] == row[:-1])) if len(w.hash) else np.zeros(0, bool)
    pairs = np.unique(hashing.mix(w.hash ^ hashing.mix(row.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    distinct = np.bincount(row[pairs], minlength=rows)
    # lines, by the words they hold
    cut = np.cumsum(np.concatenate([[0], (text == 10)]))[w.start - w.offsets[0]] if len(w.hash) else np.zeros(0, np.int64)
    begins = np.flatnonzero(np.append(True, (cut[1:] != cut[:-1]) | (row[1:] != row[:-1]))) if len(w.hash) else np.zeros(0, np.int64)
    lines = hashing.mix(np.add.reduceat(hashing.mix(w.hash + np.arange(len(w.hash), dtype=np.uint64) - np.repeat(begins, np.diff([*begins, len(w.hash)])).astype(np.uint64)), begins)) if len(begins) else np.zeros(0, np.uint64)
    owner = row[begins]
    fresh = np.unique(hashing.mix(lines ^ hashing.mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    n_lines = np.bincount(owner, minlength=rows)
    some, letters = np.maximum(n, 1), np.maximum(chars[:, _LETTER], 1)
    return np.column_stack([
        chars[:, _UPPER] / letters, chars[:, _SYMBOL] / some, np.sqrt(chars[:, _SYMBOL] / some), chars[:, _DIGIT] / letters,
        _sums(again, w.first) / some, np.log(distinct + 1.0) / np.log(n + 2.0), 1 - np.bincount(owner[fresh], minlength=rows) / np.maximum(n_lines, 1),
        np.log(chars[:, _LETTER] + 1) - np.log(n + 1.0), np.log(n + 1.0),
    ])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in hashing.words(batch.column(1), hashing.SPACED):
            x = _shape(w)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[w.rows], "x": pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64()))})


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> linear.Logistic:
    """Fit the text model on at most ``sample`` documents with a ``quality`` label of 0 or 1, chosen by a hash of their id."""
    chosen = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = _texts(docs).join(chosen.select("doc_id"), "doc_id", "left_semi").mapInArrow(_features, "doc_id long, x array<double>").join(chosen, "doc_id").toPandas()
    return linear.fit(np.array(rows["x"].tolist(), float).reshape(-1, FEATURES), rows["quality"].to_numpy(float))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrink(prior: Column, strength: float) -> Column:
    """A group's mean drawn towards its prior, which counts as ``strength`` documents."""
    return (F.col("good") + strength * prior) / (F.col("n") + strength)


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior is worth: the ratio of spread within groups to spread between them."""
    within = prior * (1 - prior)
    off = F.col("good") / F.col("n") - prior
    total, spread, noise, inside = groups.agg(F.sum("n"), F.sum(off * off * F.col("n")), F.sum(within), F.sum(within * F.col("n"))).first()
    between = max((spread - noise) / total, 1e-9) if total else 1.0
    return float(min(max(inside / total / between, 1.0), 1e6)) if total else 1.0


def judge(docs: DataFrame, model: linear.Logistic, host: str = "source", section: str = "lang") -> DataFrame:
    """Judge every document by its text and by its site.

    Takes ``doc_id``, ``text`` and two columns that name a document's host and
    the section within it. Returns one row per document: ``doc_id, evidence``
    (log odds from the text alone), ``host_prior`` and ``section_prior`` (shares
    of good documents), ``quality`` (chance to be good) and ``keep``. Nulls in
    the site columns are a site of their own. A null or empty text is rejected:
    it holds nothing to learn from.
    """

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in hashing.words(batch.column(1), hashing.SPACED):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[w.rows], "host": batch.column(2)[w.rows], "section": batch.column(3)[w.rows],
                                                  "evidence": model.logit(_shape(w)), "empty": np.diff(w.first) == 0})

    named = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("host"), F.coalesce(F.concat(F.lit("="), F.col(section).cast("string")), F.lit("")).alias("section"))
    found = materialize(named.mapInArrow(evidence, "doc_id long, host string, section string, evidence double, empty boolean"))

    good = 1 / (1 + F.exp(-F.col("evidence")))
    sections = materialize(found.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum(good).alias("good")))
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, total = hosts.agg(F.sum("n"), F.sum("good")).first()
    overall = F.lit(float((total or 0) + 0.5) / ((n or 0) + 1))
    hosts = hosts.select("host", _shrink(overall, _strength(hosts, overall)).alias("host_prior"))
    sections = sections.join(hosts, "host")
    sections = sections.select("host", "section", "host_prior", _shrink(F.col("host_prior"), _strength(sections, F.col("host_prior"))).alias("section_prior"))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("section_prior")) - _logit(overall))))
    return found.join(sections, ["host", "section"]).select(
        "doc_id", "evidence", "host_prior", "section_prior", F.when(F.col("empty"), 0.0).otherwise(quality).alias("quality")
    ).withColumn("keep", F.col("quality") >= LEAST_QUALITY)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that :func:`judge` rejects; all others keep every column."""
    rejected = judge(docs, fit(docs, labels)).where("not keep").select(F.col("doc_id").alias("_rejected"))
    return docs.join(rejected, docs["doc_id"] == rejected["_rejected"], "left_anti")
