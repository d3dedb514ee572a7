"""Ranking all documents of a corpus for a set of query texts by the words they share.

Queries are few and documents many, so the queries travel: their terms are broadcast
in parts of bounded size, and every task ranks its own documents. It works term at a
time. A query's terms come rarest first; each adds to the score, its accumulator, of
the documents that hold it. Once the terms still to come cannot lift a new document
over the score that already stands at place ``k``, no more accumulators are made, and
the ones there are go on to their exact scores. A task keeps only its best ``k`` for
each query, and carries their scores on as the mark that later documents must reach.

Scores are whole numbers, so they do not depend on the order of documents or terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm import hashing

#: Characters of query text that one broadcast part holds, about.
PART_CHARS = 8_000_000
#: How much a document's length counts against it, in hundredths.
LENGTH_SHARE = 75
_SLICE_BYTES = 16 << 20


class Query(NamedTuple):
    """A query's terms as places in the part's term list, and how often it holds each."""

    number: int
    terms: np.ndarray
    times: np.ndarray


class Part(NamedTuple):
    """Some queries, and the sorted hashes and weights of all their terms."""

    queries: list[Query]
    terms: np.ndarray
    weights: np.ndarray
    documents: int
    corpus_terms: int


def _split(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each text's place, distinct term hashes and their numbers."""
    for w in hashing.words(texts, hashing.ALNUM_LOWER):
        for row in range(len(w.first) - 1):
            yield w.rows.start + row, *np.unique(w.hash[w.first[row]:w.first[row + 1]], return_counts=True)


def _postings(w: hashing.Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the listed terms occur: term, row and count, sorted by term and row."""
    rows = len(w.first) - 1
    if not len(terms) or not len(w.hash):
        return (np.zeros(0, np.int64),) * 3
    at = np.minimum(np.searchsorted(terms, w.hash), len(terms) - 1)
    hit = terms[at] == w.hash
    pairs, counts = np.unique(at[hit] * rows + w.row_of()[hit], return_counts=True)
    return pairs // rows, pairs % rows, counts


def _count(shared):
    """Per task: its documents with terms, all their terms, and in how many documents each query term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        found, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for w in hashing.words(batch.column(0), hashing.ALNUM_LOWER, _SLICE_BYTES):
                found += np.bincount(_postings(w, terms)[0], minlength=len(terms))
                documents += int((np.diff(w.first) > 0).sum())
                total += len(w.hash)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": np.append(at, [-1, -2]), "n": np.append(found[at], [documents, total])})

    return count


def _search(query: Query, starts: np.ndarray, rows: np.ndarray, gains: np.ndarray, bounds: np.ndarray, n: int, k: int, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that could be among the best ``k``, with exact scores. Only scores from ``mark`` on matter."""
    order = np.argsort(np.diff(starts)[query.terms], kind="stable")
    terms, times = query.terms[order], query.times[order]
    left = np.append(np.cumsum((bounds[terms] * times)[::-1])[::-1], 0)
    scores, opened, growing = np.zeros(n, np.int64), np.zeros(n, bool), True
    for i, (term, repeats) in enumerate(zip(terms.tolist(), times.tolist())):
        row, gain = rows[starts[term]:starts[term + 1]], gains[starts[term]:starts[term + 1]]
        if growing and left[i] < mark:
            growing = False
        if growing:
            opened[row] = True
        else:
            inside = opened[row]
            row, gain = row[inside], gain[inside]
        scores[row] += gain * repeats
        if growing and n > k and left[i + 1] <= scores.max():
            mark = max(mark, int(np.partition(scores, n - k)[n - k]))
    found = np.flatnonzero(opened & (scores > 0) & (scores >= mark))
    return found, scores[found]


def _rank(shared, k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: Part = shared.value
        best = {q.number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in part.queries}
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for w in hashing.words(batch.column(1), hashing.ALNUM_LOWER, _SLICE_BYTES):
                term, row, tf = _postings(w, part.terms)
                if not len(term):
                    continue
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * np.diff(w.first).astype(np.int64) * part.documents // part.corpus_terms
                gain = part.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))
                starts = np.searchsorted(term, np.arange(len(part.terms) + 1))
                bounds = np.zeros(len(part.terms), np.int64)
                np.maximum.at(bounds, term, gain)
                for query in part.queries:
                    doc, score = best[query.number]
                    found, scores = _search(query, starts, row, gain, bounds, len(w.first) - 1, k, int(score[-1]) if len(score) == k else 1)
                    if len(found):
                        doc, score = np.append(doc, ids[w.rows][found]), np.append(score, scores)
                        top = np.lexsort((doc, -score))[:k]
                        best[query.number] = doc[top], score[top]
        for number, (doc, score) in best.items():
            yield pa.RecordBatch.from_pydict({"query": np.full(len(doc), number), "doc_id": doc, "score": score})

    return rank


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rank all documents for every query and return the ``k`` best: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``;
    other columns are ignored. Terms are runs of ASCII letters and digits and of all
    other non-ASCII characters, with A-Z lower-cased. A term counts for more the
    fewer documents hold it, less and less for each repeat in a document, and less
    in a long document; repeats in the query count in full. Equal scores go by the
    smaller ``doc_id``. Documents that share no term with a query are not ranked for
    it, so null and empty texts appear nowhere, on either side. Equal query texts
    are ranked once and listed under each of their ids; a repeated query row counts
    once. Document rows without an id are left out; a repeated document row is a
    document of its own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    queries = queries.select(F.col("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    texts = queries.select(F.xxhash64("text").alias("query"), "text").distinct()
    size = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    parts, ranked = -(-size // PART_CHARS) or 1, []
    for number in range(parts):
        block = texts.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == number).toArrow()
        split = [(block["query"][at].as_py(), hashes, times) for at, hashes, times in _split(block["text"].combine_chunks())]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *[hashes for _, hashes, _ in split]]))
        counts = {r["term"]: r["n"] for r in docs.select("text").mapInArrow(_count(spark.sparkContext.broadcast(terms)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        documents, corpus_terms = counts.get(-1, 0), counts.get(-2, 0)
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(terms))]
        part = Part([Query(q, np.searchsorted(terms, hashes), times) for q, hashes, times in split], terms, np.array(weights, np.int64), documents, max(corpus_terms, 1))
        ranked.append(docs.mapInArrow(_rank(spark.sparkContext.broadcast(part), k), "query long, doc_id long, score long"))
    best = reduce(DataFrame.union, ranked).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    return queries.select("item_id", F.xxhash64("text").alias("query")).join(best, "query").select("item_id", "rank", "doc_id", "score")
