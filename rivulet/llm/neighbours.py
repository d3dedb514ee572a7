"""Approximate nearest neighbours by learned partitions.

On a bounded sample of vectors the exact neighbour graph is built and cut into
equal parts so that few neighbours are separated. A small classifier then learns
to tell in which parts a vector's neighbours lie. It gives every vector of the
table its part, and sends every query to its most probable parts, where it is
compared exactly. How many parts are enough for the recall asked for is measured
on sample queries against exact search.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import materialize

#: Vectors that the partition is learned from, at most, and the number of parts.
SAMPLE, PARTS = 8192, 32
RECALL = 0.95
#: Vectors and queries that one task compares, at most.
_VECTORS, _QUERIES = 1 << 15, 1 << 13


class Router(NamedTuple):
    """A classifier with one hidden layer, and the probability that the probed parts must add up to."""

    scale: float
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    enough: float

    def chances(self, x: np.ndarray) -> np.ndarray:
        z = np.maximum(x * self.scale @ self.w1 + self.b1, 0) @ self.w2 + self.b2
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def probes(self, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts from the most probable down, and how many of them to search."""
        order = np.argsort(-chances, axis=1, kind="stable")
        reached = np.cumsum(np.take_along_axis(chances, order, 1), axis=1)
        return order, np.minimum((reached < self.enough).sum(1) + 1, chances.shape[1])


def _graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other vectors of each vector, by inner product."""
    out = np.zeros((len(x), k), np.int64)
    for lo in range(0, len(x), 512):
        near = x[lo:lo + 512] @ x.T
        near[np.arange(len(near)), np.arange(lo, lo + len(near))] = -np.inf
        out[lo:lo + 512] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def _halve(nodes: np.ndarray, graph: np.ndarray, parts: int, out: np.ndarray, first: int, random: np.random.Generator) -> None:
    """Cut a node set into halves of equal size along its slowest-mixing direction, down to ``parts`` parts."""
    if parts == 1 or len(nodes) < 2:
        out[nodes] = first
        return
    place = np.full(len(graph), -1)
    place[nodes] = np.arange(len(nodes))
    near = place[graph[nodes]]
    inside = near >= 0
    degree = np.maximum(inside.sum(1), 1)
    value = random.standard_normal(len(nodes))
    for _ in range(60):
        value = value + (np.where(inside, value[near], 0).sum(1) + np.bincount(near[inside], np.repeat(value, inside.sum(1)), len(nodes))) / (2 * degree)
        value -= value.mean()
        value /= np.abs(value).max() + 1e-12
    order = np.argsort(value, kind="stable")
    half = len(nodes) // 2
    _halve(nodes[order[:half]], graph, parts // 2, out, first, random)
    _halve(nodes[order[half:]], graph, parts // 2, out, first + parts // 2, random)


def _learn(x: np.ndarray, target: np.ndarray, random: np.random.Generator, hidden: int = 128, steps: int = 600) -> Router:
    """Fit the classifier to the parts' shares among each vector's neighbours."""
    scale = 1 / (np.sqrt((x * x).mean()) + 1e-12)
    weights = [random.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden), random.standard_normal((hidden, target.shape[1])) * 0.01, np.zeros(target.shape[1])]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        some = random.integers(0, len(x), 1024)
        a = x[some] * scale
        h = np.maximum(a @ weights[0] + weights[1], 0)
        z = h @ weights[2] + weights[3]
        p = np.exp(z - z.max(1, keepdims=True))
        off = (p / p.sum(1, keepdims=True) - target[some]) / len(some)
        back = off @ weights[2].T * (h > 0)
        for i, g in enumerate((a.T @ back, back.sum(0), h.T @ off, off.sum(0))):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            spread[i] = 0.999 * spread[i] + 0.001 * g * g
            weights[i] = weights[i] - 0.01 * (1 - step / steps) * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)
    return Router(float(scale), *weights, 1.0)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def valid_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of vectors that are not null, not zero and hold finite numbers only."""
    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))) & F.exists(x, lambda v: v != 0)
    return table.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("embedding")).where(whole)


def fit(vectors: DataFrame, recall: float = RECALL, neighbours: int = 20) -> Router:
    """Learn parts from at most ``SAMPLE`` vectors, chosen by a hash of their id."""
    x = _matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(SAMPLE).toArrow()["embedding"].combine_chunks())
    random = np.random.Generator(np.random.PCG64(11))
    k = min(neighbours, len(x) - 1)
    if k < 1:
        return Router(1.0, np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1), 1.0)
    graph, part = _graph(x, k), np.zeros(len(x), np.int64)
    parts = min(PARTS, 1 << max(0, (len(x) // 64).bit_length() - 1))
    _halve(np.arange(len(x)), graph, parts, part, 0, random)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.repeat(np.arange(len(x)), k), part[graph].ravel()), 1 / (k + 1))
    target[np.arange(len(x)), part] += 1 / (k + 1)
    tests = len(x) // 8
    router = _learn(x[tests:], target[tests:], random)
    # Search as the table will be searched: parts as the classifier gives them, for vectors that it has not seen.
    chances = router.chances(x)
    home = chances.argmax(1)
    order, _ = router.probes(chances[:tests])
    rank = np.argsort(order, axis=1)[np.arange(tests)[:, None], home[graph[:tests]]]
    reached = np.cumsum(np.take_along_axis(chances[:tests], order, 1), axis=1)
    before = np.concatenate([np.zeros((tests, 1)), reached], axis=1)[np.arange(tests)[:, None], rank]
    return router._replace(enough=float(min(np.quantile(before, recall) + 1e-9, 1.0)) if tests else 1.0)


def _route(router: Router):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                chances = router.chances(_matrix(batch.column(1)))
                order, n = router.probes(chances)
                ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                probes = pa.ListArray.from_arrays(ends, order[np.arange(order.shape[1]) < n[:, None]].astype(np.int32))
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "embedding": batch.column(1), "part": chances.argmax(1).astype(np.int32), "probes": probes})

    return run


def _search(k: int):
    """The ``k`` nearest vectors of each query among one block of vectors, ties to smaller ids."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [], [], []
        if len(queries) and len(vectors):
            q_ids, q = np.asarray(queries["vec_id"]), _matrix(queries["embedding"].combine_chunks())
            ids, x = np.asarray(vectors["vec_id"]), _matrix(vectors["embedding"].combine_chunks())
            order = np.lexsort((ids, *x.T))  # equal vectors stand together, smaller ids first
            ids, x = ids[order], x[order]
            new = np.append(True, (x[1:] != x[:-1]).any(1))
            first = np.flatnonzero(new)
            size = np.minimum(np.diff([*first, len(ids)]), k + 1)  # more copies than this cannot be among the nearest
            x = x[first]
            for lo in range(0, len(q), 256):
                near = q[lo:lo + 256] @ x.T
                top = min(k + 1, len(x))
                least = np.partition(near, len(x) - top, axis=1)[:, len(x) - top]
                slack = 1e-9 * np.abs(near).max(1)
                for i in range(len(near)):
                    take = np.flatnonzero(near[i] >= least[i] - slack[i])
                    exact = (x[take] * q[lo + i]).sum(1)
                    at = np.repeat(first[take], size[take]) + np.arange(size[take].sum()) - np.repeat(np.cumsum(size[take]) - size[take], size[take])
                    score, who = np.repeat(exact, size[take]), ids[at]
                    other = who != q_ids[lo + i]
                    score, who = score[other], who[other]
                    best = np.lexsort((who, -score))[:k]
                    for column, values in zip(found, (np.full(len(best), q_ids[lo + i]), who[best], score[best])):
                        column.append(values)
        return pa.table({name: np.concatenate(x) if x else np.zeros(0, kind) for name, x, kind in zip(("query_id", "vec_id", "score"), found, (np.int64, np.int64, float))})

    return run


def nearest(queries: DataFrame, vectors: DataFrame, router: Router, k: int = 20) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for every query, by inner product in double precision.

    Both tables have ``vec_id`` (unique, not null) and ``embedding``, all of one
    length, as :func:`valid_vectors` gives them. A query's own id is no
    neighbour. Returns ``query_id, rank`` (from 1)``, vec_id, score``, nearest
    first, ties to the smaller ``vec_id``. Parts are cut into blocks of bounded
    size, so one that holds most vectors is searched by many tasks.
    """
    schema = "vec_id long, embedding array<double>, part int, probes array<int>"
    homes = materialize(vectors.mapInArrow(_route(router), schema).drop("probes"))
    asked = materialize(queries.mapInArrow(_route(router), schema).select("vec_id", "embedding", F.explode("probes").alias("part")))
    # One row for each part, a few dozen in all
    sizes = homes.groupBy("part").agg(F.ceil(F.count("*") / _VECTORS).alias("v")).join(asked.groupBy("part").agg(F.ceil(F.count("*") / _QUERIES).alias("q")), "part")
    sizes = F.broadcast(sizes)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    homes = homes.join(sizes, "part").select("vec_id", "embedding", "part", own("v").alias("v"), every("q").alias("q"))
    asked = asked.join(sizes, "part").select("vec_id", "embedding", "part", every("v").alias("v"), own("q").alias("q"))
    found = asked.groupBy("part", "v", "q").cogroup(homes.groupBy("part", "v", "q")).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))
