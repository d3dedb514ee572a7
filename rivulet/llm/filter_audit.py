"""How filters interact: what each removes in every order in which they could run.

One pass finds which filters each document fails. Documents with the same failures
count together, so a part of the corpus comes down to a few weighted failure masks.
These make a decision diagram with one level for each filter: a node's two edges
lead to what passes the filter and to what fails it, equal nodes are one, and each
node knows how many documents lie below it. An order of filters is an order of
levels. Swapping two neighbouring levels gives the next order, and the path that
passes every filter shows what each step removes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import materialize

#: The filters: short texts, repeated words, capitals, marks, and copies of another document.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")

_SPACE = re.compile(rb"[ \t-\r]")
_MARK = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))
_PIECE = 1 << 20
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of about a megabyte that never cut a word."""
    at = 0
    while at < len(text):
        gap = _SPACE.search(text, at + _PIECE)
        end = gap.end() if gap else len(text)
        yield text[at:end]
        at = end


def _mask(text: bytes) -> int:
    """One bit for each of the filters A to D that a text fails."""
    n, seen = 0, set()
    for piece in _pieces(text):
        words = piece.split()
        n += len(words)
        seen.update(words)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    chars = len(text.translate(None, _CONTINUATION))
    fails = n < 100, 100 * len(seen) < 80 * n, 100 * capitals > 10 * chars, bool(_MARK.search(text))
    return sum(1 << k for k, failed in enumerate(fails) if failed)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(x.as_py() or "").encode() for x in batch.column(2)]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "part": batch.column(1), "mask": pa.array([_mask(x) for x in texts], pa.int32()),
                                          "digest": pa.array([hashlib.sha256(x).digest() for x in texts], pa.binary())})


def failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents by part and by the filters they fail: ``part, mask, n, good, toxic``.

    Of equal texts, the one with the smallest ``doc_id`` is no copy (of rows with
    that id, one). Copies are found by counting all documents and the first of
    every text, so a text with very many copies is one row for each task.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col("text").cast("string").alias("text"))
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[F.coalesce(F.max(F.col(x) == 1), F.lit(False)).alias(y) for x, y in (("quality", "good"), ("toxic", "toxic"))])
    judged = named.mapInArrow(_judge, "doc_id long, part string, mask int, digest binary").join(flags, "doc_id", "left")
    judged = materialize(judged.select("doc_id", "part", "mask", "digest", *[F.coalesce(x, F.lit(False)).alias(x) for x in ("good", "toxic")]))
    kinds = ["part", "mask", "good", "toxic"]
    first = judged.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kinds)).alias("first")).select("first.*")
    every, first = (x.groupBy(*kinds).agg(F.count("*").alias("n")) for x in (judged, first))
    copies = every.unionByName(first.withColumn("n", -F.col("n"))).withColumn("mask", F.col("mask").bitwiseOR(_COPY))
    total = lambda x: F.coalesce(F.sum(F.when(F.col(x), F.col("n"))), F.lit(0)).alias(x)
    return first.unionByName(copies).groupBy("part", "mask").agg(F.sum("n").alias("n"), total("good"), total("toxic"))


class Diagram:
    """A decision diagram over failure masks; each node holds the summed tallies of the documents below it."""

    def __init__(self, tallies: dict[int, tuple[int, ...]], levels: int):
        self.weight: list[tuple[int, ...]] = []
        self.edges: list[tuple[int, int] | None] = []
        self._known: dict = {}
        none = (0,) * len(next(iter(tallies.values())))
        nodes = [self._leaf(tallies.get(mask, none)) for mask in range(1 << levels)]
        while len(nodes) > 1:  # the upper half fails the last filter left
            half = len(nodes) // 2
            nodes = [self._node(a, b) for a, b in zip(nodes[:half], nodes[half:])]
        self.root = nodes[0]

    def _add(self, key, weight: tuple[int, ...], edges: tuple[int, int] | None) -> int:
        if key not in self._known:
            self._known[key] = len(self.weight)
            self.weight.append(weight)
            self.edges.append(edges)
        return self._known[key]

    def _leaf(self, tally: tuple[int, ...]) -> int:
        return self._add(("leaf", tally), tally, None)

    def _node(self, passed: int, failed: int) -> int:
        return self._add((passed, failed), tuple(a + b for a, b in zip(self.weight[passed], self.weight[failed])), (passed, failed))

    def swap(self, level: int) -> None:
        """Exchange a level with the one below it."""
        self.root = self._swapped(self.root, level)

    def _swapped(self, node: int, level: int) -> int:
        passed, failed = self.edges[node]
        if level:
            return self._node(self._swapped(passed, level - 1), self._swapped(failed, level - 1))
        (a, b), (c, d) = self.edges[passed], self.edges[failed]
        return self._node(self._node(a, c), self._node(b, d))

    def steps(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Tallies of what each level lets pass and removes, along the path that passes them all."""
        node = self.root
        while self.edges[node]:
            node, failed = self.edges[node]
            yield self.weight[node], self.weight[failed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places whose exchange with the next one leads through all orders of ``n`` things, each once."""
    if n < 2:
        return
    down = True
    for place in neighbour_swaps(n - 1):
        yield from (range(n - 2, -1, -1) if down else range(n - 1))
        yield place + down  # the last thing stands at the front or at the end meanwhile
        down = not down
    yield from (range(n - 2, -1, -1) if down else range(n - 1))


def _audit(table: pa.Table) -> pa.Table:
    """All orders of one part."""
    tallies = {r["mask"]: (r["n"], r["good"], r["toxic"]) for r in table.to_pylist()}
    fails = [sum(t[0] for mask, t in tallies.items() if mask >> k & 1) for k in range(len(FILTERS))]
    alone = [tallies.get(1 << k, (0,))[0] for k in range(len(FILTERS))]
    diagram, order = Diagram(tallies, len(FILTERS)), list(range(len(FILTERS)))
    rows, removed_in_all = [], [0] * len(FILTERS)
    for place in [None, *neighbour_swaps(len(FILTERS))]:
        if place is not None:
            diagram.swap(place)
            order[place], order[place + 1] = order[place + 1], order[place]
        for step, (k, (kept, removed)) in enumerate(zip(order, diagram.steps()), 1):
            removed_in_all[k] += removed[0]
            rows.append(("".join(FILTERS[x] for x in order), step, k, kept[0], removed[0], fails[k] - removed[0], alone[k], removed[1], removed[2]))
    names, steps, which, *counts = zip(*rows)
    counts.append([removed_in_all[k] for k in which])
    return pa.table({"part": [table["part"][0].as_py()] * len(rows), "filter_order": names, "step": pa.array(steps, pa.int32()),
                     **{name: pa.array(x, pa.int64()) for name, x in zip(_COUNTS, counts)}})


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes, in every order of the filters, for every part of the corpus.

    Takes ``docs`` with ``doc_id``, ``text`` and the column ``part``, and ``labels``
    with ``doc_id``, ``quality`` and ``toxic``; other columns are ignored, and so are
    other label values than 1. Returns, per part, order and step: ``kept`` and
    ``removed`` documents, ``redundant`` (they fail the step's filter but were
    removed before), ``unique_fails`` (they fail only it), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what the filter removes in
    all orders together. Null texts count as empty, a null part as the empty one,
    and several labels of one document as one that has all their marks. An empty
    corpus has no parts and gives no rows.
    """
    return failures(docs, labels, part).groupBy("part").applyInArrow(_audit, "part string, filter_order string, step int, " + ", ".join(f"{x} long" for x in _COUNTS))
