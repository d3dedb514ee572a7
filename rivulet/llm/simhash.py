"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two 64-bit fingerprints that differ in at most ``d`` bits differ in at most
``d // segments`` bits of one of their segments. A vantage-point tree over each
segment's values parts the fingerprints into shards by their Hamming distance to
vantage points. By the triangle inequality a fingerprint's partners lie in its
own shard or beyond a boundary it is close to, so it is also sent to the shards
behind those boundaries, and every shard compares whole fingerprints exactly.
Only distinct fingerprints take part, so copies cost nothing, and a shard sends
on one link for each fingerprint rather than all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import packed
from rivulet.llm.components import connected_components
from rivulet.session import materialize

SEGMENTS = 4
_BITS = 64 // SEGMENTS
#: Home fingerprints that a shard should have, and members of a shard above which it is cut into blocks.
_SHARD, _BLOCK = 512, 32768
#: Places in shards that a task deals out at once, and pairs that it compares at once.
_PLACES, _PAIRS = 1 << 20, 1 << 21

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_AT = np.arange(8) * 256


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, repeats included; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1]).tolist()
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest, counts, n = xxhash.xxh64_intdigest, np.zeros(2048, np.int64), len(stops)
    for lo in range(0, n, 1 << 16):
        hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts[lo:lo + (1 << 16)], stops[lo:lo + (1 << 16)])), np.uint64)
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048)
    ones = np.einsum("ij,jk->ik", counts.reshape(8, 256), _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the SimHash ``fp`` (a long with the same bits) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "fp": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, fp long")


class Tree(NamedTuple):
    """Shards of each possible segment value: its home, and those it visits across boundaries."""

    depth: int
    home: np.ndarray
    first: np.ndarray
    visits: np.ndarray


def vantage_tree(depth: int, radius: int, bits: int = _BITS) -> Tree:
    """Part all ``bits``-bit values by distance to a vantage point, ``depth`` times over.

    Each node splits its values near the median distance from one of them. A home
    value keeps to its side, and also looks into the outer side if a partner
    within ``radius`` can lie there; from then on it is a visitor, which looks
    into every side that a partner can be in. Of two partners on both sides of a
    boundary, the inner one thus meets the outer one at home.
    """
    values = np.arange(1 << bits)
    home, value, node = np.zeros(len(values), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    random = np.random.Generator(np.random.PCG64(7))
    for level in range(depth):
        pick = random.permutation(len(values))
        order = pick[np.argsort(home[pick], kind="stable")]
        shards = np.arange(1 << level)
        at = np.minimum(np.searchsorted(home[order], shards), len(order) - 1)
        vantage = order[at]
        away = np.bitwise_count(values ^ vantage[home]).astype(np.int64)
        within = np.cumsum(np.bincount(home * (bits + 1) + away, minlength=(bits + 1) << level).reshape(-1, bits + 1), axis=1)
        split = np.abs(2 * within - within[:, -1:]).argmin(1)
        outer = away > split[home]
        crossing = values[~outer & (away + radius > split[home])]
        far = np.bitwise_count(value ^ vantage[node]).astype(np.int64)
        inward, outward = far - radius <= split[node], far + radius > split[node]
        value, node = (np.concatenate(x) for x in ((value[inward], value[outward], crossing), (node[inward] * 2, node[outward] * 2 + 1, home[crossing] * 2 + 1)))
        home = home * 2 + outer
    order = np.argsort(value, kind="stable")
    return Tree(depth, home, np.searchsorted(value[order], np.arange(len(values) + 1)), node[order])


def _segment(fps: np.ndarray, segment: int) -> np.ndarray:
    return ((fps >> np.uint64(segment * _BITS)) & np.uint64((1 << _BITS) - 1)).astype(np.int64)


def _runs(places: np.ndarray) -> Iterator[slice]:
    """Cut positions into runs that take about ``_PLACES`` places together, as many as each position needs."""
    starts = np.flatnonzero(np.diff((np.cumsum(places) - places) // _PLACES, prepend=-1))
    return (slice(a, b) for a, b in zip(starts, np.append(starts[1:], len(places))))


def _members(tree: Tree, fps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Shard numbers and the positions of their fingerprints, as home or as visitor, for each segment.

    A deeper tree has more visits for each fingerprint, so they come in runs of bounded size.
    """
    for segment in range(SEGMENTS):
        part = _segment(fps, segment)
        yield tree.home[part] + (segment << tree.depth), np.arange(len(fps)), True
        visits = tree.first[part + 1] - tree.first[part]
        for run in _runs(visits):
            n = visits[run]
            at = np.repeat(tree.first[part[run]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield tree.visits[at] + (segment << tree.depth), np.repeat(np.arange(run.start, run.stop), n), False


def _columns(batches: Iterator[pa.RecordBatch], rows: int = 1 << 18) -> Iterator[np.ndarray]:
    """Fingerprints of a partition in larger lots, so that packed rows are well filled."""
    held, n = [], 0
    for batch in batches:
        held.append(np.asarray(batch.column(0)).view(np.uint64))
        n += len(held[-1])
        if n >= rows:
            yield np.concatenate(held)
            held, n = [], 0
    if n:
        yield np.concatenate(held)


def _count(shared):
    """Members of each shard, from how often each segment value occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, times = shared.value, np.zeros((SEGMENTS, 1 << _BITS), np.int64)
        for fps in _columns(batches):
            for segment in range(SEGMENTS):
                times[segment] += np.bincount(_segment(fps, segment), minlength=1 << _BITS)
        for segment in np.flatnonzero(times.any(1)):
            n = np.bincount(tree.home, times[segment], 1 << tree.depth)
            n += np.bincount(tree.visits, np.repeat(times[segment], np.diff(tree.first)), 1 << tree.depth)
            shards = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"shard": shards + (segment << tree.depth), "n": n[shards].astype(np.int64)})

    return run


def _send(shared, blocks):
    """Deal fingerprints to shards; a shard of ``k`` blocks becomes ``k * k`` tasks of one home and one member block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, cut = blocks.value
        for fps in _columns(batches):
            for shards, places, home in _members(shared.value, fps):
                copies = cut[shards]
                for some in _runs(copies):
                    shard, at, k = shards[some], places[some], copies[some]
                    whole = k == 1
                    lots = [(first[shard[whole]], at[whole], 3 if home else 2)]
                    if not whole.all():
                        shard, at, k = shard[~whole], at[~whole], k[~whole]
                        own = (fps[at] % k.astype(np.uint64)).astype(np.int64)
                        each = np.repeat(np.arange(len(at)), k)
                        other = np.arange(len(each)) - np.repeat(np.cumsum(k) - k, k)
                        lots.append((first[shard[each]] + other * k[each] + own[each], at[each], 2))
                        if home:
                            lots.append((first[shard[each]] + own[each] * k[each] + other, at[each], 1))
                    task, at, role = (np.concatenate(x) for x in zip(*((t, a, np.full(len(a), r, np.uint8)) for t, a, r in lots)))
                    yield packed.deal(task, {"fps": fps[at], "role": role})

    return run


def _link(distance: int):
    """Tie each fingerprint to the first one of its group of linked fingerprints within the task."""

    def run(table: pa.Table) -> pa.Table:
        fps, role = packed.gather(table["fps"], np.uint64), packed.gather(table["role"], np.uint8)
        fps, at = np.unique(fps, return_inverse=True)
        homes = np.flatnonzero(np.bincount(at, role & 1))
        members = np.flatnonzero(np.bincount(at, role & 2))
        group = np.arange(len(fps))
        step = max(1, _PAIRS // max(1, len(members)))
        for lo in range(0, len(homes), step):
            some = homes[lo:lo + step]
            near = np.bitwise_count(fps[some][:, None] ^ fps[members][None, :]) <= distance
            for i in np.flatnonzero(near.any(1)):
                met = np.unique(np.append(group[members[near[i]]], group[some[i]]))
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
        tied = np.flatnonzero(group != np.arange(len(fps)))
        return pa.table({"a": fps[tied].view(np.int64), "b": fps[group[tied]].view(np.int64)})

    return run


def linked_fingerprints(fps: DataFrame, distance: int) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints ``fp`` within ``distance`` bits, directly or in steps."""
    spark = fps.sparkSession
    depth = min(_BITS, max(0, (fps.count() // _SHARD).bit_length()))
    tree = spark.sparkContext.broadcast(vantage_tree(depth, distance // SEGMENTS))
    cut = np.ones(SEGMENTS << depth, np.int64)
    for r in fps.mapInArrow(_count(tree), "shard long, n long").groupBy("shard").agg(F.sum("n").alias("n")).where(F.col("n") > _BLOCK).collect():
        cut[r["shard"]] = -(-r["n"] // _BLOCK)
    first = np.cumsum(cut * cut) - cut * cut
    blocks = spark.sparkContext.broadcast((first, cut))
    return fps.mapInArrow(_send(tree, blocks), "bucket int, fps binary, role binary").groupBy("bucket").applyInArrow(_link(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in few bits, in one or more steps.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Letters A-Z are lower-cased and words lie between ASCII white space. Every
    run of ``shingle`` words, joined by spaces, is hashed with XXH64 (seed 42); a
    bit of the fingerprint is set where more than half of the hashes have it. A
    text of fewer words is one shingle. Null and empty texts have fingerprint
    zero and are linked like any other.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest document id that links lead to, the document's own included.
    """
    found = materialize(fingerprints(docs, shingle))
    distinct = materialize(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(linked_fingerprints(distinct.select("fp"), distance))
    labelled = distinct.join(groups, distinct["fp"] == groups["node"], "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = labelled.join(smallest, "component").select("fp", "component_id")
    return found.join(labelled, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
