"""Fingerprints and groups of near-duplicates against plain Python."""

import random
import re
import tracemalloc
from itertools import islice
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rivulet.llm import simhash
from rivulet.llm.components import connected_components


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fps, distance):
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if (fps[i] ^ fps[j]).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    base = [f"Wörd{k}" for k in range(200)]
    rows = [(5, None), (6, ""), (7, " \n"), (8, "a b"), (9, "A  b")]
    for i in range(10, 120):
        words = base[:] if i % 2 else rng.choices(base, k=30)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        rows.append((i, rng.choice(" \t").join(words)))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, fp int")
    fps = {i: plain_fingerprint(t, 4) for i, t in rows}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert {i: f for i, (f, _) in got.items()} == {i: f"{f:016x}" for i, f in fps.items()}
    assert {i: c for i, (_, c) in got.items()} == plain_components(fps, 4)


@pytest.mark.parametrize("block", [64, 8192])
def test_no_link_is_lost(spark, monkeypatch, block):
    """Clusters and scattered pairs at the largest distance, with deep trees and shards cut into blocks."""
    monkeypatch.setattr(simhash, "_SHARD", 4)
    monkeypatch.setattr(simhash, "_BLOCK", block)
    rng = random.Random(2)
    fps = {0, (1 << 64) - 1}
    for _ in range(150):
        x = rng.getrandbits(64)
        fps |= {x, x ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7)))}
    x = rng.getrandbits(64)
    fps |= {x ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(0, 4))) for _ in range(200)}
    fps = sorted(fps)
    df = spark.createDataFrame([(int(np.uint64(f).view(np.int64)),) for f in fps], "fp long")
    edges = simhash.linked_fingerprints(df, 4)
    pairs = [(int(np.int64(r.a).view(np.uint64)), int(np.int64(r.b).view(np.uint64))) for r in edges.collect()]
    group = {f: f for f in fps}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    assert {f: root(f) for f in fps} == plain_components({f: f for f in fps}, 4)


@pytest.mark.parametrize("cut", [1, 40])
def test_deep_trees_and_blocks_take_bounded_memory(cut):
    """Millions of fingerprints make deep trees, in which each one visits many shards."""
    depth = 13
    cuts = np.full(simhash.SEGMENTS << depth, 1)
    cuts[:100] = cut
    tree, blocks = (SimpleNamespace(value=v) for v in (simhash.vantage_tree(depth, 1), (np.cumsum(cuts * cuts) - cuts * cuts, cuts)))
    fps = np.random.default_rng(4).integers(-(1 << 63), 1 << 63, 1 << 18, np.int64)
    tracemalloc.start()
    try:
        for _ in islice(simhash._send(tree, blocks)(iter([pa.RecordBatch.from_pydict({"fp": fps})])), 6):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 200 << 20


def test_components_of_a_long_chain(spark):
    nodes = list(range(-50, 150))
    random.Random(3).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:])) + [(1000, 1001), (1001, 1000), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{n: -50 for n in nodes if n != -50}, 1001: 1000}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
