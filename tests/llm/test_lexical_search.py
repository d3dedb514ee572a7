"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from rivulet.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k=10):
    split = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    split = [(i, c) for i, c in split if c]
    n, total = len(split), sum(sum(c.values()) for _, c in split)
    df = Counter(t for _, c in split for t in c)
    out = set()
    for item, text in items:
        scored = []
        for i, c in split:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ta", "Ré", "漢", "x1", "O", "z") for b in range(30)]
    some = lambda most: " ".join(rng.choice(words[:rng.choice((3, 20, 180))]) + rng.choice(["", "", ",", "_", "'s"]) for _ in range(rng.randrange(most)))
    docs = [(i, some(60)) for i in range(900)] + [(2000 + i, "ta0 ta1 copy") for i in range(40)] + [(3000, None), (3001, ""), (3002, "?!"), (None, "ta0"), (3003, "ta0 " * 5000)]
    items = [(i, some(25)) for i in range(40)] + [(100, "copy copy TA1"), (101, "copy copy TA1"), (102, None), (103, ""), (104, "nowhere"), (None, "ta2 z9"), (105, "copy copy TA1")]
    return docs, items


@pytest.mark.parametrize("slice_bytes, part_chars", [(16 << 20, 8_000_000), (2000, 300)])
def test_equals_scoring_all_documents(spark, monkeypatch, tables, slice_bytes, part_chars):
    """In one slice, and in so many that most accumulators are never made; in one broadcast part and in several."""
    monkeypatch.setattr(lexical_search, "PART_CHARS", part_chars)
    monkeypatch.setattr(lexical_search, "_SLICE_BYTES", slice_bytes)
    docs, items = tables
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, query int").repartition(3)
    queries = spark.createDataFrame([(*i, 1) for i in items + items[:3]], "item_id long, text string, doc_id int")
    got = [tuple(r) for r in lexical_search.search(df, queries).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(docs, items)


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
