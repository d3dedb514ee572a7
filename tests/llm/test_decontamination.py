"""Benchmark passages against a plain search."""

import random
import re

import pytest

from rivulet.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(item)
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if (at := windows.get(tuple(w[s:s + n]))) is not None:
                    hit.update(range(s, s + n))
                    found |= at
        out[i] = (len(w), len(hit), sorted(x for x in found if x is not None), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


@pytest.fixture
def tables(spark):
    rng = random.Random(4)
    vocabulary = [f"wÖrd{k}" for k in range(60)] + ["A1", "b", "é"]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([5, 13, 30])))) for k in range(30)] + [(90, ""), (91, "..."), (92, None), (None, "zz yy xx"), (5, "lone")]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "the LONE word"), (4, "Zz-yy,xx")]
    for i in range(5, 120):
        w = rng.choices(vocabulary, k=rng.randrange(200))
        for _ in range(rng.randrange(3)):
            part = (rng.choice(items[:30])[1]).split()
            at = rng.randrange(len(w) + 1)
            w[at:at] = part[rng.randrange(2):]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w).title()))
    return docs, items, spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n_words int"), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("part", [16_000_000, 900])
def test_equals_brute_force(tables, monkeypatch, part):
    monkeypatch.setattr(d, "PART_CHARS", part)  # one scan, or several joined by document
    docs, items, left, right = tables
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in d.find_contamination(left, right).collect()}
    assert got == brute_force(docs, items, 13)


def test_removal(tables):
    docs, items, left, right = tables
    expected = brute_force(docs, items, 13)
    kept = d.remove_contaminated(left, right)
    assert kept.columns == left.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in expected.items() if not x[3]}
    clean = {r.doc_id: r.text for r in d.remove_passages(left, right).collect()}
    for i, text in docs:
        assert len(words(clean[i])) == expected[i][0] - expected[i][1]
        if not expected[i][1]:
            assert clean[i] == text


def test_empty_tables(spark, tables):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.find_contamination(nothing, tables[3]).count() == 0
    assert d.find_contamination(tables[2], none).where("n_hit > 0 or contaminated").count() == 0


@pytest.mark.parametrize("part", [16_000_000, 900])
def test_rows_with_one_id_stay_apart(tables, monkeypatch, part):
    monkeypatch.setattr(d, "PART_CHARS", part)
    _, _, left, right = tables
    twice = left.unionByName(left.limit(7)).withColumn("doc_id", left["doc_id"] % 3)
    assert d.find_contamination(twice, right).count() == left.count() + 7


def test_passages_go_whatever_other_columns_are_called(tables):
    _, _, left, right = tables
    named = left.selectExpr("doc_id", "text", "1 as _id", "2 as _hit_spans", "3 as _hit_id", "4 as _doc")
    assert d.remove_passages(named, right).columns == named.columns
