"""Held-out accuracy of quality judgements, and how sites are drawn towards each other."""

import random

import pytest

from rivulet.llm import quality


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfgl" for b in "aeiou" for c in ("n", "r", "st")]
    out = []
    for i in range(800):
        text = rng.choices(words, k=rng.randrange(5, 150))
        good = i % 4 != 0
        if not good:
            text = [[w.upper() + "!!" for w in text], [w + "$$$" for w in text], [w for w in text[:9] for _ in range(12)]][i // 4 % 3]
        out.append((i, " ".join(text), f"host{i % 7}", rng.choice(["en", "de", None]), int(good)))
    return out


def test_held_out_accuracy(spark, rows):
    df = spark.createDataFrame([(*r[:4], 1) for r in rows] + [(9000, None, None, None, None), (9001, "", "h", "en", 2)], "doc_id long, text string, source string, lang string, host int")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 3] + [(9000, None)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality.judge(df, quality.fit(df, labels)).collect()}
    assert len(judged) == len(rows) + 2 and not judged[9000].keep and not judged[9001].keep
    held = [judged[r[0]].keep == bool(r[4]) for r in rows if r[0] % 3 == 0]
    assert sum(held) >= 0.98 * len(held)
    kept = quality.keep_good(df, labels)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {i for i, r in judged.items() if r.keep}


def test_sparse_sites_are_drawn_to_the_rest(spark, rows):
    """A host with much bad text gets a low prior; one with a single bad document stays near the mean."""
    good, bad = [r[1] for r in rows if r[4]], [r[1] for r in rows if not r[4]]
    docs = [(t, "fine") for t in good[:200]] + [(t, "other") for t in good[200:400]] + [(t, "spam") for t in bad[:150]] + [(bad[151], "rare")]
    df = spark.createDataFrame([(i, t, h, "en") for i, (t, h) in enumerate(docs)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(h in ("fine", "other"))) for i, (_, h) in enumerate(docs)], "doc_id long, quality int")
    prior = {docs[r.doc_id][1]: r.section_prior for r in quality.judge(df, quality.fit(df, labels)).collect()}
    assert prior["spam"] < 0.1 < prior["rare"] < prior["fine"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert quality.judge(docs, quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
