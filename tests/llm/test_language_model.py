"""Exact base scores against a plain count, and what the pair model gains on held-out text."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.llm import language_model


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def test_base_scores_are_exact(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HOT_WORDS", 40)  # so that both ways to a count are used
    rng = random.Random(3)
    vocabulary = ["Ab", "ab", "É", "é", *[f"w{int(rng.paretovariate(.4)) % 4000}" for _ in range(900)]]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(200)] + [(900, None), (901, ""), (902, " \n")]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    got = {r.doc_id: r for r in language_model.score_held_out(df).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, t in rows if not held[i] for w in tokens(t))
    total, types = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, t in rows:
        r, ws = got[i], tokens(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in ws), rel_tol=1e-9)
        assert r.score <= 0


def test_pairs_help_on_held_out_text(spark):
    """Text made by a chain of word pairs is far likelier under the pair model."""
    rng = random.Random(5)
    follows = {w: rng.sample(range(300), 4) for w in range(300)}

    def text():
        w, out = rng.randrange(300), []
        for _ in range(80):
            out.append(f"w{w}")
            w = rng.choice(follows[w])
        return " ".join(out)

    df = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    base, score = language_model.score_held_out(df).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.5 * base


def _fitted(spark, texts):
    return language_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"))


def _scores(spark, fitted, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.score for r in language_model.score(df, *fitted).collect()}


def test_chances_of_next_words_add_up(spark):
    """After a word that one word always follows, after words with many followers, and after a rare word."""
    rng = random.Random(6)
    words = ["san", "fran", "the", *[f"w{i}" for i in range(150)]]
    texts = [" ".join(x for _ in range(12) for x in ("san", "fran", "the", rng.choice(words[3:]), rng.choice(words[3:]))) for _ in range(60)] + ["once"]
    fitted = _fitted(spark, texts)
    vocabulary = [*words, "once", "never-seen"]
    for before in ("san", "the", "w3", "once"):
        # the chance of a text is that of its words and its end; the end after a word is found from the word alone
        alone = _scores(spark, fitted, [before, *vocabulary])
        pairs = _scores(spark, fitted, [f"{before} {w}" for w in vocabulary])
        size = fitted[0].tokens + fitted[0].types + 1
        counts = Counter(w for t in texts for w in tokens(t))
        single = [math.log10((counts[w] + 1) / size) for w in vocabulary]
        first = math.log10((counts[before] + 1) / size)
        total = 10 ** (alone[0] - first) + sum(10 ** (pairs[i] - first - (alone[i + 1] - single[i])) for i in range(len(vocabulary)))
        assert 0.95 < total < 1.05, (before, total)


def test_scores_follow_the_pair_counts_whatever_is_broadcast(spark, monkeypatch):
    """Against the same model by plain counting, pairs met once included; settings change no score."""
    rng = random.Random(7)
    follows = {w: rng.sample(range(500), 3) for w in range(500)}

    def text():
        ws = [rng.randrange(500)]
        while len(ws) < 60:
            ws.append(rng.choice(follows[ws[-1]]) if rng.random() < 0.8 else rng.randrange(500))
        return " ".join(f"w{w}" for w in ws)

    texts = [text() for _ in range(200)]
    fitted = _fitted(spark, texts[:150])
    got = _scores(spark, fitted, texts)
    words = Counter(w for t in texts[:150] for w in tokens(t))
    pairs = Counter(p for t in texts[:150] for p in zip(tokens(t), tokens(t)[1:]))
    size, prior = sum(words.values()) + len(words) + 1, fitted[0].prior
    for i, t in enumerate(texts):
        ws = tokens(t)
        want = math.log10((words[ws[0]] + 1) / size) + sum(math.log10((pairs[a, b] + prior * (words[b] + 1) / size) / (words[a] + prior)) for a, b in zip(ws, ws[1:]))
        assert abs(got[i] - want) < 0.01 * len(ws)

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for hot_words, hot_pairs in ((0, 0), (200, 1000)):
        monkeypatch.setattr(language_model, "HOT_WORDS", hot_words)
        monkeypatch.setattr(language_model, "HOT_PAIRS", hot_pairs)
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        try:
            again = _scores(spark, _fitted(spark, texts[:150]), texts)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
        assert all(math.isclose(got[i], again[i], rel_tol=1e-9) for i in got)


def test_empty_table(spark):
    assert language_model.score_held_out(spark.createDataFrame([], "doc_id long, text string")).count() == 0
