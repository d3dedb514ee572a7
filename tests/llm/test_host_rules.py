"""Measures of texts against a plain count, and verdicts on hosts."""

import random
import re

from rivulet.llm import host_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "#$ é b c", "one\n\none\r\none\n one"]
    texts += ["".join(rng.choice(["a", "bé", "漢", "#x", "|"]) + rng.choice([" ", "\n", "  ", "\t", "\x0b", "\n\n"]) for _ in range(rng.randrange(160))) for _ in range(300)]
    texts += ["word " * 400_000]
    df = spark.createDataFrame([(i, t, f"h{i % 3}", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, host int")
    got = {r.doc_id: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) for r in host_rules.judge(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        assert got[i] == plain(text), text
    assert got[len(texts) - 1] == (400_000, 1_600_000, 0, 0, 400_000, True)


def test_bad_hosts_go_and_rare_ones_are_spared(spark):
    """A host full of marks is rejected whole; one with a single such document is not, and no host at all is a host."""
    clean = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, clean(i), "fine") for i in range(200)] + [(200 + i, clean(i), "other") for i in range(200)]
    rows += [(400 + i, clean(i) + " ###" * (i > 0) * 9, "marks") for i in range(100)] + [(500, clean(500) + " ###" * 9, "rare")]
    rows += [(501 + i, clean(i), None) for i in range(20)] + [(501, clean(0), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = host_rules.judge(df).collect()
    assert len(judged) == len(rows)
    assert {r.doc_id for r in judged if r.host_failed} == set(range(400, 500))
    assert {r.doc_id for r in judged if not r.kept} == set(range(400, 500))
    kept = host_rules.keep_good(df)
    assert kept.columns == df.columns and kept.count() == len(rows) - 100


def test_no_documents(spark):
    assert host_rules.judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
