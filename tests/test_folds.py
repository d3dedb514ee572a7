"""Folds over a key's records in arrival order against a plain loop. All words are made up."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.aggregates import Fold, longest_streak, ordered_fold
from rivulet.plans import words

from logs import keyed, ts, write_log


def _records(seed=1, n=600):
    rng = random.Random(seed)
    rows = [("aggregate", rng.randrange(3), i, ts(rng.choice([i // 9, i * 400, 5])), rng.choice(["hot", "hot", "hot", "b", None]), rng.choice(["x", "x", "Y", "zz", None])) for i in range(n)]
    rng.shuffle(rows)
    return rows


def _by_key(rows):
    out = {}
    for r in sorted((r for r in rows if r[4] and r[5]), key=lambda r: (r[3], r[1], r[2])):
        out.setdefault(r[4], []).append(r)
    return out


@pytest.mark.parametrize("block_ms, fan", [(1000, 1000), (1, 2), (10**9, 3)])
def test_a_callers_fold_equals_a_loop(spark, tmp_path, block_ms, fan):
    """The steps do not commute: a running hash of the words, kept with the power that joins two stretches."""
    rows = _records()
    mod = 1_000_003
    state = lambda h, p: F.struct((h % mod).cast("long").alias("h"), (p % mod).cast("long").alias("p"))
    fold = Fold(state(F.lit(0), F.lit(1)), lambda a, r: state(a["h"] * 31 + F.length(r["value"]) + r["log_offset"], a["p"] * 31),
                lambda a, b: state(a["h"] * b["p"] + b["h"], a["p"] * b["p"]))
    df = spark.createDataFrame(rows, "topic string, part_no int, log_offset long, log_ts timestamp, key string, value string")
    got = {r["key"]: r["state"]["h"] for r in ordered_fold(df, fold, block_ms, fan).collect()}
    want = {}
    for key, records in _by_key(rows).items():
        want[key] = 0
        for r in records:
            want[key] = (want[key] * 31 + len(r[5]) + r[2]) % mod
    assert got == want


def test_streaks_equal_a_loop_over_all_block_sizes(spark):
    rows = _records(seed=9)
    df = spark.createDataFrame(rows, "topic string, part_no int, log_offset long, log_ts timestamp, key string, value string")
    want = {}
    for key, records in _by_key(rows).items():
        best, at = (0, None, None), 0
        while at < len(records):
            end = at
            while end < len(records) and records[end][5] == records[at][5]:
                end += 1
            if end - at > best[0]:
                best = end - at, records[at][5], records[at][3]
            at = end
        want[key] = best
    for block_ms, fan in ((1000, 1000), (1, 2)):
        best = ordered_fold(df, longest_streak(), block_ms, fan).select("key", "state.best.*").collect()
        assert {r["key"]: (r["length"], r["word"]) for r in best} == {k: v[:2] for k, v in want.items()}


def test_streak_of_single_words(spark, tmp_path):
    write_log(spark, str(tmp_path), "word_log", keyed("aggregate", [("k", "Fir"), ("q", "fir"), ("k", "fir"), ("k", "Fir"), ("k", None), ("q", "fir")]))
    rows = {r["key"]: (r["word"], r["streak_length"]) for r in words.word_streaks(spark, str(tmp_path)).collect()}
    assert rows == {"k": ("Fir", 1), "q": ("fir", 2)}
