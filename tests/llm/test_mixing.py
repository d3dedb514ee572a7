"""Pfair mixtures: complete, deterministic, and within one block of the target."""

import random
from collections import Counter

import pytest

from rivulet.llm.mixing import mix, targets


@pytest.mark.parametrize("weights", [None, {"a": 5, "b": 3, "c": 1.5, "": 0.5}, {"a": 1}, {}])
def test_sources_keep_to_their_weights(spark, weights):
    rng = random.Random(1)
    sources = [*["a"] * 3000, *["b"] * 900, *["c"] * 500, *[None] * 300, *["rare"] * 3]
    rng.shuffle(sources)
    df = spark.createDataFrame([(i, s, i % 7, "x") for i, s in enumerate(sources)], "doc_id long, source string, share int, position string")
    rows = sorted(mix(df, weights, block=4).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(sources)))
    assert {(r.doc_id, r.source, r.share) for r in rows} == {(i, s, i % 7) for i, s in enumerate(sources)}
    table = {r.source: (r.n, r.share) for r in targets(df, weights).collect()}
    total, size, seen = sum(x[1] for x in table.values()), Counter(sources), Counter()
    for at, r in enumerate(rows):
        seen[r.source] += 1
        if any(seen[s] == size[s] for s in size):
            break  # from here on a source has run out
        for s, (_, share) in table.items():
            assert abs(seen[s] - (at + 1) * share / total) < 2 * 4  # a block behind or ahead, and the block under way
        if (at + 1) % 4 == 0:
            assert all(abs(seen[s] / 4 - (at + 1) / 4 * share / total) < 1 for s, (_, share) in table.items())


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, source string")
    assert sorted(r.position for r in mix(df).collect()) == [0, 1, 2]
    assert mix(df.limit(0)).count() == 0


def test_tiny_and_zero_weights(spark):
    """A weight of 1 in 3001 gets its slot once a cycle; sources of no weight come last."""
    sources = [*["a"] * 7000, *["b"] * 9, *["z"] * 30, None, None, *["c"] * 5]
    df = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    weights = {"a": 3000.0, "b": 1.0, "c": -1.0, "z": 0.0}
    assert {r.source: r.share for r in targets(df, weights).collect()} == {"a": 3000, "b": 1, "c": 0, "z": 0, None: 0}
    rows = sorted(mix(df, weights, block=4).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(sources))) and sorted(r.doc_id for r in rows) == list(range(len(sources)))
    assert all(r.source in ("a", "b") for r in rows[:7009])
    assert [r.source for r in rows[7009:]] == [None] * 2 + ["c"] * 5 + ["z"] * 30
