"""Restoring disguised words and held-out accuracy. The disguised insults are made up for the test."""

import itertools
import random
import time

import pyarrow as pa
import pytest

from rivulet.llm import toxicity


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    plain = "the weather report says that rain will fall over most parts of the country while winds turn north again this evening and idle boats stay in port".split()
    bad = ["idiot", "stupid", "moron", "lowegrau", "lowehaft", "lowekeit"]
    disguised = ["1d1ot", "id10t", "st*pid", "s t u p i d", "m.o.r.o.n", "mor0n", "idiooooot", "STUP1D"]
    out = []
    for i in range(900):
        words, toxic = rng.choices(plain, k=rng.randrange(3, 120)), i % 3 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words) + 1), rng.choice(bad if i % 2 or i < 450 else disguised))
        out.append((i, " ".join(words), int(toxic)))
    return out


@pytest.fixture(scope="module")
def word(spark):
    text = "you idiot shit stupid fuck moron blöd and idiot or stupid shit again, the tool kit fit " * 50
    return toxicity._restorer(toxicity.letter_costs(spark.createDataFrame([(text,)], "text string")))


def test_restores_disguised_words(spark, rows):
    costs = toxicity.letter_costs(spark.createDataFrame([(t,) for _, t, _ in rows] + [(None,)], "text string"))
    word = toxicity._restorer(costs)
    for disguise, plain in {"mor0n": "moron", "st*pid": "stupid", "s t u p i d": "stupid", "m.o.r.o.n": "moron", "idiooooot": "idiot", "$tupid": "stupid"}.items():
        assert toxicity.restore(f"you {disguise}, go", word) == f"you {plain}, go"
    for text in ["rain at 10:30 on 2024-05-01", "the weather", "", "a b, c!"]:
        assert toxicity.restore(text, word) == text
    assert toxicity.restore(None, word) == ""


@pytest.mark.parametrize("disguise, plain", [("idio+", "idiot"), ("sh!+", "shit"), ("shi7.", "shit."), ("shi7,", "shit,"), ("fu(k", "fuck")])
def test_look_alikes_count_at_any_place_in_a_word(word, disguise, plain):
    assert toxicity.restore(disguise, word) == plain


@pytest.mark.parametrize("disguise, plain", [("id€ot", "ideot"), ("s h ! t", "shit"), ("blöööd", "blöd")])
def test_a_text_with_a_single_disguise_is_restored(word, disguise, plain):
    assert toxicity._restored(pa.array([disguise]), word).to_pylist() == [plain]


@pytest.mark.parametrize("disguise, plain", [("st" + 22 * "u" + "pid", "stupid"), ("1d107", "idiot"), ("s" + 30 * "-" + "tupid", "stupid")])
def test_long_words_and_words_mostly_in_digits_are_restored(word, disguise, plain):
    assert toxicity.restore(disguise, word) == plain


@pytest.mark.parametrize("disguise, plain", [("s h i +", "shit"), ("s  h  i  t", "shit"), ("s h 6 t", "shit"), ("s.h i.t", "shit"), ("1 2 3 4 5", "1 2 3 4 5")])
def test_letters_apart_are_joined_whatever_lies_between(word, disguise, plain):
    assert toxicity.restore(disguise, word) == plain


@pytest.mark.parametrize("mark", "!-*.+a1_(")
def test_a_megabyte_of_one_mark_takes_no_time(word, mark):
    start = time.perf_counter()
    toxicity.restore("so" + mark * 1_000_000 + "n", word)
    toxicity.restore("so " + mark * 1_000_000, word)
    assert time.perf_counter() - start < 4


def test_search_equals_trying_every_reading(word, spark):
    """The best path of short words, against all combinations of what their characters can stand for."""
    costs = toxicity.letter_costs(spark.createDataFrame([("shit idiot stupid tool kit " * 40,)], "text string"))
    rng = random.Random(4)

    def cost(text, extra):
        a = b = 0
        for c in text:
            extra += costs[a, b, toxicity._code(c)]
            a, b = b, toxicity._code(c)
        return extra + costs[a, b, 0]

    for _ in range(60):
        disguise = "".join(rng.sample("sh1t0l5ku3p4d7", rng.randrange(2, 6)))
        options = [[(c, 0.0)] if c.isalpha() else [(x, toxicity._SWAP_COST) for x in toxicity.LOOK_ALIKES[c]] + [(c, toxicity._KEEP_COST)] for c in disguise]
        best = min(cost("".join(x for x, _ in path), sum(e for _, e in path)) for path in itertools.product(*options))
        found = toxicity.restore_word(disguise, costs)
        kept = sum(toxicity._KEEP_COST if x == c else toxicity._SWAP_COST for x, c in zip(found, disguise) if not c.isalpha())
        assert abs(cost(found, kept) - best) < 1e-9


def test_held_out_accuracy(spark, rows):
    df = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000, None, None), (5001, "", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(5000, None), (7777, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score(df, toxicity.fit(df, labels)).collect()}
    assert len(found) == len(rows) + 2 and all(0 <= r.score <= 1 for r in found.values())
    assert not found[5000].toxic and not found[5001].toxic
    held = [(found[i].toxic, bool(y)) for i, _, y in rows if i % 5 == 0]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.fit(docs, labels)).count() == 0
