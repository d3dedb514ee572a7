"""Runs of offsets, and reading each record once by them. All records are made up."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.offsets import add_seen, in_blocks, offset_runs, unseen
from rivulet.plans.log_quality import log_completeness
from rivulet.streaming import jobs
from rivulet.streaming.runner import seen_offsets

from logs import keyed, ts, write_log

_SEEN = "topic string, part_no int, first_offset long, last_offset long"


def _plain_runs(offsets):
    out = []
    for part, offset in sorted(set(offsets)):
        if out and out[-1][0] == part and out[-1][2] == offset - 1:
            out[-1][2] = offset
        else:
            out.append([part, offset, offset])
    return {(p, a, b, sum(x == p and a <= o <= b for x, o in offsets)) for p, a, b in out}


@pytest.mark.parametrize("block", [1, 4, 7, 1 << 18])
def test_runs_do_not_depend_on_the_block_size(spark, block):
    rng = random.Random(2)
    offsets = [(part, offset) for part in (0, 1) for offset in rng.choices(range(120), k=160)] + [(2, n) for n in range(60)] + [(3, 8)]
    rng.shuffle(offsets)
    df = spark.createDataFrame([("t", p, o, ts(o)) for p, o in offsets], "topic string, part_no int, log_offset long, log_ts timestamp")
    runs = offset_runs(df, block).collect()
    assert {(r.part_no, r.first_offset, r.last_offset, r.row_count) for r in runs} == _plain_runs(offsets)
    assert all(r.row_count - r.repeat_count == r.last_offset - r.first_offset + 1 for r in runs)


@pytest.mark.parametrize("block", [3, 50])
def test_each_record_is_new_once(spark, block):
    rng = random.Random(6)
    seen, held = spark.createDataFrame([], _SEEN), set()
    for _ in range(4):
        batch = [(rng.randrange(2), rng.randrange(90)) for _ in range(60)]
        df = spark.createDataFrame([("t", p, o, f"v{o}") for p, o in batch], "topic string, part_no int, log_offset long, value string")
        new = unseen(df, seen, block)
        got = [(r.part_no, r.log_offset) for r in new.collect()]
        assert len(got) == len(set(got)) and set(got) == set(batch) - held and new.columns == df.columns
        held |= set(batch)
        seen = spark.createDataFrame([tuple(r) for r in add_seen(seen, new, block).select("topic", "part_no", "first_offset", "last_offset").collect()], _SEEN)
        assert {(r.part_no, r.first_offset, r.last_offset) for r in seen.collect()} == {x[:3] for x in _plain_runs(sorted(held))}


def test_offsets_of_cached_records_are_not_shuffled_by_block_again(spark):
    records = spark.createDataFrame([("t", 0, o, None) for o in (0, 1, 1, 4, 5)], "topic string, part_no int, log_offset long, value string")
    new = unseen(in_blocks(records, 3), spark.createDataFrame([("t", 0, 4, 4)], _SEEN), 3).persist()
    assert sorted(r.log_offset for r in new.drop("_block").collect()) == [0, 1, 5]
    ranges = add_seen(spark.createDataFrame([("t", 0, 4, 4)], _SEEN), new, 3)
    above_cache = ranges._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert above_cache.count("Exchange hashpartitioning") == 1
    assert {(r.first_offset, r.last_offset) for r in ranges.collect()} == {(0, 1), (4, 5)}
    new.unpersist()


def test_state_of_a_gapless_log_is_one_range_per_partition(spark, tmp_path):
    """However many records and batches; a gap that a late file fills is gone."""
    d, state = str(tmp_path / "d"), str(tmp_path / "s")
    log = [(*r[:1], i % 2, i // 2, *r[3:]) for i, r in enumerate(keyed("orders", [(str(i), "{}") for i in range(400)]))]
    for part in (log[:100], log[200:300] + log[:20], log[100:220], log[300:]):
        write_log(spark, d, "order_log", part, mode="append")
        copied = jobs.source_stream(spark, d, state_dir=state)
    assert copied.count() == copied.select("part_no", "log_offset").distinct().count() == 400
    ranges = seen_offsets(state).read(spark).select("part_no", "first_offset", "last_offset").collect()
    assert sorted(map(tuple, ranges)) == [(0, 0, 199), (1, 0, 199)]


def test_log_tables_count_as_one_log(spark, tmp_path):
    d = str(tmp_path)
    log = keyed("orders", [(None, None)] * 12)
    write_log(spark, d, "order_log", log[:6])
    write_log(spark, d, "order_log_next", log[4:8] + log[10:])
    rows = log_completeness(spark, d, ("order_log", "order_log_next")).orderBy("first_offset").collect()
    assert [(r.first_offset, r.last_offset, r.row_count, r.repeat_count) for r in rows] == [(0, 7, 10, 2), (10, 11, 2, 0)]
    assert spark.range(1).select(F.lit(rows[0].last_ts) == F.lit(log[7][3])).first()[0]
