"""Lookups in stored tables: what a running stream sees of changes, and how little one key reads. All records are made up."""

import pyarrow.parquet as pq

from rivulet.sources.topics import stream_log
from rivulet.streaming import lookups
from rivulet.streaming.results import ResultTable

from logs import keyed, write_log


def test_a_running_stream_sees_a_changed_table_from_the_next_batch_on(spark, tmp_path):
    d, base = str(tmp_path / "d"), str(tmp_path / "s")
    for n in range(4):
        write_log(spark, d, "alphabet_log", [(t, p, n, *rest) for t, p, _, *rest in keyed("alphabets_abbreviations", [("k", f"v{n}")])], mode="append")
    table, seen = ResultTable(f"{base}/t", ["key"], "key string, value string"), []

    def write(batch, now, batch_id):
        seen.append([(r.key, r.value) for r in now.collect()] * batch.count())
        if batch_id != 1:  # the table stays as it is between the second batch and the third
            table.append(spark.createDataFrame([("k", f"after {batch_id}")], table.schema))

    lookups.run_with_lookup(stream_log(spark, d, "alphabet_log", ["alphabets_abbreviations"], max_files_per_trigger=1), base, table, write)
    assert seen == [[], [("k", "after 0")], [("k", "after 0")], [("k", "after 2")]]
    assert len(list((tmp_path / "s" / "lookup").iterdir())) == 1


def test_later_runs_take_the_table_as_it_is_then(spark, tmp_path):
    d, state = str(tmp_path / "d"), str(tmp_path / "s")
    write_log(spark, d, "alphabet_log", keyed("alphabets", [("a", "old"), ("b", "gone"), ("a", "new"), ("b", None)]) + keyed("alphabets_abbreviations", [("a", "A"), ("b", "B")]))
    rows = lambda: sorted((r.log_offset, r.abbreviation, r.description) for r in lookups.abbreviation_lookup_stream(spark, d, state).collect())
    assert rows() == [(0, "A", "new")] == rows()
    write_log(spark, d, "alphabet_log", [("alphabets", 0, 4, *keyed("x", [("a", "newer")], start=9)[0][3:]),
                                         ("alphabets_abbreviations", 0, 2, *keyed("x", [("a", "AA")], start=2)[0][3:])], mode="append")
    assert rows() == [(0, "A", "new"), (2, "AA", "newer")]


def _rows_read(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_one_key_reads_few_rows(spark, tmp_path):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        table = ResultTable(str(tmp_path / "t"), ["store"], "store string, n long", sums=True, lookup="store")
        table.append(spark.range(0, 80000, 2).selectExpr("concat('store_', lpad(id, 6, '0')) as store", "id as n").repartition(8, "store"))
        every = table.read(spark)
        assert _rows_read(every) == 40000
        assert _rows_read(every.where("store = 'store_040001'")) == 0  # within all files' ranges, but in none
        one = every.where("store = 'store_040000'")
        assert _rows_read(one) < 40000 / 4 and [r.n for r in one.collect()] == [40000]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [f.stat().st_size for f in (tmp_path / "t").rglob("*.parquet")]
    assert max(sizes) < 200_000 and sum(pq.read_metadata(f).num_rows for f in (tmp_path / "t").rglob("*.parquet")) == 40000
