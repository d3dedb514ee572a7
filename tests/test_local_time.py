"""Local times do not depend on the session's zone, also in the hour that daylight saving repeats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.functions.time import instant_to_local


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_repeated_hour(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        # 2022-11-06: New York repeats 05:00-06:00 UTC and 06:00-07:00 UTC as 01:00-02:00, Chicago an hour later.
        micros = [1667712600_123456, 1667716200_000000, 1667719800_000000, -1_500000]
        df = spark.createDataFrame([(m,) for m in micros], "m long").select("m", instant_to_local(F.timestamp_micros("m"), "America/Chicago").alias("t"))
        got = {r.m: r.t for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [got[m] for m in micros] == [dt.datetime(2022, 11, 6, 0, 30, 0, 123456), dt.datetime(2022, 11, 6, 1, 30), dt.datetime(2022, 11, 6, 1, 30),
                                        dt.datetime(1969, 12, 31, 17, 59, 58, 500000)]
