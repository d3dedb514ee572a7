"""Each job equals its reference SQL on the sample tables and on the copy with nulls and repeats."""

import os

import pytest

from rivulet.plans import  order_records, words
from rivulet.plans import reference_sql as R

from compare import assert_same

FOLDERS = ["sf0.01", "odd"]


def test_dead_letter_matches_reference_sql(spark, sf_dir):
    df = order_records.dead_letter(spark, sf_dir).drop("reason")
    assert_same(df, sf_dir, R.DEAD_LETTER_SQL)
    reasons = order_records.dead_letter(spark, sf_dir).where("reason is null or reason = ''").count()
    assert reasons == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_decode_fields_match_reference_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = order_records.json_decode(spark, data_dir)
    assert df.where("is_valid = (error is not null)").count() == 0
    assert_same(df.drop("error"), data_dir, R.JSON_DECODE_FIELDS_SQL)
