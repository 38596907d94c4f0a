"""Windows still open are computed from recent rows; rows without an id are spread in joins."""

import os

from pyspark.sql import functions as F

from cardwatch.operators.chargebacks import relabel_transactions

MINUTE = 60 * 1_000_000


def test_rows_without_an_id_are_never_confirmed(spark):
    tx = spark.createDataFrame([("a", 1, 0), ("b", 1, 0), (None, 1, 0), (None, None, 1)], "trans_num string, cc_num long, is_fraud int") \
              .withColumn("trans_date_trans_time", F.lit("2024-01-01").cast("timestamp"))
    # One case has for its transaction id the very key that a row without an id is given.
    key = tx.where("trans_num IS NULL AND cc_num = 1").select(F.xxhash64("cc_num", "trans_date_trans_time").cast("string")).first()[0]
    cases = spark.createDataFrame([(1, "a"), (2, key)], "case_id long, trans_num string").selectExpr(
        "*", "1L AS cc_num", "timestamp'2024-02-01' AS filed_at", "timestamp'2024-02-02' AS updated_at",
        "'confirmed_fraud' AS status", "'x' AS reason_code", "1.0 AS disputed_amt")
    got = relabel_transactions(tx, cases)
    assert got.columns == tx.columns
    assert sorted((r["trans_num"] or "", r["cc_num"] or 0, r["is_fraud"]) for r in got.collect()) == [
        ("", 0, 1), ("", 1, 0), ("a", 1, 1), ("b", 1, 0)]
