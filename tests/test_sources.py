"""Declared-schema readers: every format reads the feed back exactly."""

import os

import pytest

from cardwatch.sources.schemas import CARD_TXN
from cardwatch.sources.tables import FORMAT_OPTIONS, load_transactions, table_location

from tests.oracle import spark_rows


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_round_trip_through_other_formats(spark, data_root, tmp_path, fmt):
    tx = load_transactions(spark, os.path.join(data_root, "odd"))
    root = str(tmp_path)
    (tx.write.format(fmt).options(**FORMAT_OPTIONS[fmt]).mode("overwrite")
       .save(table_location(root, "card_txn", fmt)))
    back = load_transactions(spark, root, fmt=fmt)
    assert back.schema == CARD_TXN
    assert spark_rows(back) == spark_rows(tx)


def test_projection_reaches_the_scan(spark, data_root):
    df = load_transactions(spark, os.path.join(data_root, "sf0.001"), ["cc_num", "amt"])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<cc_num:bigint,amt:decimal(18,2)>" in text
