"""Work of streams and card joins stays in proportion to the feed (all rows made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import card_hours
from cardwatch.operators.baseline import customer_baseline
from cardwatch.sources.schemas import CARD_TXN
from cardwatch.streaming import feed

from tests.builders import frame, hourly, ts, txn
from tests.oracle import spark_rows


def _land(spark, rows, folder, schema=CARD_TXN):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_batches_are_bounded_by_size(spark, workdir):
    for day in range(3):
        _land(spark, [txn(ingested=ts(day=day))], f"{workdir}/tx")
    sizes = []
    (feed.read_feed(spark, f"{workdir}/tx", 1).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
     .option("checkpointLocation", f"{workdir}/cp").trigger(availableNow=True).start().awaitTermination())
    assert sizes == [1, 1, 1]


@pytest.mark.parametrize("threshold", [5, 1_000_000])
def test_rows_of_a_hot_card_are_spread(spark, threshold):
    rows = frame(spark, hourly(40, cc=1) + hourly(3, cc=2) + [txn(cc=3), txn(cc=None)])
    cards = spark.createDataFrame([(1, 40, "a"), (2, 3, "b"), (4, None, "c")], "cc_num long, n long, label string")
    spark.conf.set(card_hours.HOT_CARD_ROWS_CONF, threshold)
    try:
        got = card_hours.join_card_table(rows, cards, "n")
        assert spark_rows(got) == spark_rows(rows.join(cards, "cc_num"))
        tasks = got.where("cc_num = 1").select(F.spark_partition_id()).distinct()
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert (tasks.count() > 1) == (threshold == 5)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset(card_hours.HOT_CARD_ROWS_CONF)
