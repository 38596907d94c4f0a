"""Versions of transactions: what was known about each one, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.sources.schemas import TXN_COLUMNS

CONTENT = [c for c in TXN_COLUMNS if c not in ("trans_num", "ingested_at")]


def transaction_versions(tx: DataFrame) -> DataFrame:
    """Every version of every transaction id, numbered from 1, with the time it was valid.

    Rows with one id and arrival time are one delivery, of which the lowest
    content counts.  A version starts where the content differs from the
    delivery before; the latest has no ``valid_to``.  The feed is shuffled
    once, by id, which serves the deliveries as well as the windows.
    """
    rows = tx.where(F.col("trans_num").isNotNull()).repartition("trans_num")
    deliveries = rows.groupBy("trans_num", "ingested_at").agg(F.min(F.struct(*CONTENT)).alias("content"))
    in_order = Window.partitionBy("trans_num").orderBy("ingested_at")
    changed = F.lag("content").over(in_order)
    starts = (deliveries.withColumn("_starts", ~F.col("content").eqNullSafe(changed)).where("_starts")
                        .withColumn("version", F.row_number().over(in_order))
                        .withColumn("valid_to", F.lead("ingested_at").over(in_order)))
    return starts.select("trans_num", "content.*", "version", F.col("ingested_at").alias("valid_from"), "valid_to")
