"""Which stored transactions have outlived their retention date, and which of those must stay as evidence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import month_start


def mark_expired(tx: DataFrame, suspects: DataFrame, cases: DataFrame, keep_from: dt.date) -> DataFrame:
    """``tx`` with ``month`` (of the purchase, or of arrival without one), ``expired`` and ``held``.

    A row is expired if its time lies before ``keep_from`` (UTC).  It is held
    if it is expired and its card is among ``suspects`` (``cc_num``), or its
    card or transaction belongs to an undecided case.  NULL matches nothing.
    Only expired rows are joined.
    """
    time = F.coalesce("trans_date_trans_time", "ingested_at")
    start = dt.datetime.combine(keep_from, dt.time(), dt.timezone.utc)
    open_cases = cases.where(~F.col("decided"))
    cards = suspects.select("cc_num").unionByName(open_cases.select("cc_num")).where("cc_num IS NOT NULL").distinct()
    disputed = open_cases.select("trans_num").where("trans_num IS NOT NULL").distinct()
    marked = tx.withColumn("month", month_start(time)).withColumn("expired", F.coalesce(time < F.lit(start), F.lit(False)))
    expired = (marked.where("expired")
                     .join(cards.withColumn("_by_card", F.lit(True)), "cc_num", "left")
                     .join(disputed.withColumn("_by_case", F.lit(True)), "trans_num", "left")
                     .withColumn("held", F.coalesce("_by_card", "_by_case", F.lit(False))).drop("_by_card", "_by_case"))
    return marked.where("NOT expired").withColumn("held", F.lit(False)).unionByName(expired)


def purge_report(marked: DataFrame, left: DataFrame) -> DataFrame:
    """Per month: rows before the purge, deleted, held, and what the table ``left`` still holds."""
    before = marked.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("expired") & ~F.col("held")).alias("rows_deleted"),
        F.count_if("held").alias("rows_held"))
    after = left.groupBy("month").agg(F.count(F.lit(1)).alias("rows_left"))
    return before.join(after, "month", "left").select(
        "month", "rows_before", "rows_deleted", "rows_held", F.coalesce("rows_left", F.lit(0)).alias("rows_left"))
