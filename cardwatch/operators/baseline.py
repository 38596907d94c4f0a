"""Per-card behavioural baseline.

One row per card over its whole history: amount statistics, activity
rates, breadth and the modal category, state and hour.  It is the
reference point every detection rule compares a transaction against.

Plan: two ``groupBy("cc_num")`` aggregates joined one-to-one on the card.
The first holds sums, counts, extremes, the sample deviation and the
modes; all combine map-side, so even a card holding a third of all rows
sends one partial row per task.  The second holds the three exact
distinct counts, which Catalyst rewrites into an ``Expand`` whose first
shuffle is keyed by the distinct value as well, spreading a hot card's
merchants over many tasks.  Kept apart, each aggregate stays on its fast
path (hash aggregation); mixed into one, the distinct rewrite would push
the modes through sort-based aggregation of the expanded rows.  The modes use ``mode`` over one-field structs: the buffer is a
value -> count map bounded by the number of distinct categories, states or
hours, and a struct never is NULL, so a NULL value competes like any other
and deterministic ordering breaks ties towards the lowest value, NULL
lowest of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import ratio, utc_date, utc_hour

BASELINE_COLUMNS = [
    "cc_num",
    "avg_transaction_amount",
    "stdev_transaction_amount",
    "max_transaction_amount",
    "total_transactions",
    "avg_daily_transaction_count",
    "avg_daily_spend",
    "count_distinct_merchants",
    "count_distinct_categories",
    "count_distinct_states",
    "most_frequent_category",
    "most_frequent_state",
    "most_frequent_hour",
]


def modal_value(c: Column) -> Column:
    """Most frequent value of ``c``; NULL counts as a value, ties go to the lowest, NULL lowest."""
    return F.mode(F.struct(c.alias("v")), True).getField("v")


def customer_baseline(tx: DataFrame, time_col: str = "trans_date_trans_time") -> DataFrame:
    """Behavioural baseline of every card in ``tx`` (all rows count, fraud included).

    ``span`` is the number of UTC date boundaries between the card's first and
    last transaction; the daily rates divide by it and are NULL when it is 0.
    A NULL card number forms one group whose modes are NULL.
    """
    ts = F.col(time_col)
    measures = tx.groupBy("cc_num").agg(
        F.sum("amt").alias("_amt_sum"),
        F.count("amt").alias("_amt_count"),
        F.stddev_samp("amt").alias("stdev_transaction_amount"),
        F.max("amt").alias("max_transaction_amount"),
        F.count("trans_num").alias("total_transactions"),
        F.datediff(F.max(utc_date(ts)), F.min(utc_date(ts))).alias("_span"),
        modal_value(F.col("category")).alias("_mode_category"),
        modal_value(F.col("state")).alias("_mode_state"),
        modal_value(utc_hour(ts)).alias("_mode_hour"),
    )
    breadth = tx.groupBy("cc_num").agg(
        F.count_distinct("merchant").alias("count_distinct_merchants"),
        F.count_distinct("category").alias("count_distinct_categories"),
        F.count_distinct("state").alias("count_distinct_states"),
    )
    grouped = measures.join(breadth, measures["cc_num"].eqNullSafe(breadth["cc_num"])).drop(breadth["cc_num"])
    keyed = F.col("cc_num").isNotNull()
    span = F.when(F.col("_span") != 0, F.col("_span"))
    return grouped.select(
        "cc_num",
        ratio(F.col("_amt_sum"), F.col("_amt_count")).alias("avg_transaction_amount"),
        "stdev_transaction_amount",
        "max_transaction_amount",
        "total_transactions",
        ratio(F.col("total_transactions"), span).alias("avg_daily_transaction_count"),
        ratio(F.col("_amt_sum"), span).alias("avg_daily_spend"),
        "count_distinct_merchants",
        "count_distinct_categories",
        "count_distinct_states",
        F.when(keyed, F.col("_mode_category")).alias("most_frequent_category"),
        F.when(keyed, F.col("_mode_state")).alias("most_frequent_state"),
        F.when(keyed, F.col("_mode_hour")).cast("int").alias("most_frequent_hour"),
    )
