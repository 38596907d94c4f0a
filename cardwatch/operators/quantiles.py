"""Approximate quantiles and distinct counts that scale to any data size.

``percentile_approx`` keeps a Greenwald-Khanna summary per group whose size
depends on the accuracy, not on the group's row count, and merges partial
summaries map-side; ``approx_count_distinct`` is HyperLogLog++.  Both are
therefore safe for a card or category holding a large share of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import norm_category

ACCURACY = 10000


def approx_amount_percentiles_by_category(tx: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per normalised category: amount count and approximate p50, p90 and p99."""
    rows = tx.where(F.col("category").isNotNull()).withColumn("_cat", norm_category("category"))
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.col("_cat").alias("category")).agg(
        F.count("amt").alias("n"), q.alias("_q"),
    ).select("category", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_card_amount_percentiles(tx: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per card: amount count and approximate p50, p95 and p99."""
    rows = tx.where(F.col("cc_num").isNotNull() & F.col("amt").isNotNull())
    q = F.percentile_approx("amt", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("cc_num").agg(F.count("amt").alias("n"), q.alias("_q")).select(
        "cc_num", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def approx_distinct_merchants_per_card(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per card: rows and a HyperLogLog++ estimate of distinct merchants."""
    return tx.where(F.col("cc_num").isNotNull()).groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.least(F.approx_count_distinct("merchant", rsd), F.count("merchant")).alias("approx_distinct_merchants"),
    )


def approx_chargeback_latency(tx: DataFrame, chargebacks: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile days from purchase to chargeback filing per reason code.

    A case counts once, with the transaction and reason of its earliest
    record; its purchase time is the earliest time among rows with that id.
    """
    first = chargebacks.groupBy("case_id").agg(F.min(F.struct(
        F.col("updated_at"), F.col("trans_num").isNotNull().alias("_has_id"), F.col("trans_num"),
        F.col("reason_code"), F.col("filed_at"))).alias("_r"))
    cases = first.select("case_id", F.col("_r.trans_num").alias("trans_num"),
                         F.upper(F.col("_r.reason_code")).alias("reason_code"),
                         F.col("_r.filed_at").alias("filed_at"))
    bought = (tx.where(F.col("trans_num").isNotNull() & F.col("trans_date_trans_time").isNotNull())
                .groupBy("trans_num").agg(F.min("trans_date_trans_time").alias("_bought")))
    measured = cases.join(bought, "trans_num").withColumn(
        "_days", (F.unix_micros("filed_at") - F.unix_micros("_bought")).cast("double") / F.lit(86400.0 * 1e6))
    q = F.percentile_approx("_days", [0.5, 0.9], accuracy)
    return measured.groupBy("reason_code").agg(F.count(F.lit(1)).alias("cases"), q.alias("_q")).select(
        "reason_code", "cases", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))
