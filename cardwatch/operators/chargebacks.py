"""Chargeback case tracking and the labels it confirms.

A case's current record is its latest ``updated_at``; among records tied
there the decision order confirmed_fraud, rejected, withdrawn, opened
wins.  The pick is a ``min`` over a struct key in one aggregate per case,
so no case history is collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import flag, pct
from cardwatch.operators.rules import DEFAULT_RULES, Rule

# Status precedence among records sharing the latest update time.
STATUS_ORDER = ("confirmed_fraud", "rejected", "withdrawn", "opened")
CONFIRMED = "confirmed_fraud"


def status_rank(status: Column) -> Column:
    rank = F.lit(len(STATUS_ORDER))
    for i, s in reversed(list(enumerate(STATUS_ORDER))):
        rank = F.when(status == s, F.lit(i)).otherwise(rank)
    return rank


def case_status(chargebacks: DataFrame) -> DataFrame:
    """One row per case: its current record, record count and whether it is decided."""
    pick = F.min(F.struct(
        (-F.unix_micros("updated_at")).alias("_neg_updated"),
        status_rank(F.col("status")).alias("_rank"),
        F.col("trans_num"), F.col("cc_num"), F.col("filed_at"), F.col("updated_at"),
        F.col("status"), F.col("reason_code"), F.col("disputed_amt"),
    )).alias("_cur")
    per_case = chargebacks.groupBy("case_id").agg(pick, F.count(F.lit(1)).alias("records"))
    return per_case.select(
        "case_id",
        *[F.col(f"_cur.{c}").alias(c) for c in ("trans_num", "cc_num", "filed_at", "updated_at", "status")],
        F.upper(F.col("_cur.reason_code")).alias("reason_code"),
        F.col("_cur.disputed_amt").alias("disputed_amt"),
        "records",
        (F.col("_cur.status") != "opened").alias("decided"),
    )


def confirmed_transactions(chargebacks: DataFrame) -> DataFrame:
    """Distinct transaction ids whose case currently stands at ``confirmed_fraud``."""
    return (case_status(chargebacks)
            .where((F.col("status") == CONFIRMED) & F.col("trans_num").isNotNull())
            .select("trans_num").distinct()
            .withColumn("_confirmed", F.lit(True)))


def with_confirmation(tx: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """``tx`` with ``_confirmed``: whether a chargeback confirms the row's transaction as fraud.

    Rows without an id can match nothing.  They take a key from their card
    and time for the join, so that they do not all meet in one task.
    """
    no_id = F.xxhash64("cc_num", "trans_date_trans_time").cast("string")
    confirmed = confirmed_transactions(chargebacks).withColumnRenamed("trans_num", "_key")
    joined = tx.withColumn("_key", F.coalesce("trans_num", no_id)).join(confirmed, "_key", "left").drop("_key")
    return joined.withColumn("_confirmed", F.col("_confirmed").isNotNull() & F.col("trans_num").isNotNull())


def chargeback_label_merge(tx: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Per transaction id: label before, label after the chargeback decisions, and whether it changed."""
    labels = (tx.where(F.col("trans_num").isNotNull())
                .groupBy("trans_num").agg(F.max("is_fraud").alias("is_fraud_before")))
    merged = labels.join(confirmed_transactions(chargebacks), "trans_num", "left")
    after = F.when(F.col("_confirmed"), F.lit(1)).otherwise(F.col("is_fraud_before"))
    return merged.select(
        "trans_num", F.col("is_fraud_before").cast("int").alias("is_fraud_before"),
        after.cast("int").alias("is_fraud"),
        (~after.eqNullSafe(F.col("is_fraud_before"))).alias("changed"),
    )


def relabel_transactions(tx: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """``tx`` with ``is_fraud`` set to 1 on transactions confirmed by a chargeback."""
    return with_confirmation(tx, chargebacks).select(*[
        F.when(F.col("_confirmed"), F.lit(1)).otherwise(F.col("is_fraud")).cast("int").alias("is_fraud")
        if c == "is_fraud" else F.col(c) for c in tx.columns])


def chargeback_rule_precision(flagged: DataFrame, chargebacks: DataFrame,
                              rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Per rule: alerts, alerts confirmed by a chargeback, and that precision in percent."""
    totals = with_confirmation(flagged, chargebacks).agg(
        *[F.sum(r.flag_column).cast("long").alias(f"_alerts_{i}") for i, r in enumerate(rules)],
        *[F.sum(flag((F.col(r.flag_column) == 1) & F.col("_confirmed"))).cast("long").alias(f"_cb_{i}")
          for i, r in enumerate(rules)],
    )
    rows = [F.struct(
        F.lit(r.name).alias("rule_name"),
        F.col(f"_alerts_{i}").alias("total_alerts"),
        F.col(f"_cb_{i}").alias("chargeback_confirmed"),
        pct(F.col(f"_cb_{i}"), F.col(f"_alerts_{i}")).alias("precision_pct"),
    ) for i, r in enumerate(rules)]
    return totals.select(F.inline(F.array(*rows)))


def chargeback_alert_recall(flagged: DataFrame, chargebacks: DataFrame,
                            rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Per rule, and for any rule: how many charged-back transactions it alerted on.

    The complement of :func:`chargeback_rule_precision`: of the flagged-view
    rows confirmed as fraud by a chargeback, the share each rule caught.
    """
    confirmed = confirmed_transactions(chargebacks)
    charged = flagged.join(confirmed, "trans_num", "inner")
    any_rule = F.greatest(*[F.col(r.flag_column) for r in rules])
    totals = charged.agg(
        F.count(F.lit(1)).alias("_charged"),
        *[F.sum(r.flag_column).cast("long").alias(f"_caught_{i}") for i, r in enumerate(rules)],
        F.sum(flag(any_rule == 1)).cast("long").alias("_caught_any"),
    )
    names = [(r.name, f"_caught_{i}") for i, r in enumerate(rules)] + [("Any rule", "_caught_any")]
    rows = [F.struct(
        F.lit(name).alias("rule_name"),
        F.col("_charged").alias("charged_back_rows"),
        F.coalesce(F.col(col), F.lit(0).cast("long")).alias("caught_rows"),
        pct(F.coalesce(F.col(col), F.lit(0)), F.col("_charged")).alias("recall_pct"),
    ) for name, col in names]
    return totals.select(F.inline(F.array(*rows)))
