"""Reporting views over the flagged transactions and the risk scores.

Rule-level reports aggregate once and reshape afterwards: one global (or
per-month) aggregate computes every rule's alert and hit counts side by
side, and ``inline`` turns that row into one row per rule.  A five-branch
union would scan the flagged view five times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.functions.columns import flag, hit, month_start, pct, utc_date
from cardwatch.operators.card_hours import attach_card_facts
from cardwatch.operators.rules import DEFAULT_RULES, FLAG_COLUMNS, Rule
from cardwatch.operators.scoring import HIGH, MEDIUM


def any_flag(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """1 when at least one of the rules' flags is 1."""
    return flag(F.greatest(*[F.col(r.flag_column) for r in rules]) == 1)


def daily_alert_summary(flagged: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Per UTC calendar day: transactions, flagged transactions and labelled fraud.

    ``conf_fruad`` keeps the column name dashboards already use.
    """
    return flagged.groupBy(utc_date("trans_date_trans_time").alias("transaction_date")).agg(
        F.count("trans_num").alias("total_trans"),
        F.sum(any_flag(rules)).cast("long").alias("total_flagged_transactions"),
        F.sum("is_fraud").cast("long").alias("conf_fruad"),
    )


def _rule_rows(measures: list[Column]) -> Column:
    return F.inline(F.array(*measures))


def rule_performance(flagged: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """One row per rule: alerts raised, alerts that were fraud, and precision in percent.

    On empty input the rows remain, with NULL measures.
    """
    totals = flagged.agg(
        *[F.sum(r.flag_column).cast("long").alias(f"_alerts_{i}") for i, r in enumerate(rules)],
        *[F.sum(hit(r.flag_column)).cast("long").alias(f"_hits_{i}") for i, r in enumerate(rules)],
    )
    rows = [F.struct(
        F.lit(r.name).alias("rule_name"),
        F.col(f"_alerts_{i}").alias("total_alerts"),
        F.col(f"_hits_{i}").alias("confirmed_fraud"),
        pct(F.col(f"_hits_{i}"), F.col(f"_alerts_{i}")).alias("hit_rate_pct"),
    ) for i, r in enumerate(rules)]
    return totals.select(_rule_rows(rows))


def monthly_rule_performance(flagged: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rule alerts, hits and precision per UTC calendar month (NULL time: month NULL)."""
    totals = flagged.groupBy(month_start("trans_date_trans_time").alias("month")).agg(
        *[F.sum(r.flag_column).cast("long").alias(f"_alerts_{i}") for i, r in enumerate(rules)],
        *[F.sum(hit(r.flag_column)).cast("long").alias(f"_hits_{i}") for i, r in enumerate(rules)],
    )
    rows = [F.struct(
        F.lit(r.name).alias("rule_name"),
        F.col(f"_alerts_{i}").alias("total_alerts"),
        F.col(f"_hits_{i}").alias("confirmed_fraud"),
        pct(F.col(f"_hits_{i}"), F.col(f"_alerts_{i}")).alias("hit_rate_pct"),
    ) for i, r in enumerate(rules)]
    return totals.select("month", _rule_rows(rows))


def high_risk_customers(scores: DataFrame, flagged: DataFrame,
                        labels: Sequence[str] = (HIGH, MEDIUM)) -> DataFrame:
    """Investigation queue: cards in the given tiers with their all-history spending.

    The flagged rows are aggregated per card before the join, so the join
    is one-to-one between two card-sized tables.
    """
    spend = flagged.groupBy("cc_num").agg(
        F.count("trans_num").alias("total_transactions"),
        F.sum("amt").alias("total_amount_spent"),
        F.count("amt").alias("_amt_count"),
    )
    queue = scores.where(F.col("risk_label").isin(*labels))
    return queue.join(spend, "cc_num", "inner").select(
        "cc_num", "risk_label", "total_rules_triggered", "confirmed_fraud",
        "total_transactions",
        F.col("total_amount_spent").cast("decimal(28,2)").alias("total_amount_spent"),
        F.try_divide(F.col("total_amount_spent").cast("double"),
                     F.col("_amt_count").cast("double")).alias("avg_transaction_amount"),
    )


def fraud_preview(flagged: DataFrame, n: int = 10) -> DataFrame:
    """``n`` flagged rows, fraud first (NULL labels last), with their five flags."""
    return (flagged.orderBy(F.desc_nulls_last("is_fraud"), F.asc_nulls_first("trans_num"))
                   .limit(n)
                   .select("trans_num", "cc_num", "amt", "category", "state", "is_fraud",
                           *FLAG_COLUMNS))


def rule_summary(flagged: DataFrame) -> DataFrame:
    """One row: alert volume of all five rules and hit rates of four of them."""
    volume_names = ["total_amount_flags", "total_max_flags", "total_category_flags",
                    "total_state_flags", "total_velocity_flags"]
    rate_names = {"amount_spike_flag": "amount_spike_hit_rate", "category_flag": "category_hit_rate",
                  "state_flag": "state_hit_rate", "velocity_flag": "velocity_hit_rate"}
    totals = flagged.agg(
        *[F.sum(c).cast("long").alias(n) for c, n in zip(FLAG_COLUMNS, volume_names)],
        *[F.sum(hit(c)).cast("long").alias(f"_hits_{c}") for c in rate_names],
    )
    return totals.select(
        *volume_names,
        *[pct(F.col(f"_hits_{c}"), F.col(volume_names[FLAG_COLUMNS.index(c)])).alias(n)
          for c, n in rate_names.items()],
    )


def flag_volumes(flagged: DataFrame) -> DataFrame:
    """One row: alerts per rule and the number of cards analysed."""
    names = ["total_amount_spike_flags", "total_max_amount_flags", "total_category_flags",
             "total_state_flags", "total_velocity_flags"]
    return flagged.agg(
        *[F.sum(c).cast("long").alias(n) for c, n in zip(FLAG_COLUMNS, names)],
        F.count_distinct("cc_num").alias("total_customers_analyzed"),
    )


def risk_distribution(scores: DataFrame) -> DataFrame:
    """Cards per risk tier and the share of them with confirmed fraud, largest tier first."""
    return (scores.groupBy("risk_label")
                  .agg(F.count(F.lit(1)).alias("customer_count"),
                       F.sum("confirmed_fraud").cast("long").alias("confirmed_fraud_customers"))
                  .select("risk_label", "customer_count", "confirmed_fraud_customers",
                          pct(F.col("confirmed_fraud_customers"), F.col("customer_count"))
                          .alias("fraud_confirmation_rate"))
                  .orderBy(F.desc("customer_count"), "risk_label"))


def preview(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """``n`` rows of ``df`` in a stable order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def rule_overlap_matrix(flagged: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """For each unordered pair of rules: co-alerts, co-alerts on fraud, and alerts of the first only."""
    pairs = [(i, j) for i in range(len(rules)) for j in range(i + 1, len(rules))]
    aggs = []
    for i, j in pairs:
        a, b = F.col(rules[i].flag_column), F.col(rules[j].flag_column)
        both = (a == 1) & (b == 1)
        aggs += [
            F.sum(flag(both)).cast("long").alias(f"_both_{i}_{j}"),
            F.sum(flag(both & (F.col("is_fraud") == 1))).cast("long").alias(f"_fraud_{i}_{j}"),
            F.sum(flag((a == 1) & (b == 0))).cast("long").alias(f"_only_{i}_{j}"),
        ]
    totals = flagged.agg(*aggs)
    rows = [F.struct(
        F.lit(rules[i].name).alias("rule_a"), F.lit(rules[j].name).alias("rule_b"),
        F.coalesce(F.col(f"_both_{i}_{j}"), F.lit(0).cast("long")).alias("both_alerts"),
        F.coalesce(F.col(f"_fraud_{i}_{j}"), F.lit(0).cast("long")).alias("both_fraud"),
        F.coalesce(F.col(f"_only_{i}_{j}"), F.lit(0).cast("long")).alias("only_a"),
    ) for i, j in pairs]
    return totals.select(_rule_rows(rows))


def card_rule_hit_summary(flagged: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Per card: rows, alerts per rule, rows with any alert, fraud rows, first and last alert time."""
    alert_time = F.when(any_flag(rules) == 1, F.col("trans_date_trans_time"))
    return flagged.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("amount_spike_flag").cast("long").alias("amount_spike_alerts"),
        F.sum("category_flag").cast("long").alias("category_alerts"),
        F.sum("state_flag").cast("long").alias("state_alerts"),
        F.sum("velocity_flag").cast("long").alias("velocity_alerts"),
        F.sum(any_flag(rules)).cast("long").alias("any_alert_rows"),
        F.sum(flag(F.col("is_fraud") == 1)).cast("long").alias("fraud_rows"),
        F.min(alert_time).alias("first_alert_at"),
        F.max(alert_time).alias("last_alert_at"),
    )


SAMPLE_BUCKETS = 65536


def stratified_alert_sample(flagged: DataFrame, fraction: float = 0.01, seed: int = 17,
                            rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Exactly ``ceil(fraction * a)`` of each rule's ``a`` alerts, uniformly without replacement.

    Each alert gets a pseudo-random 64-bit key from a seeded hash of its
    content, and a rule keeps the alerts with the smallest keys.  No task
    ever sorts all alerts of a rule: keys fall into ``SAMPLE_BUCKETS``
    buckets, bucket sizes come from a map-side-combined count, a running sum
    over that small table finds how many alerts each bucket contributes, and
    only the one boundary bucket per rule is ranked by key.  Keys depend on
    row content only, so a recomputed task draws the same sample.
    """
    alerts = flagged.select(
        F.explode(F.array(*[
            F.when(F.col(r.flag_column) == 1, F.lit(r.name)) for r in rules
        ])).alias("rule_name"),
        "trans_num", "cc_num", "amt", "is_fraud", "trans_date_trans_time", "category",
        "state", "merchant",
    ).where(F.col("rule_name").isNotNull())
    # Exact copies are counted and told apart by number, so each is drawn on its own.
    copies = alerts.groupBy(*alerts.columns).agg(F.count(F.lit(1)).alias("_copies"))
    alerts = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_copies")
    key = F.xxhash64(F.lit(seed), *alerts.columns)
    keyed = alerts.withColumn("_key", key).withColumn("_bucket", F.pmod(F.col("_key"), F.lit(SAMPLE_BUCKETS)))
    sizes = keyed.groupBy("rule_name", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_rule = Window.partitionBy("rule_name")
    running = by_rule.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quota = F.ceil(F.sum("_n").over(by_rule) * F.lit(fraction))
    take = (sizes.withColumn("_before", F.sum("_n").over(running) - F.col("_n"))
                 .withColumn("_take", F.least(F.col("_n"), F.greatest(quota - F.col("_before"), F.lit(0))))
                 .where(F.col("_take") > 0)
                 .select("rule_name", "_bucket", "_take"))
    # At most one row per rule and bucket: a fixed bound, safe to broadcast.
    chosen = keyed.join(F.broadcast(take), ["rule_name", "_bucket"])
    rank = F.row_number().over(Window.partitionBy("rule_name", "_bucket").orderBy("_key", "trans_num", "_copy"))
    return (chosen.withColumn("_rank", rank)
                  .where(F.col("_rank") <= F.col("_take"))
                  .select("rule_name", "trans_num", "cc_num", "amt", "is_fraud"))


def rule_threshold_sweep(tx_rows: DataFrame,
                         z_limits: Sequence[float] = (2.0, 2.5, 3.0, 3.5, 4.0),
                         hour_limits: Sequence[int] = (2, 3, 4, 5, 6)) -> DataFrame:
    """Alerts, hits, precision and recall of the spike and velocity rules across thresholds.

    ``tx_rows`` are transaction rows with the baseline mean, deviation and
    ``_hour_rows`` attached (see :func:`cardwatch.operators.card_hours.attach_card_facts`).
    All thresholds are evaluated in a single aggregate.
    """
    z = F.try_divide(F.col("amt").cast("double") - F.col("avg_transaction_amount"),
                     F.col("stdev_transaction_amount"))
    fraud = F.col("is_fraud") == 1
    grid = [("Amount Spike", float(t), z > F.lit(t)) for t in z_limits] + \
           [("Velocity", float(t), F.col("_hour_rows") > F.lit(t)) for t in hour_limits]
    aggs = [F.sum(flag(fraud)).cast("long").alias("_positives")]
    for k, (_, _, p) in enumerate(grid):
        aggs += [F.sum(flag(p)).cast("long").alias(f"_alerts_{k}"),
                 F.sum(flag(p & fraud)).cast("long").alias(f"_hits_{k}")]
    totals = tx_rows.agg(*aggs)
    rows = [F.struct(
        F.lit(name).alias("rule_name"), F.lit(t).cast("double").alias("threshold"),
        F.coalesce(F.col(f"_alerts_{k}"), F.lit(0).cast("long")).alias("alerts"),
        F.coalesce(F.col(f"_hits_{k}"), F.lit(0).cast("long")).alias("hits"),
        pct(F.col(f"_hits_{k}"), F.col(f"_alerts_{k}")).alias("hit_rate_pct"),
        pct(F.col(f"_hits_{k}"), F.col("_positives")).alias("recall_pct"),
    ) for k, (name, t, _) in enumerate(grid)]
    return totals.select(_rule_rows(rows))


__all__ = [
    "daily_alert_summary", "rule_performance", "monthly_rule_performance", "high_risk_customers",
    "fraud_preview", "rule_summary", "flag_volumes", "risk_distribution", "preview",
    "rule_overlap_matrix", "card_rule_hit_summary", "stratified_alert_sample",
    "rule_threshold_sweep", "any_flag", "fraud_detection_delay",
]


def fraud_detection_delay(flagged: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Per card with fraud: how long after its first fraud row the rules first alerted.

    ``first_alert_at`` is the earliest alert (any rule) at or after the first
    fraud time, NULL if the rules never alerted from then on;
    ``fraud_rows_before_alert`` counts the card's timed fraud rows strictly
    before that alert (all of them when there is none).  The first fraud time is a
    per-card aggregate attached through the card-hour join.
    """
    ts = F.col("trans_date_trans_time")
    first_fraud = (flagged.where((F.col("is_fraud") == 1) & ts.isNotNull())
                          .groupBy("cc_num").agg(F.min(ts).alias("first_fraud_at")))
    rows = attach_card_facts(flagged, first_fraud)
    alert_after = F.when((any_flag(rules) == 1) & (ts >= F.col("first_fraud_at")), ts)
    per_card = rows.groupBy("cc_num", "first_fraud_at").agg(F.min(alert_after).alias("first_alert_at"))
    fraud_rows = attach_card_facts(flagged.where((F.col("is_fraud") == 1) & ts.isNotNull()), per_card)
    before = fraud_rows.groupBy("cc_num").agg(F.sum(flag(
        F.col("first_alert_at").isNull() | (ts < F.col("first_alert_at")))).cast("long")
        .alias("fraud_rows_before_alert"))
    delay = F.unix_micros(F.col("first_alert_at")) - F.unix_micros(F.col("first_fraud_at"))
    return per_card.join(before, "cc_num", "left").select(
        "cc_num", "first_fraud_at", "first_alert_at",
        ((delay - F.pmod(delay, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long").alias("detection_delay_seconds"),
        F.coalesce(F.col("fraud_rows_before_alert"), F.lit(0).cast("long")).alias("fraud_rows_before_alert"),
    )
