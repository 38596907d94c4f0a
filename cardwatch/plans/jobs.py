"""Runnable monitoring jobs.

Every job takes a Spark session and the folder holding the input tables
(``card_txn``, ``card_holder``, ``chargeback``, ``spend_category``,
``rule_setting`` as ``<name>.parquet``) and returns its result as a
DataFrame.  Jobs whose purpose is to produce a stored table write it below
the session's output folder (see :mod:`cardwatch.session`) and return the
table as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import (
    baseline as baseline_ops, chargebacks, graph, merchants, models, profiling, quantiles,
    reports, rules, scoring, segments, sequences,
)
from cardwatch.operators.card_hours import attach_card_facts
from cardwatch.plans.storage import job_root
from cardwatch.session import join_path, use_utc
from cardwatch.sources import ingest, tables
from cardwatch.sources.sinks import union_all, write_table


def _tx(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.load_transactions(spark, root)


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return rules.flag_transactions(_tx(spark, root))


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.customer_risk_scores(_flagged(spark, root))


def _queue(spark: SparkSession, root: str) -> DataFrame:
    flagged = _flagged(spark, root)
    return reports.high_risk_customers(scoring.customer_risk_scores(flagged), flagged)


def _store(spark: SparkSession, root: str, job: str, table: str, df: DataFrame) -> DataFrame:
    return write_table(df, join_path(job_root(spark, root, job), table))


# --- load -------------------------------------------------------------------

def ingest_card_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Validate, normalise and de-duplicate the feed; store the clean table and the quarantine."""
    tx = _tx(spark, root)
    categories = tables.load_spend_categories(spark, root)
    _store(spark, root, "ingest", "quarantine", ingest.quarantine(tx, categories))
    return _store(spark, root, "ingest", "transactions", ingest.clean_transactions(tx, categories))


def quarantine_invalid_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row failing validation, with the first failed check; stored as the quarantine."""
    tx = _tx(spark, root)
    categories = tables.load_spend_categories(spark, root)
    return _store(spark, root, "quarantine", "quarantine", ingest.quarantine(tx, categories))


# --- core chain -------------------------------------------------------------

def build_customer_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each card's behavioural baseline over its whole history; stored as customer_baseline."""
    return _store(spark, root, "baseline", "customer_baseline",
                  baseline_ops.customer_baseline(_tx(spark, root)))


def flag_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction of a card with a baseline, with the five rule flags; stored as flagged_transactions."""
    return _store(spark, root, "flags", "flagged_transactions", _flagged(spark, root))


def score_customer_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per card: scored rules that caught one of its fraud rows, and its risk tier; stored as customer_risk_scores."""
    return _store(spark, root, "scores", "customer_risk_scores", _scores(spark, root))


def daily_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, flagged transactions and labelled fraud per UTC day; stored as daily_alert_summary."""
    return _store(spark, root, "daily", "daily_alert_summary",
                  reports.daily_alert_summary(_flagged(spark, root)))


def rule_performance(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, fraud among them and precision per rule; stored as rule_performance."""
    return _store(spark, root, "rule_performance", "rule_performance",
                  reports.rule_performance(_flagged(spark, root)))


def high_risk_customers(spark: SparkSession, root: str) -> DataFrame:
    """Investigation queue of High and Medium Risk cards with all-history spend; stored as high_risk_customers."""
    return _store(spark, root, "queue", "high_risk_customers", _queue(spark, root))


# --- single rules -----------------------------------------------------------

def amount_spike_flag(spark: SparkSession, root: str) -> DataFrame:
    """Rows more than three sample deviations above their card's mean amount."""
    return rules.amount_spike_flag(_tx(spark, root))


def max_amount_flag(spark: SparkSession, root: str) -> DataFrame:
    """Rows above their card's largest amount in the all-history baseline (never, by construction)."""
    return rules.max_amount_flag(_tx(spark, root))


def category_flag(spark: SparkSession, root: str) -> DataFrame:
    """Risky online purchases over 50 outside the card's usual category."""
    return rules.category_flag(_tx(spark, root))


def state_flag(spark: SparkSession, root: str) -> DataFrame:
    """Rows outside the state where the card transacts most."""
    return rules.state_flag(_tx(spark, root))


def velocity_flag(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a card in a UTC clock hour with more than three of its rows."""
    return rules.velocity_flag(_tx(spark, root))


def configured_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """One hit per transaction and enabled rule, parameters read from rule_setting."""
    return rules.configured_rule_flags(_tx(spark, root), tables.load_rule_settings(spark, root))


# --- profiling --------------------------------------------------------------

def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows in the raw feed."""
    return profiling.row_count(_tx(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cards, rows, labelled fraud and overall fraud rate of the raw feed."""
    return profiling.dataset_overview(_tx(spark, root))


def preview_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Ten raw rows for a first look."""
    return profiling.preview_transactions(_tx(spark, root))


def date_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest purchase time."""
    return profiling.date_range(_tx(spark, root))


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    """Distinct category values as delivered."""
    return profiling.distinct_categories(_tx(spark, root))


def fraud_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Fraud per category as a share of all rows."""
    return profiling.fraud_by_category(_tx(spark, root))


def fraud_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate within each state."""
    return profiling.fraud_by_state(_tx(spark, root))


def amount_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Amount statistics of fraudulent and legitimate rows."""
    return profiling.amount_by_label(_tx(spark, root))


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed column: NULLs, distinct values and values failing its format rule."""
    return profiling.data_quality_profile(_tx(spark, root), tables.load_spend_categories(spark, root))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Broken references between transactions, holders and chargebacks."""
    return profiling.orphan_reference_report(_tx(spark, root), tables.load_card_holders(spark, root),
                                             tables.load_chargebacks(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows arriving more than an hour, a day and a week late."""
    return profiling.late_arrival_report(_tx(spark, root))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids delivered more than once, with arrival span and distinct versions."""
    return profiling.duplicate_delivery_report(_tx(spark, root))


def fraud_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate per UTC hour of day."""
    return profiling.fraud_by_hour_of_day(_tx(spark, root))


def approx_dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows and fraud, approximate distinct cards and merchants."""
    return profiling.approx_dataset_overview(_tx(spark, root))


# --- validation views -------------------------------------------------------

def fraud_preview(spark: SparkSession, root: str) -> DataFrame:
    """Ten flagged rows, fraud first, with their flags."""
    return reports.fraud_preview(_flagged(spark, root))


def rule_summary(spark: SparkSession, root: str) -> DataFrame:
    """Alert volume of all rules and hit rates of four, in one row."""
    return reports.rule_summary(_flagged(spark, root))


def flag_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per rule and cards analysed, in one row."""
    return reports.flag_volumes(_flagged(spark, root))


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Cards per risk tier and the share with confirmed fraud."""
    return reports.risk_distribution(_scores(spark, root))


def baseline_preview(spark: SparkSession, root: str) -> DataFrame:
    """Five card baselines."""
    return reports.preview(baseline_ops.customer_baseline(_tx(spark, root)), 5, F.asc_nulls_first("cc_num"))


def daily_summary_preview(spark: SparkSession, root: str) -> DataFrame:
    """Five days of the daily alert summary."""
    return reports.preview(reports.daily_alert_summary(_flagged(spark, root)), 5,
                           F.asc_nulls_first("transaction_date"))


def investigation_queue_top(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-scoring cards of the investigation queue."""
    return reports.preview(_queue(spark, root), 5, F.desc("total_rules_triggered"), F.asc("cc_num"))


def rule_overlap_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Co-alerts of each pair of rules, to find redundant rules."""
    return reports.rule_overlap_matrix(_flagged(spark, root))


def monthly_rule_performance(spark: SparkSession, root: str) -> DataFrame:
    """Rule alerts and precision per UTC month."""
    return reports.monthly_rule_performance(_flagged(spark, root))


def rule_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, precision and recall of the spike and velocity rules over a threshold grid."""
    tx = _tx(spark, root)
    facts = baseline_ops.customer_baseline(tx).select(
        "cc_num", "avg_transaction_amount", "stdev_transaction_amount")
    return reports.rule_threshold_sweep(attach_card_facts(tx, facts))


def card_rule_hit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per card: alerts per rule, fraud rows and first and last alert time."""
    return reports.card_rule_hit_summary(_flagged(spark, root))


def fraud_detection_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per card with fraud: time from its first fraud row to the first alert at or after it."""
    return reports.fraud_detection_delay(_flagged(spark, root))


def stratified_alert_sample(spark: SparkSession, root: str) -> DataFrame:
    """An exact one-percent random sample of each rule's alerts for review."""
    return reports.stratified_alert_sample(_flagged(spark, root))


def label_free_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Risk tiers from alerts alone, usable before fraud is confirmed."""
    return scoring.label_free_risk_score(_flagged(spark, root))


# --- enrichment and merchants ----------------------------------------------

def channel_fraud_rates(spark: SparkSession, root: str) -> DataFrame:
    """Fraud volume and rate per purchase channel."""
    return segments.channel_fraud_rates(_tx(spark, root), tables.load_spend_categories(spark, root))


def enriched_investigation_queue(spark: SparkSession, root: str) -> DataFrame:
    """Investigation queue with holder name, home, age and card age."""
    return segments.enriched_investigation_queue(_queue(spark, root), tables.load_card_holders(spark, root))


def fraud_by_holder_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate by the holder's age band at purchase."""
    return segments.fraud_by_holder_age_band(_tx(spark, root), tables.load_card_holders(spark, root))


def card_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per card: rows in each of the fourteen spend categories."""
    return segments.card_category_mix(_tx(spark, root), tables.load_spend_categories(spark, root))


def fraud_rollup_month_category(spark: SparkSession, root: str) -> DataFrame:
    """Fraud by month and category with month subtotals and a grand total."""
    return segments.fraud_rollup_month_category(_tx(spark, root))


def home_state_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Rows outside the holder's registered home state."""
    return segments.home_state_anomaly(_tx(spark, root), tables.load_card_holders(spark, root))


def merchant_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: volume, cards, fraud and fraud rate."""
    return merchants.merchant_risk_profile(_tx(spark, root))


def top_fraud_merchants(spark: SparkSession, root: str) -> DataFrame:
    """The twenty merchants with the most fraud."""
    return merchants.top_fraud_merchants(_tx(spark, root))


def common_point_of_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Merchants where cards shopped shortly before their first fraud."""
    return merchants.common_point_of_purchase(_tx(spark, root))


def merchant_card_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of cards linked through merchants where they suffered fraud."""
    return graph.merchant_card_components(_tx(spark, root))


# --- sequences --------------------------------------------------------------

def impossible_travel_flag(spark: SparkSession, root: str) -> DataFrame:
    """Rows in another state than the card's previous row less than an hour earlier."""
    return sequences.impossible_travel_flag(_tx(spark, root))


def sliding_hour_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Each row's count of the card's rows in the preceding hour, with a burst flag."""
    return sequences.sliding_hour_velocity(_tx(spark, root))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each card's alerts grouped into episodes separated by more than an hour."""
    return sequences.alert_episodes(_flagged(spark, root))


def card_daily_spend_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Card-days spending more than three times the card's daily average."""
    return sequences.card_daily_spend_anomaly(_tx(spark, root))


def rolling_30d_card_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 30-day activity per card and active day."""
    return sequences.rolling_30d_card_baseline(_tx(spark, root))


def top3_category_flag(spark: SparkSession, root: str) -> DataFrame:
    """Category rule against the card's three usual categories."""
    return sequences.top3_category_flag(_tx(spark, root))


def first_seen_category_flag(spark: SparkSession, root: str) -> DataFrame:
    """A card's first purchase in a risky category, after earlier history."""
    return sequences.first_seen_category_flag(_tx(spark, root))


# --- prior baseline ---------------------------------------------------------

PRIOR_CUTOFF = "2024-01-01 00:00:00"


def flag_against_prior_baseline(spark: SparkSession, root: str, cutoff: str = PRIOR_CUTOFF) -> DataFrame:
    """Rows after the cutoff flagged against a baseline from earlier rows only."""
    return rules.flag_against_prior_baseline(_tx(spark, root), cutoff)


# --- chargebacks ------------------------------------------------------------

def chargeback_case_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every chargeback case, upserted by case id."""
    from cardwatch.plans.incremental import upsert_case_status
    return upsert_case_status(spark, root)


def chargeback_label_merge(spark: SparkSession, root: str) -> DataFrame:
    """Fraud labels updated from confirmed chargebacks, with what changed."""
    from cardwatch.plans.incremental import merge_chargeback_labels
    return merge_chargeback_labels(spark, root)


def chargeback_rule_precision(spark: SparkSession, root: str) -> DataFrame:
    """Rule precision against chargeback confirmations."""
    return chargebacks.chargeback_rule_precision(_flagged(spark, root), tables.load_chargebacks(spark, root))


def chargeback_alert_recall(spark: SparkSession, root: str) -> DataFrame:
    """Share of charged-back transactions each rule alerted on."""
    return chargebacks.chargeback_alert_recall(_flagged(spark, root), tables.load_chargebacks(spark, root))


# --- approximate ------------------------------------------------------------

def approx_amount_percentiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount quantiles per spend category."""
    return quantiles.approx_amount_percentiles_by_category(_tx(spark, root))


def approx_card_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount quantiles per card."""
    return quantiles.approx_card_amount_percentiles(_tx(spark, root))


def approx_distinct_merchants_per_card(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct merchants per card."""
    return quantiles.approx_distinct_merchants_per_card(_tx(spark, root))


def approx_chargeback_latency(spark: SparkSession, root: str) -> DataFrame:
    """Approximate days from purchase to chargeback per reason code."""
    return quantiles.approx_chargeback_latency(_tx(spark, root), tables.load_chargebacks(spark, root))


# --- models -----------------------------------------------------------------

def card_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Five behavioural card segments by k-means on baseline features."""
    return models.card_segments(baseline_ops.customer_baseline(_tx(spark, root)))


def learned_rule_weights(spark: SparkSession, root: str) -> DataFrame:
    """Logistic-regression weights of the five rule flags."""
    return models.learned_rule_weights(_flagged(spark, root))


def fraud_classifier_score(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted fraud scores for rows after the cutoff."""
    return models.fraud_classifier_score(_tx(spark, root))


def report_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per named DataFrame: ``(table_name, row_count)``."""
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                        .select(F.lit(name).alias("table_name"), "row_count")
                      for name, df in frames.items()])
