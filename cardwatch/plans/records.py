"""Jobs that store lasting records: versions, the merchant table, extracts and published results."""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import month_start
from cardwatch.operators import accounting, baseline, chargebacks, extract, fraud_rings, investigation, merchant_directory, merchants, patterns, reports, retention, rules, scoring, versions
from cardwatch.plans.pipeline import VIEW_NAMES
from cardwatch.plans.storage import job_root, read_current, write_next_version
from cardwatch.session import join_path, output_dir, use_utc
from cardwatch.sources import ingest, tables
from cardwatch.sources.sinks import is_complete, replace_partitions, union_all, write_table


def transaction_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each transaction as corrections arrived; stored as the history table."""
    use_utc(spark)
    history = versions.transaction_versions(tables.load_transactions(spark, root))
    return write_table(history, join_path(job_root(spark, root, "history"), "transaction_versions"))


def update_merchant_directory(spark: SparkSession, tx: DataFrame, folder: str) -> DataFrame:
    """Write the merchant table of ``tx``; merchants met in an earlier run over ``folder`` keep their ids.

    The ids are stored first, as a new version beside the old one, so a run
    that stops in between gives no id twice.
    """
    names = write_table(merchant_directory.merchant_directory(tx), join_path(folder, "names"))
    ids_table = join_path(folder, "ids")
    ids = write_next_version(merchant_directory.extend_ids(read_current(spark, ids_table), names), ids_table)
    table = names.join(ids, "merchant_key").select("merchant_id", "display_name", "spellings", "main_category", "first_seen", "last_seen")
    return write_table(table, join_path(folder, "merchants"))


def build_merchant_directory(spark: SparkSession, root: str) -> DataFrame:
    """The merchant table the feed lacks, with lasting ids."""
    use_utc(spark)
    return update_merchant_directory(spark, tables.load_transactions(spark, root), job_root(spark, root, "merchant_directory"))


def merchant_card_components_sql(spark: SparkSession, root: str) -> DataFrame:
    """Groups of cards linked by fraud at shared merchants, by a second method."""
    use_utc(spark)
    return fraud_rings.fraud_rings(tables.load_transactions(spark, root))


def token_secret(spark: SparkSession, folder: str) -> DataFrame:
    """The secret behind card tokens (one row), made up on first use and kept from then on.

    ``folder`` must be closed to readers of the extracts.
    """
    if not is_complete(spark, folder):
        write_table(spark.createDataFrame([(secrets.token_hex(32),)], "secret string"), folder)
    return spark.read.parquet(folder)


def tokenised_transaction_extract(spark: SparkSession, root: str, secret_folder: str | None = None) -> DataFrame:
    """Transactions with tokens for card numbers, written for dashboards and outside analysts.

    The secret lies in ``secret_folder``, by default ``secrets`` in the
    output folder, apart from all extracts.
    """
    use_utc(spark)
    secret = token_secret(spark, secret_folder or join_path(output_dir(spark), "secrets", "card_tokens"))
    found = extract.tokenised_extract(tables.load_transactions(spark, root), tables.load_card_holders(spark, root), secret)
    return write_table(found, join_path(job_root(spark, root, "extract"), "transactions"))


def publish_results(spark: SparkSession, tx: DataFrame, folder: str) -> DataFrame:
    """Store the six monitoring results and name them in the session's catalog; count them by name.

    All six are stored in a new folder before the first name moves to it, so
    a failed attempt leaves earlier results as they were.  How long names
    last is up to the catalog: later sessions find them if it is a metastore
    (``enableHiveSupport``), not if it lives in memory.  Earlier folders stay
    for readers still at work.
    """
    version = join_path(folder, uuid.uuid4().hex)
    base = write_table(baseline.customer_baseline(tx), join_path(version, "customer_baseline"))
    flagged = write_table(rules.flag_transactions(tx, base), join_path(version, "flagged_transactions"))
    scores = write_table(scoring.customer_risk_scores(flagged), join_path(version, "customer_risk_scores"))
    write_table(reports.daily_alert_summary(flagged), join_path(version, "daily_alert_summary"))
    write_table(reports.rule_performance(flagged), join_path(version, "rule_performance"))
    write_table(reports.high_risk_customers(scores, flagged), join_path(version, "high_risk_customers"))
    # Full names, since temporary views of a session hide permanent ones of the same short name.
    schema = f"`{spark.catalog.currentCatalog()}`.`{spark.catalog.currentDatabase()}`"
    for name in VIEW_NAMES:
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{join_path(version, name)}`")
    return union_all([spark.table(f"{schema}.{n}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
                      for n in VIEW_NAMES])


def publish_monitoring_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the six monitoring results under their names for later sessions."""
    use_utc(spark)
    return publish_results(spark, tables.load_transactions(spark, root), join_path(job_root(spark, root, "catalog"), "results"))


def peer_group_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Cards that spend far more than the cards most like them."""
    use_utc(spark)
    return investigation.peer_group_outliers(baseline.customer_baseline(tables.load_transactions(spark, root)))


def investigation_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Alerts and chargebacks of every card in the investigation queue; the flagged view and the queue are stored once for both."""
    use_utc(spark)
    folder = job_root(spark, root, "timeline")
    flagged = write_table(rules.flag_transactions(tables.load_transactions(spark, root)), join_path(folder, "flagged_transactions"))
    queue = write_table(reports.high_risk_customers(scoring.customer_risk_scores(flagged), flagged), join_path(folder, "queue"))
    return investigation.investigation_timeline(queue, flagged, tables.load_chargebacks(spark, root))


def reconcile_loaded_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed and account for every received row and its amount in the written tables."""
    use_utc(spark)
    tx, categories = tables.load_transactions(spark, root), tables.load_spend_categories(spark, root)
    folder = job_root(spark, root, "reconciliation")
    loaded = write_table(ingest.clean_transactions(tx, categories), join_path(folder, "transactions"))
    quarantined = write_table(ingest.quarantine(tx, categories), join_path(folder, "quarantine"))
    return accounting.reconcile_load(tx, categories, loaded, quarantined)


def monthly_fraud_losses(spark: SparkSession, root: str) -> DataFrame:
    """What fraud cost each month, and how much of it was alerted on, missed and confirmed."""
    use_utc(spark)
    clean = ingest.clean_transactions(tables.load_transactions(spark, root), tables.load_spend_categories(spark, root))
    clean = write_table(clean, join_path(job_root(spark, root, "losses"), "transactions"))
    return accounting.monthly_fraud_losses(rules.flag_transactions(clean), tables.load_chargebacks(spark, root))


def rescore_after_chargebacks(spark: SparkSession, root: str) -> DataFrame:
    """Risk scores and the investigation queue after the bank's confirmations; both are written.

    No rule reads the label, so the flagged rows are stored once and only
    their labels change.
    """
    use_utc(spark)
    folder = job_root(spark, root, "rescoring")
    flagged = write_table(rules.flag_transactions(tables.load_transactions(spark, root)), join_path(folder, "flagged_transactions"))
    relabelled = chargebacks.relabel_transactions(flagged, tables.load_chargebacks(spark, root))
    after = write_table(scoring.customer_risk_scores(relabelled), join_path(folder, "customer_risk_scores"))
    write_table(reports.high_risk_customers(after, relabelled), join_path(folder, "high_risk_customers"))
    return accounting.score_changes(scoring.customer_risk_scores(flagged), after)


def refunds_beyond_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Reversals that pay a card back more than it had spent at the merchant."""
    use_utc(spark)
    return merchants.refunds_beyond_purchases(
        ingest.clean_transactions(tables.load_transactions(spark, root), tables.load_spend_categories(spark, root)))


def fraud_pattern_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of purchase traits worth a rule of their own; the flagged rows are read once, into counts."""
    use_utc(spark)
    return patterns.fraud_pattern_candidates(rules.flag_transactions(tables.load_transactions(spark, root)))


def write_months(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``rows``, partitioned by ``month``; no rows leave an empty, complete table."""
    rows.write.mode("overwrite").partitionBy("month").parquet(folder)


def purge_stored_rows(spark: SparkSession, table: str, rescued: str, suspects: DataFrame, cases: DataFrame, keep_from: dt.date) -> None:
    """Delete expired rows that nothing holds from ``table``, which is partitioned by ``month``.

    Only months that lose rows are written anew.  Their remaining rows are
    stored in ``rescued`` first; a run that stopped while it replaced months
    is finished from there, so no row is lost that should stay.
    """
    schema = spark.read.parquet(table).schema
    if is_complete(spark, rescued):
        replace_partitions(spark.read.schema(schema).parquet(rescued), table, ["month"])
    marked = retention.mark_expired(spark.read.schema(schema).parquet(table), suspects, cases, keep_from)
    delete = F.col("expired") & ~F.col("held")
    months = [r["month"] for r in marked.where(delete).select("month").distinct().collect()]
    if not months:
        return
    write_months(marked.where(F.col("month").isin(months) & ~delete).select(*schema.names), rescued)
    remaining = spark.read.schema(schema).parquet(rescued)
    kept = {r["month"] for r in remaining.select("month").distinct().collect()}
    replace_partitions(remaining, table, ["month"])
    nothing = remaining.drop("month").limit(0)
    for month in months:
        if month not in kept:
            write_table(nothing, join_path(table, f"month={month}"))
    write_months(remaining.limit(0), rescued)


def purge_expired_transactions(spark: SparkSession, root: str, keep_from: dt.date = dt.date(2023, 7, 1)) -> DataFrame:
    """Purge a stored copy of the feed of rows before ``keep_from`` and account for every row by month."""
    use_utc(spark)
    folder = job_root(spark, root, "retention")
    tx = tables.load_transactions(spark, root)
    flagged = write_table(rules.flag_transactions(tx), join_path(folder, "flagged_transactions"))
    suspects = write_table(reports.high_risk_customers(scoring.customer_risk_scores(flagged), flagged).select("cc_num"), join_path(folder, "suspects"))
    cases = write_table(chargebacks.case_status(tables.load_chargebacks(spark, root)), join_path(folder, "cases"))
    copy = tx.withColumn("month", month_start(F.coalesce("trans_date_trans_time", "ingested_at")))
    table, rescued = join_path(folder, "transactions"), join_path(folder, "rescued")
    write_months(copy.limit(0), rescued)
    write_months(copy.hint("rebalance", "month"), table)
    if not tx.isEmpty():
        purge_stored_rows(spark, table, rescued, suspects, cases, keep_from)
    return retention.purge_report(retention.mark_expired(tx, suspects, cases, keep_from), spark.read.schema(copy.schema).parquet(table))
