"""Profiling and feed-quality reports over the raw transaction feed.

These read the feed as delivered: every row counts, repeated deliveries
and NULLs included, nothing cleaned.  Every report is one aggregate (or a
few, unioned) with map-side combining, so none of them moves whole groups
into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import flag, half_up_cents_mean, pct, utc_date, utc_hour


def _fraud_cases() -> Column:
    return F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("long")


def row_count(tx: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return tx.agg(F.count(F.lit(1)).alias("total_rows"))


def dataset_overview(tx: DataFrame) -> DataFrame:
    """One row: distinct cards, rows, labelled fraud and the overall fraud rate."""
    return tx.agg(
        F.count_distinct("cc_num").alias("unique_customers"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_fraud").cast("long").alias("total_fraud_cases"),
    ).select("unique_customers", "total_transactions", "total_fraud_cases",
             pct(F.col("total_fraud_cases"), F.col("total_transactions")).alias("fraud_rate_pct"))


def preview_transactions(tx: DataFrame, n: int = 10) -> DataFrame:
    """``n`` rows of the feed, all columns unchanged."""
    return tx.limit(n)


def date_range(tx: DataFrame, time_col: str = "trans_date_trans_time") -> DataFrame:
    """One row: the earliest and latest transaction time."""
    return tx.agg(F.min(time_col).alias("earliest_transaction"),
                  F.max(time_col).alias("latest_transaction"))


def distinct_categories(tx: DataFrame) -> DataFrame:
    """Distinct category values, compared exactly."""
    return tx.select("category").distinct()


def fraud_rate_by(tx: DataFrame, key: str, over_whole_table: bool) -> DataFrame:
    """Rows, fraud cases and fraud rate per value of ``key``, highest rate first.

    With ``over_whole_table`` the rate's denominator is the row count of the
    whole table (shares add up to the overall rate); otherwise it is the
    group's own row count.
    """
    grouped = tx.groupBy(key).agg(F.count(F.lit(1)).alias("total_transactions"),
                                  _fraud_cases().alias("fraud_cases"))
    if over_whole_table:
        denominator = tx.agg(F.count(F.lit(1))).scalar()
    else:
        denominator = F.col("total_transactions")
    return (grouped.select(key, "total_transactions", "fraud_cases",
                           pct(F.col("fraud_cases"), denominator).alias("fraud_rate_pct"))
                   .orderBy(F.desc("fraud_rate_pct"), F.asc_nulls_first(key)))


def fraud_by_category(tx: DataFrame) -> DataFrame:
    """Fraud per category as a share of all transactions."""
    return fraud_rate_by(tx, "category", over_whole_table=True)


def fraud_by_state(tx: DataFrame) -> DataFrame:
    """Fraud per state as a share of that state's transactions."""
    return fraud_rate_by(tx, "state", over_whole_table=False)


def amount_by_label(tx: DataFrame) -> DataFrame:
    """Per fraud label: rows, and the mean, minimum, maximum and total amount."""
    return tx.groupBy("is_fraud").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amt").alias("_total"),
        F.count("amt").alias("_n"),
        F.min("amt").alias("min_amount"),
        F.max("amt").alias("max_amount"),
    ).select(
        "is_fraud", "transaction_count",
        half_up_cents_mean(F.col("_total"), F.col("_n")).alias("avg_amount"),
        "min_amount", "max_amount",
        F.col("_total").cast("decimal(28,2)").alias("total_amount"),
    )


# Inclusive UTC date range the feed is expected to cover.
FEED_FIRST_DAY = "2023-01-01"
FEED_LAST_DAY = "2024-06-30"


def data_quality_profile(tx: DataFrame, categories: DataFrame,
                         first_day: str = FEED_FIRST_DAY, last_day: str = FEED_LAST_DAY) -> DataFrame:
    """Per feed column: NULLs, exact distinct non-NULL values and values failing the column's rule.

    Rows are unpivoted to (column, value, is_bad) so that one aggregate
    profiles all nine columns; the distinct count groups by (column, value)
    first, which spreads even a single very common value over the cluster.
    ``categories`` is the fixed-size category reference table (broadcast).
    """
    codes = F.broadcast(categories.select(F.col("category").alias("_code")).distinct())
    checked = tx.join(codes, tx["category"] == codes["_code"], "left")
    ts = F.col("trans_date_trans_time")
    day = utc_date(ts)
    rules = {
        "trans_num": ~F.col("trans_num").rlike(r"^[0-9a-f]{32}\z"),
        "cc_num": F.col("cc_num") <= 0,
        "trans_date_trans_time": (day < F.lit(first_day).cast("date")) | (day > F.lit(last_day).cast("date")),
        "amt": F.col("amt") < 0,
        "category": F.col("_code").isNull(),
        "merchant": F.col("merchant").rlike(r"^\s|\s\z"),
        "state": ~F.col("state").rlike(r"^[A-Z]{2}\z"),
        "is_fraud": ~F.col("is_fraud").isin(0, 1),
        "ingested_at": F.col("ingested_at") < ts,
    }
    cells = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.col(name).cast("string").alias("value"),
                 flag(F.col(name).isNotNull() & rule).alias("bad"))
        for name, rule in rules.items()
    ])
    long = checked.select(F.inline(cells))
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("bad").alias("_bad"))
    found = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum("_bad").cast("long").alias("bad_count"),
    )
    names = tx.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, rules))).alias("column_name"))
    counts = ["null_count", "distinct_count", "bad_count"]
    return names.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts])


def orphan_reference_report(tx: DataFrame, holders: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Counts of broken references between transactions, holders and chargebacks."""
    tx_cards = tx.where(F.col("cc_num").isNotNull()).select("cc_num").distinct()
    holder_cards = holders.select("cc_num").distinct()
    tx_ids = tx.where(F.col("trans_num").isNotNull()).select("trans_num").distinct()
    tx_id_cards = tx.where(F.col("trans_num").isNotNull() & F.col("cc_num").isNotNull()) \
                    .select("trans_num", "cc_num").distinct()
    cb = chargebacks

    def count_as(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("check_name"), "row_count")

    checks = [
        count_as(tx_cards.join(holder_cards, "cc_num", "left_anti"), "cards_without_holder"),
        count_as(holders.join(tx_cards, "cc_num", "left_anti"), "holders_without_transactions"),
        count_as(cb.where(F.col("trans_num").isNotNull()).join(tx_ids, "trans_num", "left_anti"),
                 "chargebacks_without_transaction"),
        count_as(cb.where(F.col("trans_num").isNull()), "chargebacks_without_trans_num"),
        count_as(cb.where(F.col("cc_num").isNotNull())
                   .join(tx_ids, "trans_num", "left_semi")
                   .join(tx_id_cards, ["trans_num", "cc_num"], "left_anti"),
                 "chargeback_card_mismatch"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def late_arrival_report(tx: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, rows without time, and rows later than 1 hour, 1 day and 7 days."""
    delay = _micros(F.col("ingested_at")) - _micros(F.col("trans_date_trans_time"))
    hour = 3600 * 1_000_000
    whole_seconds = (delay - F.pmod(delay, F.lit(1_000_000))) / F.lit(1_000_000)
    return tx.groupBy(utc_date("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(flag(F.col("trans_date_trans_time").isNull())).cast("long").alias("no_time_rows"),
        F.sum(flag(delay > hour)).cast("long").alias("late_1h_rows"),
        F.sum(flag(delay > 24 * hour)).cast("long").alias("late_1d_rows"),
        F.sum(flag(delay > 7 * 24 * hour)).cast("long").alias("late_7d_rows"),
        F.max(whole_seconds).cast("long").alias("max_delay_seconds"),
    )


def duplicate_delivery_report(tx: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: copies, arrival span and distinct versions.

    Two aggregates: first per id and full row content (ingested_at aside),
    which merges identical copies map-side, then per id.
    """
    content = ["trans_num", "cc_num", "trans_date_trans_time", "amt", "category", "merchant",
               "state", "is_fraud"]
    versions = tx.where(F.col("trans_num").isNotNull()).groupBy(*content).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
    )
    return versions.groupBy("trans_num").agg(
        F.sum("_copies").cast("long").alias("copies"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("versions"),
    ).where(F.col("copies") > 1)


def approx_dataset_overview(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and fraud cases, HyperLogLog++ estimates of distinct cards and merchants."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_fraud").cast("long").alias("total_fraud_cases"),
        F.least(F.approx_count_distinct("cc_num", rsd), F.count("cc_num")).alias("approx_customers"),
        F.least(F.approx_count_distinct("merchant", rsd), F.count("merchant")).alias("approx_merchants"),
    )


def fraud_by_hour_of_day(tx: DataFrame) -> DataFrame:
    """Rows, fraud cases and fraud rate per UTC hour of day (NULL time: hour NULL)."""
    return tx.groupBy(utc_hour("trans_date_trans_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        _fraud_cases().alias("fraud_cases"),
    ).select("hour_of_day", "total_transactions", "fraud_cases",
             pct(F.col("fraud_cases"), F.col("total_transactions")).alias("fraud_rate_pct"))
