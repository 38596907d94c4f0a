"""Mergeable form of the card baseline, for incremental and streaming upkeep.

The baseline's measures are not all additive (means, deviations, distinct
counts, modes), so the stored state keeps what merges exactly:

* ``stats``  - per card: amount count, exact decimal sum, mean and sum of
  squared deviations (merged with Chan's parallel formula), maximum, id
  count and first/last UTC day;
* ``values`` - per card, dimension (category, state, hour, merchant) and
  value: a row count.  Distinct counts and modes (NULL a value, ties to the
  lowest value, NULL lowest) derive from it.

Any number of batches merge in one aggregate per table, keyed by the card
(the NULL card is one group) and, for values, by the value too.  The derived baseline equals
:func:`cardwatch.operators.baseline.customer_baseline` over all merged rows
(deviations up to floating-point rounding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import ratio, utc_date, utc_hour
from cardwatch.operators.baseline import BASELINE_COLUMNS

DIMENSIONS = ("category", "state", "hour", "merchant")


def batch_stats(rows: DataFrame, *by: str) -> DataFrame:
    """Mergeable per-card statistics of a batch of raw rows, apart for each value of the columns ``by``."""
    amt = F.col("amt").cast("double")
    return rows.groupBy("cc_num", *by).agg(
        F.count("amt").alias("n_amt"),
        F.sum("amt").cast("decimal(38,2)").alias("sum_amt"),
        F.avg(amt).alias("mean_amt"),
        (F.var_pop(amt) * F.count("amt")).alias("m2_amt"),
        F.max("amt").alias("max_amt"),
        F.count("trans_num").alias("n_id"),
        F.min(utc_date("trans_date_trans_time")).alias("first_day"),
        F.max(utc_date("trans_date_trans_time")).alias("last_day"),
    )


def batch_values(rows: DataFrame, *by: str) -> DataFrame:
    """Row counts per (card, dimension, value) of a batch of raw rows, apart for each value of the columns ``by``.

    Hours are stored as two-digit text so that text order is numeric order.
    """
    hour = F.lpad(utc_hour("trans_date_trans_time").cast("string"), 2, "0")
    cells = F.array(
        F.struct(F.lit("category").alias("dim"), F.col("category").alias("value")),
        F.struct(F.lit("state").alias("dim"), F.col("state").alias("value")),
        F.struct(F.lit("hour").alias("dim"), hour.alias("value")),
        F.struct(F.lit("merchant").alias("dim"), F.col("merchant").alias("value")),
    )
    return (rows.select("cc_num", *by, F.inline(cells))
                .groupBy("cc_num", *by, "dim", "value").agg(F.count(F.lit(1)).alias("n")))


def merge_stats(parts: DataFrame) -> DataFrame:
    """One row per card from statistics of several batches, in one pass over them all."""
    moments = F.sort_array(F.collect_list(F.when(F.col("n_amt") > 0, F.struct("n_amt", "mean_amt", "m2_amt"))))

    def add(a: Column, b: Column) -> Column:
        n, delta = a["n_amt"] + b["n_amt"], b["mean_amt"] - a["mean_amt"]
        return F.struct(
            n.alias("n_amt"), (a["mean_amt"] + delta * b["n_amt"] / n).alias("mean_amt"),
            (a["m2_amt"] + b["m2_amt"] + delta * delta * a["n_amt"] * b["n_amt"] / n).alias("m2_amt"))

    merged = parts.groupBy("cc_num").agg(
        moments.alias("moments"), F.sum("n_amt").alias("n_amt"), F.sum("sum_amt").cast("decimal(38,2)").alias("sum_amt"),
        F.max("max_amt").alias("max_amt"), F.sum("n_id").alias("n_id"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    rest = F.slice("moments", F.lit(2), F.size("moments"))
    both = merged.withColumn("moments", F.aggregate(rest, F.get("moments", F.lit(0)), add))
    return both.select("cc_num", "n_amt", "sum_amt", "moments.mean_amt", "moments.m2_amt", "max_amt", "n_id", "first_day", "last_day")


def merge_values(parts: DataFrame) -> DataFrame:
    """One count per card, dimension and value from the counts of several batches."""
    return parts.groupBy("cc_num", "dim", "value").agg(F.sum("n").alias("n"))


def derive_baseline(stats: DataFrame, values: DataFrame) -> DataFrame:
    """The thirteen-column card baseline from merged statistics and value counts."""
    per_dim = values.groupBy("cc_num").agg(
        *[F.count(F.when((F.col("dim") == d) & F.col("value").isNotNull(), F.lit(1))).alias(f"_distinct_{d}")
          for d in ("merchant", "category", "state")],
        *[F.min(F.when(F.col("dim") == d, F.struct(
            (-F.col("n")).alias("neg_n"), F.col("value").isNotNull().alias("has_value"),
            F.col("value").alias("value")))).alias(f"_mode_{d}") for d in ("category", "state", "hour")],
    )
    joined = stats.join(per_dim, stats["cc_num"].eqNullSafe(per_dim["cc_num"]), "left") \
                  .drop(per_dim["cc_num"])
    span = F.datediff(F.col("last_day"), F.col("first_day"))
    span = F.when(span != 0, span)
    keyed = F.col("cc_num").isNotNull()
    n = F.col("n_amt")
    out = joined.select(
        "cc_num",
        F.when(n > 0, ratio(F.col("sum_amt"), n)).alias("avg_transaction_amount"),
        F.when(n >= 2, F.sqrt(F.greatest(F.col("m2_amt"), F.lit(0.0)) / (n - 1))).alias("stdev_transaction_amount"),
        F.col("max_amt").cast("decimal(18,2)").alias("max_transaction_amount"),
        F.col("n_id").cast("long").alias("total_transactions"),
        ratio(F.col("n_id"), span).alias("avg_daily_transaction_count"),
        ratio(F.col("sum_amt"), span).alias("avg_daily_spend"),
        F.coalesce(F.col("_distinct_merchant"), F.lit(0)).cast("long").alias("count_distinct_merchants"),
        F.coalesce(F.col("_distinct_category"), F.lit(0)).cast("long").alias("count_distinct_categories"),
        F.coalesce(F.col("_distinct_state"), F.lit(0)).cast("long").alias("count_distinct_states"),
        F.when(keyed, F.col("_mode_category.value")).alias("most_frequent_category"),
        F.when(keyed, F.col("_mode_state.value")).alias("most_frequent_state"),
        F.when(keyed, F.col("_mode_hour.value").cast("int")).alias("most_frequent_hour"),
    )
    return out.select(*BASELINE_COLUMNS)
