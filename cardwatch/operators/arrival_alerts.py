"""Alerts as they would have been raised on the day each row arrived.

Every row is judged against its card's history from earlier arrival days
only.  The totals known before each day are running sums over one row per
card and arrival day, so any number of days is judged in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import hour_key, ratio, utc_date
from cardwatch.operators import rules
from cardwatch.operators.baseline_state import batch_stats, batch_values
from cardwatch.operators.card_hours import HOUR_KEY, HOUR_ROWS

ARRIVAL = "arrival_date"
MODES = {"category": "most_frequent_category", "state": "most_frequent_state"}


def _earlier(*keys: str):
    return Window.partitionBy(*keys).orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)


def _with_stored(daily: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Stored totals take part as a day before all others: a NULL date, which sorts first."""
    return daily if stored is None else daily.unionByName(stored, allowMissingColumns=True)


def _amounts_before(daily: DataFrame) -> DataFrame:
    """Amount measures of each card from the days before each arrival day.

    Deviations are summed around the card's first daily mean, which keeps
    them exact for cards that always spend the same.
    """
    to_date = Window.partitionBy("cc_num").orderBy(ARRIVAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = _earlier("cc_num")
    shifted = daily.withColumn("off", F.col("mean_amt") - F.first("mean_amt", ignorenulls=True).over(to_date))
    known = shifted.select(
        "cc_num", ARRIVAL,
        F.sum("n_amt").over(before).alias("n"),
        F.sum("sum_amt").over(before).cast("decimal(38,2)").alias("total"),
        F.max("max_amt").over(before).cast("decimal(18,2)").alias("max_transaction_amount"),
        F.sum("m2_amt").over(before).alias("within"),
        F.sum(F.col("n_amt") * F.col("off")).over(before).alias("off"),
        F.sum(F.col("n_amt") * F.col("off") * F.col("off")).over(before).alias("off2"))
    squares = F.col("within") + F.col("off2") - F.col("off") * F.col("off") / F.col("n")
    return known.select(
        "cc_num", ARRIVAL, "max_transaction_amount",
        F.when(F.col("n") > 0, ratio(F.col("total"), F.col("n"))).alias("avg_transaction_amount"),
        F.when(F.col("n") >= 2, F.sqrt(F.greatest(squares, F.lit(0.0)) / (F.col("n") - 1)))
         .alias("stdev_transaction_amount"))


def _modes_before(daily: DataFrame) -> DataFrame:
    """Usual category and state of each card from the days before each arrival day.

    Counts only grow, so the most frequent value to date is the one that
    has reached the highest count on any day so far.  All steps are within a
    card, which has few rows left here (one per day and value), so they share
    one shuffle by card.
    """
    to_date = (Window.partitionBy("cc_num", "dim", "value").orderBy(ARRIVAL)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = F.struct((-F.sum("n").over(to_date)).alias("neg_n"), F.col("value").isNotNull().alias("has_value"), "value")
    best = (daily.repartition("cc_num").select("cc_num", "dim", ARRIVAL, reached.alias("reached"))
                 .groupBy("cc_num", "dim", ARRIVAL).agg(F.min("reached").alias("reached"))
                 .withColumn("mode", F.min("reached").over(_earlier("cc_num", "dim"))["value"]))
    return best.groupBy("cc_num", ARRIVAL).agg(
        *[F.max(F.when(F.col("dim") == dim, F.col("mode"))).alias(name) for dim, name in MODES.items()])


def alerts_on_arrival(rows: DataFrame, earlier: DataFrame, stats: DataFrame | None = None,
                      values: DataFrame | None = None) -> DataFrame:
    """Rows with at least one flag, judged by what was known on their arrival day.

    ``rows`` are the newly arrived rows of any number of days; ``stats`` and
    ``values`` are the stored baseline state of all days before them.
    ``earlier`` holds the rows of those days that can share a clock hour
    with new ones: velocity counts a card's rows of the hour that arrived up
    to the end of the day.  Rows without a card are left out.  Cards without
    earlier rows have NULL baseline columns, so only velocity can flag them.
    """
    carded = rows.where(F.col("cc_num").isNotNull()).withColumn(ARRIVAL, utc_date("ingested_at"))
    usual = F.col("dim").isin(*MODES)
    facts = _amounts_before(_with_stored(batch_stats(carded, ARRIVAL), stats)).join(
        _modes_before(_with_stored(batch_values(carded, ARRIVAL), values).where(usual)), ["cc_num", ARRIVAL])

    time = "trans_date_trans_time"
    hours = (carded.select("cc_num", hour_key(time).alias(HOUR_KEY), ARRIVAL)
                   .unionByName(earlier.where(F.col("cc_num").isNotNull())
                                       .select("cc_num", hour_key(time).alias(HOUR_KEY), utc_date("ingested_at").alias(ARRIVAL)))
                   .repartition("cc_num", HOUR_KEY)  # serves the counts of each day and their running sums
                   .groupBy("cc_num", HOUR_KEY, ARRIVAL).agg(F.count(F.lit(1)).alias("n")))
    to_date = (Window.partitionBy("cc_num", HOUR_KEY).orderBy(ARRIVAL)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = hours.select("cc_num", HOUR_KEY, ARRIVAL, F.sum("n").over(to_date).alias(HOUR_ROWS)).join(facts, ["cc_num", ARRIVAL])
    flagged = (carded.withColumn(HOUR_KEY, hour_key(time)).join(known, ["cc_num", ARRIVAL, HOUR_KEY])
                     .select(*rules.FLAGGED_TXN_COLUMNS, *rules.FLAGGED_BASELINE_COLUMNS,
                             *[r.flag() for r in rules.DEFAULT_RULES], ARRIVAL))
    return flagged.where(F.greatest(*rules.FLAG_COLUMNS) == 1)
