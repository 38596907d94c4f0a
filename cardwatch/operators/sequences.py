"""Operators over the time order of each card's transactions.

Ordering all rows of one card in a single window would put a very active
card - in the worst case a third of the feed - into one task.  These
operators therefore order rows within (card, UTC clock hour) buckets and
carry what crosses a bucket boundary through small per-bucket summary
tables (at most one row per card and hour), ordered per card.  The only
per-card windows run over those summaries, whose size per card is bounded
by the number of hours in the covered period, not by the card's volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.functions.columns import flag, hour_key, norm_state, utc_date
from cardwatch.operators.baseline import customer_baseline
from cardwatch.operators.card_hours import attach_card_facts
from cardwatch.operators.reports import any_flag
from cardwatch.operators.rules import DEFAULT_RULES, RISKY_CATEGORIES, Rule
from cardwatch.session import checkpoint_dir

MICROS = 1_000_000
HOUR_MICROS = 3600 * MICROS


def _micros(c: str = "trans_date_trans_time") -> Column:
    return F.unix_micros(F.col(c))


def _whole_seconds(micros: Column) -> Column:
    return ((micros - F.pmod(micros, F.lit(MICROS))) / F.lit(MICROS)).cast("long")


def impossible_travel_flag(tx: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Rows in a different state from the card's previous row less than an hour earlier.

    Rows are ordered per card by time, then ``trans_num`` (NULL first), then
    normalised state (NULL first) and arrival time for exact ties.  One
    sorted pass over (card, hour) buckets yields each row's predecessor in
    its bucket and marks each bucket's last row; those last rows - at most
    one per card and hour - are ordered per card to hand each bucket the
    last row of the card's previous non-empty bucket.
    """
    rows = (tx.where(F.col("cc_num").isNotNull() & F.col("trans_date_trans_time").isNotNull())
              .select("trans_num", "cc_num", "trans_date_trans_time",
                      norm_state("state").alias("state"),
                      hour_key("trans_date_trans_time").alias("_hk"),
                      _micros().alias("_t"), _micros("ingested_at").alias("_arrived")))
    point = F.struct(F.col("_t").alias("t"), F.col("state").alias("state"))
    in_bucket = Window.partitionBy("cc_num", "_hk").orderBy(
        "_t", F.asc_nulls_first("trans_num"), F.asc_nulls_first("state"), "_arrived")
    ordered = rows.select(
        "*",
        F.lag(point).over(in_bucket).alias("_prev_in_bucket"),
        F.lead(F.lit(1)).over(in_bucket).isNull().alias("_is_last"),
    )
    carry = (ordered.where(F.col("_is_last"))
                    .select("cc_num", "_hk",
                            F.lag(point).over(Window.partitionBy("cc_num").orderBy("_hk")).alias("_carry")))
    with_prev = (ordered.join(carry, ["cc_num", "_hk"])
                        .withColumn("_prev", F.coalesce(F.col("_prev_in_bucket"), F.col("_carry"))))
    gap = _whole_seconds(F.col("_t") - F.col("_prev.t"))
    prev_state = F.col("_prev.state")
    moved = ((F.col("state") != "") & (prev_state != "") & (F.col("state") != prev_state)
             & (gap < max_gap_seconds))
    return with_prev.select("trans_num", "cc_num", "trans_date_trans_time", "state",
                            prev_state.alias("previous_state"), gap.alias("gap_seconds"),
                            flag(moved).alias("travel_flag"))


def sliding_hour_velocity(tx: DataFrame, max_per_hour: int = 3) -> DataFrame:
    """For every row: the card's rows in the hour ending at it, and a burst flag.

    Each row is placed in its own hour bucket and, as a look-back copy, in
    the next one; a range window inside each (card, bucket) then sees every
    row of the preceding 3,599 seconds.
    """
    rows = (tx.where(F.col("cc_num").isNotNull() & F.col("trans_date_trans_time").isNotNull())
              .select("trans_num", "cc_num", "trans_date_trans_time", _micros().alias("_t"),
                      hour_key("trans_date_trans_time").alias("_hk")))
    copies = rows.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1)))) \
                 .withColumn("_bucket", F.col("_hk") + F.col("_copy"))
    frame = (Window.partitionBy("cc_num", "_bucket").orderBy("_t")
             .rangeBetween(-(HOUR_MICROS - MICROS), 0))
    counted = copies.withColumn("rows_in_last_hour", F.count(F.lit(1)).over(frame))
    return counted.where(F.col("_copy") == 0).select(
        "trans_num", "cc_num", "trans_date_trans_time", "rows_in_last_hour",
        flag(F.col("rows_in_last_hour") > max_per_hour).alias("sliding_velocity_flag"))


def alert_episodes(flagged: DataFrame, gap_seconds: int = 3600,
                   rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Each card's alerts grouped into episodes split where the gap exceeds ``gap_seconds``."""
    checkpoint_dir(flagged.sparkSession)
    # The alerts feed three branches of the sessionising plan; a reliable
    # checkpoint stores them once instead of re-deriving the flagged view.
    alerts = (flagged.where((any_flag(rules) == 1) & F.col("trans_date_trans_time").isNotNull())
                     .select("cc_num", "amt", "is_fraud", _micros().alias("_t"),
                             hour_key("trans_date_trans_time").alias("_hk"))
                     .checkpoint())
    return sessionize(alerts, gap_seconds).groupBy("cc_num", "_start").agg(
        F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("alert_count"),
        F.sum("amt").cast("decimal(28,2)").alias("total_amt"),
        F.sum(flag(F.col("is_fraud") == 1)).cast("long").alias("fraud_count"),
    ).select("cc_num", F.timestamp_micros("_start").alias("episode_start"),
             F.timestamp_micros("_end").alias("episode_end"),
             "alert_count", "total_amt", "fraud_count")


def sessionize(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``_start``, the start (µs) of each event's session per card.

    ``events`` has ``cc_num``, ``_t`` (µs) and ``_hk`` (hour key).  A session
    ends where the gap to the next event exceeds ``gap_seconds``.
    """
    gap = gap_seconds * MICROS
    buckets = events.groupBy("cc_num", "_hk").agg(F.max("_t").alias("_last"))
    prev_last = buckets.select(
        "cc_num", "_hk",
        F.lag("_last").over(Window.partitionBy("cc_num").orderBy("_hk")).alias("_prev_last"))
    in_bucket = Window.partitionBy("cc_num", "_hk").orderBy("_t")
    upto_here = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (events.join(prev_last, ["cc_num", "_hk"])
                    .withColumn("_prev", F.coalesce(F.lag("_t").over(in_bucket), F.col("_prev_last")))
                    .withColumn("_is_start", F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap))
                    .withColumn("_start_here", F.max(F.when(F.col("_is_start"), F.col("_t"))).over(upto_here)))
    starts = marked.groupBy("cc_num", "_hk").agg(
        F.max(F.when(F.col("_is_start"), F.col("_t"))).alias("_last_start"))
    carry = starts.select(
        "cc_num", "_hk",
        F.max("_last_start").over(Window.partitionBy("cc_num").orderBy("_hk")
                                  .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_start"))
    return (marked.join(carry, ["cc_num", "_hk"])
                  .withColumn("_start", F.coalesce(F.col("_start_here"), F.col("_carry_start")))
                  .drop("_prev_last", "_prev", "_is_start", "_start_here", "_carry_start"))


def card_daily_spend_anomaly(tx: DataFrame, factor: float = 3.0,
                             baseline: DataFrame | None = None) -> DataFrame:
    """Card-days whose total spend exceeds ``factor`` times the card's average daily spend."""
    base = baseline if baseline is not None else customer_baseline(tx)
    days = (tx.where(F.col("cc_num").isNotNull() & F.col("trans_date_trans_time").isNotNull())
              .groupBy("cc_num", utc_date("trans_date_trans_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("day_rows"), F.sum("amt").alias("day_total")))
    rate = base.select("cc_num", "avg_daily_spend").where(F.col("avg_daily_spend") > 0)
    return (days.join(rate, "cc_num")
                .where(F.col("day_total").cast("double") > F.lit(factor) * F.col("avg_daily_spend"))
                .select("cc_num", "day", "day_rows",
                        F.col("day_total").cast("decimal(28,2)").alias("day_total"),
                        "avg_daily_spend",
                        (F.col("day_total").cast("double") / F.col("avg_daily_spend")).alias("ratio")))


def rolling_30d_card_baseline(tx: DataFrame, days: int = 30) -> DataFrame:
    """Per card and active UTC day: rows, amount, mean and distinct states over the trailing ``days``.

    Rows are first reduced to one row per card and day (with the day's
    distinct states); the range window then runs over those daily rows.
    """
    daily = (tx.where(F.col("cc_num").isNotNull() & F.col("trans_date_trans_time").isNotNull())
               .groupBy("cc_num", utc_date("trans_date_trans_time").alias("day"))
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum("amt").alias("_amt"),
                    F.count("amt").alias("_n_amt"), F.collect_set("state").alias("_states")))
    frame = (Window.partitionBy("cc_num").orderBy(F.unix_date("day"))
             .rangeBetween(-(days - 1), 0))
    amount = F.sum("_amt").over(frame)
    n_amt = F.sum("_n_amt").over(frame)
    return daily.select(
        "cc_num", "day",
        F.sum("_rows").over(frame).cast("long").alias("rows_30d"),
        amount.cast("decimal(28,2)").alias("amount_30d"),
        F.try_divide(amount.cast("double"), n_amt.cast("double")).alias("avg_30d"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_states").over(frame)))).cast("long")
         .alias("distinct_states_30d"),
    )


def top3_category_flag(tx: DataFrame, risky: Sequence[str] = RISKY_CATEGORIES,
                       min_amount: float = 50.0, top: int = 3) -> DataFrame:
    """Category rule against the card's ``top`` most frequent categories (NULL counts, ties lowest)."""
    counts = tx.where(F.col("cc_num").isNotNull()).groupBy("cc_num", "category").agg(
        F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(Window.partitionBy("cc_num")
                               .orderBy(F.desc("_n"), F.asc_nulls_first("category")))
    usual = (counts.withColumn("_rank", rank).where(F.col("_rank") <= top)
                   .groupBy("cc_num").agg(F.array_compact(F.collect_list("category")).alias("_usual")))
    rows = attach_card_facts(tx, usual)
    c = F.col("category")
    outside = c.isNotNull() & ~F.array_contains(F.col("_usual"), c)
    return rows.select("trans_num", "cc_num",
                       flag(outside & c.isin(*risky) & (F.col("amt") > F.lit(min_amount)))
                       .alias("top3_category_flag"))


def first_seen_category_flag(tx: DataFrame, risky: Sequence[str] = RISKY_CATEGORIES,
                             min_amount: float = 50.0) -> DataFrame:
    """Flag a card's first purchase in a risky category, when the card has earlier history.

    Rows are ordered per card by time then ``trans_num``, NULLs last.  The
    first key per (card, category) and per card come from map-side-combined
    ``min`` aggregates; rows meet them on the full key (card, category,
    time, id), so the join spreads even a very active card, and one row
    among exact ties is chosen.
    """
    carded = tx.where(F.col("cc_num").isNotNull())
    key = F.struct(F.col("trans_date_trans_time").isNull().alias("a"), F.col("trans_date_trans_time").alias("b"),
                   F.col("trans_num").isNull().alias("c"), F.col("trans_num").alias("d"))
    card_first = carded.groupBy("cc_num").agg(F.min(key).alias("_card_first"))
    cat_first = (carded.where(F.col("category").isin(*risky))
                       .groupBy("cc_num", "category").agg(F.min(key).alias("_cat_first"))
                       .join(card_first, "cc_num")
                       .where((F.col("_cat_first") > F.col("_card_first"))
                              & F.col("_cat_first.b").isNotNull())
                       .select("cc_num", "category",
                               F.col("_cat_first.b").alias("_time"), F.col("_cat_first.d").alias("_id"),
                               F.lit(True).alias("_first")))
    rows = carded.join(
        cat_first,
        (carded["cc_num"] == cat_first["cc_num"]) & (carded["category"] == cat_first["category"])
        & (carded["trans_date_trans_time"] == cat_first["_time"])
        & carded["trans_num"].eqNullSafe(cat_first["_id"]),
        "left",
    ).select(carded["*"], cat_first["_first"])
    tie = F.row_number().over(Window.partitionBy("cc_num", "category", "trans_date_trans_time", "trans_num")
                              .orderBy("amt", "merchant", "state", "ingested_at"))
    chosen = F.when(F.col("_first"), tie == 1).otherwise(F.lit(False))
    return rows.select("trans_num", "cc_num",
                       flag(chosen & (F.col("amt") > F.lit(min_amount))).alias("new_category_flag"))
