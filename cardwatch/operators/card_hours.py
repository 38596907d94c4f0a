"""Attach per-card facts and hourly counts to transaction rows, safely under skew.

Most cards are small: their rows are joined to the card's facts on
``cc_num`` and the hourly count comes from a window over (card, hour),
which needs no second shuffle because hash partitioning on the card
already clusters every (card, hour).  One shuffle of the feed in total.

A hot card - more rows than ``spark.cardwatch.hotCardRows`` (default one
million) - would put all its rows in one task that way.  Its rows are
instead keyed by (card, UTC clock hour): the card facts are first joined to
the card's hourly row counts (a pre-aggregated table with at most one row
per card and hour) and the rows meet that table on (card, hour), so the hot
card is spread over the hours it was active in.  Rows without a time share
one hour bucket per card; for hot cards they are spread over
``NULL_TIME_SPREAD`` join slots by a hash of their content, and the bucket's
facts are replicated to each slot.

Hot cards are found with a map-side-combined count per card; there can be
at most (rows / threshold) of them, a bound that makes the list safe to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.functions.columns import NULL_HOUR_KEY, hour_key

NULL_TIME_SPREAD = 64
HOUR_KEY = "_hour_key"
SLOT = "_slot"
HOUR_ROWS = "_hour_rows"


def with_hour_key(tx: DataFrame, time_col: str = "trans_date_trans_time") -> DataFrame:
    return tx.withColumn(HOUR_KEY, hour_key(time_col))


def hourly_counts(tx: DataFrame, time_col: str = "trans_date_trans_time") -> DataFrame:
    """Rows per (card, UTC clock hour) over rows with a card number."""
    return (tx.where(F.col("cc_num").isNotNull())
              .groupBy("cc_num", hour_key(time_col).alias(HOUR_KEY))
              .agg(F.count(F.lit(1)).alias(HOUR_ROWS)))


def _row_slot(time_col: str) -> F.Column:
    spread = F.pmod(F.xxhash64("trans_num", "amt"), F.lit(NULL_TIME_SPREAD))
    return F.when(F.col(time_col).isNull(), F.lit(NULL_HOUR_KEY) - spread - 1).otherwise(F.col(HOUR_KEY))


HOT_CARD_ROWS_CONF = "spark.cardwatch.hotCardRows"
HOT_CARD_ROWS = 1_000_000


def hot_card_threshold(tx: DataFrame) -> int:
    return int(tx.sparkSession.conf.get(HOT_CARD_ROWS_CONF, str(HOT_CARD_ROWS)))


HOT_CARD_SPREAD = 64


def join_card_table(rows: DataFrame, cards: DataFrame, card_rows: str) -> DataFrame:
    """Rows with what ``cards`` holds on their card; other rows are left out.

    ``cards`` has one row per card, with the card's number of rows in the
    column ``card_rows``.  Rows of a hot card are spread over
    ``HOT_CARD_SPREAD`` slots, each with its own copy of the card's facts.
    Only the few hot cards are broadcast: a stream would send the whole
    table to every executor again with each micro-batch.
    """
    hot = F.col(card_rows) > hot_card_threshold(rows)
    busy = F.broadcast(cards.where(hot).select("cc_num", F.lit(True).alias("_hot")))
    spread = F.pmod(F.xxhash64("trans_num", "trans_date_trans_time"), F.lit(HOT_CARD_SPREAD)).cast("int")
    slots = F.when(hot, F.sequence(F.lit(0), F.lit(HOT_CARD_SPREAD - 1))).otherwise(F.array(F.lit(0)))
    keyed = rows.join(busy, "cc_num", "left").withColumn(SLOT, F.when(F.col("_hot"), spread).otherwise(F.lit(0))).drop("_hot")
    return keyed.join(cards.withColumn(SLOT, F.explode(slots)).hint("shuffle_hash"), ["cc_num", SLOT]).drop(SLOT)


def attach_card_facts(
    tx: DataFrame,
    facts: DataFrame | None,
    time_col: str = "trans_date_trans_time",
    how: str = "inner",
) -> DataFrame:
    """Rows of ``tx`` with a card number, joined to the card's ``facts`` and hourly count.

    ``facts`` has one row per ``cc_num`` (or is None for the hourly count
    alone).  With ``how="inner"`` rows of cards missing from ``facts`` are
    dropped; ``how="left"`` keeps them with NULL facts.  The result carries
    ``_hour_rows``, the number of the card's rows in the same UTC clock hour,
    and ``_hour_key``; callers drop them when done.
    """
    carded = tx.where(F.col("cc_num").isNotNull())
    threshold = hot_card_threshold(tx)
    hot = (carded.groupBy("cc_num").agg(F.count(F.lit(1)).alias("_card_rows"))
                 .where(F.col("_card_rows") > threshold)
                 .select("cc_num", F.lit(True).alias("_hot")))
    marked = carded.join(F.broadcast(hot), "cc_num", "left")
    cold = _attach_by_card(marked.where(F.col("_hot").isNull()).drop("_hot"), facts, time_col, how)
    warm = _attach_by_card_hour(marked.where(F.col("_hot")).drop("_hot"), facts, time_col, how)
    return cold.unionByName(warm)


def _attach_by_card(rows: DataFrame, facts: DataFrame | None, time_col: str, how: str) -> DataFrame:
    joined = rows if facts is None else rows.join(facts, "cc_num", how)
    keyed = with_hour_key(joined, time_col)
    return keyed.withColumn(HOUR_ROWS, F.count(F.lit(1)).over(Window.partitionBy("cc_num", HOUR_KEY)))


def _attach_by_card_hour(rows: DataFrame, facts: DataFrame | None, time_col: str, how: str) -> DataFrame:
    hourly = hourly_counts(rows, time_col)
    dim = hourly
    if facts is not None:
        dim = hourly.join(facts, "cc_num", how)
    dim = dim.withColumn(
        SLOT,
        F.explode(
            F.when(F.col(HOUR_KEY) == NULL_HOUR_KEY,
                   F.sequence(F.lit(NULL_HOUR_KEY - NULL_TIME_SPREAD), F.lit(NULL_HOUR_KEY - 1)))
             .otherwise(F.array(F.col(HOUR_KEY)))
        ),
    ).drop(HOUR_KEY)
    keyed = with_hour_key(rows, time_col).withColumn(SLOT, _row_slot(time_col))
    return keyed.join(dim, ["cc_num", SLOT], "inner").drop(SLOT)
