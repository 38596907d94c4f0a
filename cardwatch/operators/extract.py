"""Transactions for readers who must not see card numbers or holders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_BIRTH = "1900-01-01"


def card_token(card: Column, secret: Column) -> Column:
    """A token that follows from a card number and the secret; NULL for NULL.

    The secret goes into both of two nested SHA-256 digests, so tokens can
    neither be guessed by trying card numbers nor be continued.
    """
    inner = F.sha2(F.concat(secret, F.lit(":"), card.cast("string")), 256)
    return F.sha2(F.concat(secret, F.lit("|"), inner), 256)


def tokenised_extract(tx: DataFrame, holders: DataFrame, secrets: DataFrame) -> DataFrame:
    """``tx`` with ``card_token`` for the card number, and the holder's home state and birth year.

    ``secrets`` has one row, ``secret``.  It is read while the query runs,
    so it shows up neither in plans nor in event logs.
    """
    born = F.when(F.col("dob") != F.lit(UNKNOWN_BIRTH).cast("date"), F.year("dob"))
    known = holders.select("cc_num", F.col("state").alias("home_state"), born.alias("birth_year"))
    token = card_token(F.col("cc_num"), secrets.select("secret").scalar()).alias("card_token")
    return tx.join(known, "cc_num", "left").select(
        *[token if c == "cc_num" else F.col(c) if c != "state" else tx["state"] for c in tx.columns], "home_state", "birth_year")
