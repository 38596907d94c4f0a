"""Small hand-built transaction tables for unit tests (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardwatch.sources.schemas import CARD_TXN

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)


def ts(day: int = 0, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return BASE + dt.timedelta(days=day, hours=hour, minutes=minute, seconds=second)


_counter = [0]


def txn(cc=1, amt="10.00", when=None, category="home", state="NY", merchant="m1",
        is_fraud=0, trans_num="auto", ingested=None):
    if trans_num == "auto":
        _counter[0] += 1
        trans_num = f"{_counter[0]:032x}"
    when = when if when is not None else ts()
    ingested = ingested if ingested is not None else (when or BASE) + dt.timedelta(seconds=30)
    return (trans_num, cc, when, Decimal(amt) if amt is not None else None, category, merchant, state,
            is_fraud, ingested)


def frame(spark, rows):
    return spark.createDataFrame(rows, CARD_TXN)


def hourly(n, cc=1, amt="10.00", **kw):
    """``n`` rows of one card, each in its own hour."""
    return [txn(cc=cc, amt=amt, when=ts(hour=i), **kw) for i in range(n)]
