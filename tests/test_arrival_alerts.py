"""Alerts of newly arrived rows against a direct version, card by card and day by day."""

import os
from collections import Counter, defaultdict

from pyspark.sql import Row

from cardwatch.operators.arrival_alerts import _modes_before
from cardwatch.operators.rules import FLAG_COLUMNS, RISKY_CATEGORIES
from cardwatch.sources.tables import load_transactions


def _usual(values):
    """The most frequent value; among equals no value, then the lowest."""
    return min(Counter(values).items(), key=lambda v: (-v[1], v[0] is not None, v[0] or ""))[0] if values else None


def _direct(rows):
    cards = defaultdict(lambda: defaultdict(list))
    for r in map(Row.asDict, rows):
        time = r["trans_date_trans_time"]
        r["hour"] = time and time.replace(minute=0, second=0, microsecond=0)
        cards[r["cc_num"]][r["ingested_at"].date()].append(r)
    out = []
    for days in cards.values():
        before, hours = [], Counter()
        for day, arrived in sorted(days.items()):
            hours.update(r["hour"] for r in arrived)
            amounts = [float(x["amt"]) for x in before if x["amt"] is not None]
            mean, most = (sum(amounts) / len(amounts), max(amounts)) if amounts else (0, float("inf"))
            spread = sum((x - mean) ** 2 for x in amounts) / (len(amounts) - 1) if len(amounts) > 1 else 0
            category, state = _usual([x["category"] for x in before]), _usual([x["state"] for x in before])
            for r in arrived:
                amt = float("-inf") if r["amt"] is None else float(r["amt"])
                flags = (spread > 1e-9 and amt - mean > 3 * spread ** 0.5,
                         amt > most,
                         category is not None and r["category"] in RISKY_CATEGORIES and r["category"] != category and amt > 50,
                         None not in (state, r["state"]) and r["state"] != state,
                         hours[r["hour"]] > 3)
                if any(flags):
                    out.append((str(r["trans_num"]), r["cc_num"], str(day), *map(int, flags)))
            before += arrived
    return sorted(out)


def test_usual_values_take_one_shuffle(spark):
    days = [(1, "2024-01-01", "state", "CA", 2), (1, "2024-01-02", "state", "NY", 3), (1, "2024-01-03", "state", "CA", 1)]
    daily = spark.createDataFrame(days, "cc_num long, arrival_date string, dim string, value string, n long")
    got = _modes_before(daily)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["arrival_date"], r["most_frequent_state"]) for r in got.collect()) == [
        ("2024-01-01", None), ("2024-01-02", "CA"), ("2024-01-03", "NY")]
