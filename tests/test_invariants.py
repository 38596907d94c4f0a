"""Invariants of the monitoring chain on generated transaction sets (made-up rows)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from cardwatch.operators.baseline import customer_baseline
from cardwatch.operators.rules import FLAG_COLUMNS, flag_transactions

from tests.builders import BASE, frame

CATEGORIES = ["home", "misc_net", "shopping_net", "grocery_pos", " home", None]
STATES = ["NY", "CA", "ny", None]

row = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.integers(min_value=0, max_value=96 * 60),
    st.decimals(min_value=Decimal("-50"), max_value=Decimal("2000"), places=2),
    st.sampled_from(CATEGORIES),
    st.sampled_from(STATES),
    st.sampled_from([0, 1, None]),
    st.booleans(),
)


def build(rows):
    out = []
    for i, (cc, minute, amt, cat, state, label, no_time) in enumerate(rows):
        when = None if no_time and i % 3 == 0 else BASE + dt.timedelta(minutes=minute)
        out.append((f"{i % 7:032x}", cc, when, amt, cat, f"m{i % 4}", state, label,
                    BASE + dt.timedelta(days=10, seconds=i)))
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=5, max_size=30), st.permutations(range(30)))
def test_order_and_partitioning_do_not_matter(spark, rows, perm):
    data = build(rows)
    shuffled = [data[i] for i in perm if i < len(data)]
    a = flag_transactions(frame(spark, data)).orderBy("trans_num", "trans_date_trans_time", "amt", "state", "category")
    b = flag_transactions(frame(spark, shuffled).repartition(5)).orderBy(
        "trans_num", "trans_date_trans_time", "amt", "state", "category")
    cols = [c for c in a.columns if c != "stdev_transaction_amount"]
    assert sorted(map(tuple, a.select(cols).collect()), key=repr) == sorted(map(tuple, b.select(cols).collect()), key=repr)
