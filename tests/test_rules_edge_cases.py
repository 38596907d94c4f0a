"""Hand-computed boundary cases of the baseline, the rules and the scores."""

import math

from pyspark.sql import functions as F

from cardwatch.operators import reports
from cardwatch.operators.baseline import customer_baseline
from cardwatch.operators.profiling import row_count
from cardwatch.operators.rules import flag_transactions

from tests.builders import frame, hourly, ts, txn


def flags(spark, rows, col):
    df = flag_transactions(frame(spark, rows))
    return [r[col] for r in df.orderBy("trans_num").collect()]


def test_smallest_spike_flags_only_the_outlier(spark):
    rows = hourly(10, amt="10.00") + [txn(amt="1000.00", when=ts(day=2))]
    base = customer_baseline(frame(spark, rows)).collect()[0]
    assert math.isclose(base["avg_transaction_amount"], 100.0)
    assert math.isclose(base["stdev_transaction_amount"], 298.496231, rel_tol=1e-8)
    assert flags(spark, rows, "amount_spike_flag") == [0] * 10 + [1]


def test_too_little_history_never_spikes(spark):
    rows = hourly(9, amt="10.00") + [txn(amt="1000.00", when=ts(day=2))]
    assert sum(flags(spark, rows, "amount_spike_flag")) == 0


def test_low_outlier_is_not_a_spike(spark):
    rows = hourly(10, amt="1000.00") + [txn(amt="10.00", when=ts(day=2))]
    assert sum(flags(spark, rows, "amount_spike_flag")) == 0


def test_constant_amounts_give_zero_deviation_and_no_error(spark):
    rows = hourly(3, amt="20.00")
    assert customer_baseline(frame(spark, rows)).collect()[0]["stdev_transaction_amount"] == 0.0
    assert flags(spark, rows, "amount_spike_flag") == [0, 0, 0]


def test_single_row(spark):
    rows = [txn()]
    b = customer_baseline(frame(spark, rows)).collect()[0]
    assert b["stdev_transaction_amount"] is None
    assert b["avg_daily_transaction_count"] is None and b["avg_daily_spend"] is None
    f = flag_transactions(frame(spark, rows)).collect()[0]
    assert [f[c] for c in ("amount_spike_flag", "max_amount_flag", "category_flag", "state_flag",
                           "velocity_flag")] == [0] * 5


def test_midnight_counts_one_date_boundary(spark):
    rows = [txn(amt="10.00", when=ts(hour=23, minute=59)), txn(amt="30.00", when=ts(day=1, minute=1))]
    b = customer_baseline(frame(spark, rows)).collect()[0]
    assert b["avg_daily_transaction_count"] == 2.0 and b["avg_daily_spend"] == 40.0


def test_ceiling_only_fires_against_a_supplied_baseline(spark):
    rows = [txn(amt="100.00", when=ts(hour=1)), txn(amt="100.01", when=ts(hour=2))]
    tx = frame(spark, rows)
    supplied = customer_baseline(tx).withColumn("max_transaction_amount", F.lit(100).cast("decimal(18,2)"))
    got = [r["max_amount_flag"] for r in flag_transactions(tx, supplied).orderBy("trans_num").collect()]
    assert got == [0, 1]
    assert flags(spark, rows, "max_amount_flag") == [0, 0]


def test_category_threshold_is_strict(spark):
    rows = hourly(5, category="home") + [
        txn(category="misc_net", amt="50.00", when=ts(day=1)),
        txn(category="misc_net", amt="50.01", when=ts(day=1, hour=2)),
        txn(category="travel", amt="900.00", when=ts(day=1, hour=4)),
    ]
    assert flags(spark, rows, "category_flag")[-3:] == [0, 1, 0]


def test_usual_risky_category_is_not_flagged(spark):
    rows = hourly(4, category="shopping_net") + [txn(category="shopping_net", amt="900.00", when=ts(day=1))]
    assert sum(flags(spark, rows, "category_flag")) == 0


def test_mode_tie_goes_to_the_lowest_state(spark):
    rows = [txn(state=s, when=ts(hour=i)) for i, s in enumerate(["NY", "NY", "CA", "CA"])]
    assert customer_baseline(frame(spark, rows)).collect()[0]["most_frequent_state"] == "CA"
    assert flags(spark, rows, "state_flag") == [1, 1, 0, 0]


def test_null_is_a_mode_value(spark):
    rows = [txn(state=s, when=ts(hour=i)) for i, s in enumerate([None, None, "NY"])]
    b = customer_baseline(frame(spark, rows)).collect()[0]
    assert b["most_frequent_state"] is None and b["count_distinct_states"] == 1
    assert sum(flags(spark, rows, "state_flag")) == 0


def test_velocity_threshold_and_clock_hours(spark):
    three = [txn(when=ts(hour=1, minute=m)) for m in (0, 10, 20)]
    four = [txn(when=ts(hour=3, minute=m)) for m in (0, 10, 20, 30)]
    assert flags(spark, three + four, "velocity_flag") == [0, 0, 0, 1, 1, 1, 1]
    boundary = [txn(when=ts(hour=10, minute=59)), txn(when=ts(hour=10, minute=59, second=30)),
                txn(when=ts(hour=11)), txn(when=ts(hour=11, second=1))]
    assert sum(flags(spark, boundary, "velocity_flag")) == 0
    other_days = [txn(when=ts(day=d, hour=10)) for d in range(4)]
    assert sum(flags(spark, other_days, "velocity_flag")) == 0


def test_null_times_share_one_bucket_per_card(spark):
    rows = [txn(when=None) for _ in range(4)] + [txn(cc=2, when=None)]
    got = flag_transactions(frame(spark, rows)).groupBy("cc_num").agg(F.sum("velocity_flag")).collect()
    assert dict((r[0], r[1]) for r in got) == {1: 4, 2: 0}


def test_null_card_has_baseline_but_no_flagged_rows(spark):
    rows = [txn(cc=None, when=ts(hour=1)), txn(cc=None, when=ts(hour=2))]
    b = customer_baseline(frame(spark, rows)).collect()
    assert len(b) == 1 and b[0]["cc_num"] is None and b[0]["most_frequent_category"] is None
    assert flag_transactions(frame(spark, rows)).count() == 0


def test_null_id_counts_as_row_but_not_as_transaction(spark):
    rows = [txn(when=ts(hour=1)), txn(when=ts(hour=2)), txn(trans_num=None, when=ts(hour=3))]
    tx = frame(spark, rows)
    assert row_count(tx).collect()[0][0] == 3
    assert customer_baseline(tx).collect()[0]["total_transactions"] == 2


def test_half_up_rounding_of_rates(spark):
    from cardwatch.functions.columns import pct
    got = spark.range(1).select(pct(F.lit(1), F.lit(32)).alias("p"), pct(F.lit(1), F.lit(8)).alias("q"),
                                pct(F.lit(1), F.lit(0)).alias("z")).collect()[0]
    assert (got["p"], got["q"], got["z"]) == (3.13, 12.5, None)


def test_empty_input_keeps_five_rule_rows(spark):
    flagged = flag_transactions(frame(spark, []))
    perf = reports.rule_performance(flagged).collect()
    assert len(perf) == 5 and all(r["total_alerts"] is None for r in perf)
    assert reports.daily_alert_summary(flagged).count() == 0
