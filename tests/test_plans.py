"""Physical-plan properties that matter at scale."""

import os

import pytest

from cardwatch.operators import reports, rules, sequences
from cardwatch.operators.baseline import customer_baseline
from cardwatch.sources.tables import load_transactions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tx(spark, data_root):
    return load_transactions(spark, os.path.join(data_root, "sf0.01"))


def test_no_python_in_the_monitoring_chain(tx):
    flagged = rules.flag_transactions(tx)
    for df in (customer_baseline(tx), flagged, reports.rule_performance(flagged),
               sequences.impossible_travel_flag(tx), sequences.sliding_hour_velocity(tx)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_rule_performance_aggregates_once(tx):
    flagged = rules.flag_transactions(tx)
    text = plan(reports.rule_performance(flagged))
    assert text.count("Union") == plan(flagged).count("Union")
    assert "Generate inline" in text


def test_parquet_scan_reads_only_needed_columns(tx):
    text = plan(reports.daily_alert_summary(rules.flag_transactions(tx)))
    schemas = [part.split("\n")[0] for part in text.split("ReadSchema:")[1:]]
    assert schemas and all("ingested_at" not in s for s in schemas)
    assert any("PushedFilters: [IsNotNull(cc_num)]" in line for line in text.splitlines())


def test_velocity_alone_does_not_compute_the_baseline(tx):
    text = plan(rules.velocity_flag(tx))
    assert "stddev" not in text and "mode(" not in text


def test_windows_over_rows_are_partitioned_by_card_and_hour(tx):
    for df in (sequences.impossible_travel_flag(tx), sequences.sliding_hour_velocity(tx)):
        text = plan(df)
        for line in text.splitlines():
            if "Window [" in line and "cc_num" in line:
                assert "_hk" in line or "_bucket" in line or "_hk" in text
