"""Purging a stored table, also after a stop; all rows are made up for the tests."""

import datetime as dt

import pytest

from cardwatch.functions.columns import month_start
from cardwatch.plans import records

from tests.builders import frame, ts, txn

KEEP_FROM = dt.date(2024, 2, 10)


@pytest.fixture()
def stored(spark, workdir):
    rows = [txn(cc=1, trans_num="old", when=ts(day=1)), txn(cc=2, trans_num="suspect", when=ts(day=35)), txn(cc=2, trans_num="suspect", when=ts(day=35)),
            txn(cc=3, trans_num="disputed", when=ts(day=36)), txn(cc=None, trans_num=None, when=ts(day=36)), txn(cc=4, trans_num="same month", when=ts(day=45)),
            txn(cc=5, trans_num="decided", when=ts(day=37)), txn(cc=1, trans_num="new", when=ts(day=90))]
    table = f"{workdir}/table"
    frame(spark, rows).withColumn("month", month_start("trans_date_trans_time")).write.partitionBy("month").parquet(table)
    suspects = spark.createDataFrame([(2,), (None,)], "cc_num long")
    cases = spark.createDataFrame([(None, "disputed", False), (None, None, False), (5, "decided", True)], "cc_num long, trans_num string, decided boolean")
    left = ["disputed", "new", "same month", "suspect", "suspect"]
    return table, f"{workdir}/rescued", suspects, cases, left


def _names(spark, table):
    return sorted(str(r["trans_num"]) for r in spark.read.parquet(table).collect())


def test_evidence_stays_and_a_second_purge_deletes_nothing(spark, stored):
    table, rescued, suspects, cases, left = stored
    for _ in range(2):
        records.purge_stored_rows(spark, table, rescued, suspects, cases, KEEP_FROM)
        assert _names(spark, table) == left


@pytest.mark.parametrize("step", [1, 2, 3])
def test_a_stopped_purge_is_repeated_without_loss(spark, stored, monkeypatch, step):
    table, rescued, suspects, cases, left = stored
    calls = []

    def stopping(write):
        def run(*args, **kwargs):
            calls.append(args)
            if len(calls) == step + 1:
                if write is records_replace:  # a stop after the month was removed, before its rows were back
                    spark.createDataFrame([], spark.read.parquet(rescued).drop("month").schema).write.mode("overwrite").parquet(f"{table}/month=2024-02-01")
                raise KeyboardInterrupt
            return write(*args, **kwargs)
        return run

    records_replace = records.replace_partitions
    with monkeypatch.context() as patch:
        patch.setattr(records, "replace_partitions", stopping(records.replace_partitions))
        patch.setattr(records, "write_table", stopping(records.write_table))
        patch.setattr(records, "write_months", stopping(records.write_months))
        with pytest.raises(KeyboardInterrupt):
            records.purge_stored_rows(spark, table, rescued, suspects, cases, KEEP_FROM)
    records.purge_stored_rows(spark, table, rescued, suspects, cases, KEEP_FROM)
    assert _names(spark, table) == left
