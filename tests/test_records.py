"""Lasting records on rows made up for the tests: versions, merchants, rings, extracts, catalog, peers, timelines."""

import random

import pytest
from cardwatch.operators.baseline import customer_baseline
from cardwatch.operators.graph import merchant_card_components
from cardwatch.operators.versions import transaction_versions
from cardwatch.plans import jobs, records
from cardwatch.sources.schemas import CARD_TXN

from tests.builders import frame, ts, txn


@pytest.fixture(autouse=True)
def isolated_output(spark, tmp_path):
    spark.conf.set("spark.cardwatch.output.dir", str(tmp_path / "out"))
    yield
    spark.conf.unset("spark.cardwatch.output.dir")


def test_returning_content_is_a_new_version(spark):
    def sent(minute, amt, **kw):
        return txn(trans_num="a", when=ts(), amt=amt, ingested=ts(minute=minute), **kw)
    rows = [sent(1, "1.00"), sent(2, "1.00"), sent(3, "2.00"), sent(4, "1.00"), sent(4, "0.50"), sent(5, None), sent(6, None), txn(trans_num=None)]
    got = [(str(r["amt"]), r["version"], r["valid_from"].minute, r["valid_to"] and r["valid_to"].minute)
           for r in transaction_versions(frame(spark, rows)).orderBy("version").collect()]
    assert got == [("1.00", 1, 1, 3), ("2.00", 2, 3, 4), ("0.50", 3, 4, 5), ("None", 4, 5, None)]


def test_merchants_keep_their_ids(spark, workdir):
    first = [txn(merchant="Größe", category=" Home"), txn(merchant=" GRÖSSE ", category="home"), txn(merchant="Größe", category="travel"),
             txn(merchant="Irmak"), txn(merchant="ırmak"), txn(merchant="  "), txn(merchant=None)]
    got = {r["display_name"]: r for r in records.update_merchant_directory(spark, frame(spark, first), workdir).collect()}
    assert set(got) == {"Größe", "Irmak", "ırmak"} and len({r["merchant_id"] for r in got.values()}) == 3
    assert got["Größe"]["spellings"] == 2 and got["Größe"]["main_category"] == "home"
    later = frame(spark, first + [txn(merchant="grösse", category=None)] * 3 + [txn(merchant=f"new {i}") for i in range(20)])
    again = {r["display_name"]: r["merchant_id"] for r in records.update_merchant_directory(spark, later, workdir).collect()}
    assert again["grösse"] == got["Größe"]["merchant_id"] and again["Irmak"] == got["Irmak"]["merchant_id"]
    assert len(set(again.values())) == len(again) == 23


def test_rings_of_the_feed(spark, sf0001, odd_root):
    for root in (sf0001, odd_root):
        assert sorted(map(tuple, records.merchant_card_components_sql(spark, root).collect())) == \
            sorted(map(tuple, jobs.merchant_card_components(spark, root).collect()))


def test_extract_hides_cards_but_keeps_their_baseline(spark, odd_root):
    out = records.tokenised_transaction_extract(spark, odd_root)
    tx = spark.read.schema(CARD_TXN).parquet(f"{odd_root}/card_txn.parquet")
    assert out.columns == [c if c != "cc_num" else "card_token" for c in tx.columns] + ["home_state", "birth_year"]
    assert out.count() == tx.count() and out.where("card_token is null").count() == tx.where("cc_num is null").count()
    tokens = {r[0] for r in out.select("card_token").distinct().collect()}
    assert len(tokens) == tx.select("cc_num").distinct().count()
    measures = ["total_transactions", "max_transaction_amount", "count_distinct_merchants", "most_frequent_category", "most_frequent_hour"]
    hidden = customer_baseline(out.withColumnRenamed("card_token", "cc_num")).groupBy(*measures).count()
    assert sorted(map(str, hidden.collect())) == sorted(map(str, customer_baseline(tx).groupBy(*measures).count().collect()))
    assert {r[0] for r in records.tokenised_transaction_extract(spark, odd_root).select("card_token").distinct().collect()} == tokens


def test_published_results_follow_the_feed(spark, odd_root, tmp_path):
    tx = spark.read.schema(CARD_TXN).parquet(f"{odd_root}/card_txn.parquet")
    folder = str(tmp_path / "published")
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("customer_baseline")
    try:
        records.publish_results(spark, tx, folder)
        some = tx.where("cc_num % 2 = 0")
        counts = dict(map(tuple, records.publish_results(spark, some, folder).collect()))
        assert len(counts) == 6 and counts["customer_baseline"] == customer_baseline(some).count()
        assert spark.table("spark_catalog.default.CUSTOMER_Baseline").dtypes == customer_baseline(some).dtypes
    finally:
        spark.catalog.dropTempView("customer_baseline")
        for name in records.VIEW_NAMES:
            spark.sql(f"DROP VIEW IF EXISTS spark_catalog.default.{name}")
