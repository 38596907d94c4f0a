"""Stored-state jobs follow an input that changes between runs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from cardwatch.operators.profiling import data_quality_profile
from cardwatch.sources import tables


@pytest.fixture()
def deliveries(spark, data_root, tmp_path):
    """A table folder whose feed arrives in two files; the second is delivered on call."""
    source, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "tables")
    tx = tables.load_transactions(spark, source)
    for part, rows in (("1", tx.where("ingested_at < '2023-09-10 12:00:00'")), ("2", tx.where("ingested_at >= '2023-09-10 12:00:00'"))):
        rows.coalesce(1).write.parquet(str(tmp_path / part))
    os.makedirs(f"{root}/card_txn.parquet")
    for name in ("spend_category", "card_holder", "chargeback", "rule_setting"):
        shutil.copy(f"{source}/{name}.parquet", root)

    def deliver(part: str) -> None:
        for name in os.listdir(tmp_path / part):
            if name.endswith(".parquet"):
                shutil.copy(tmp_path / part / name, f"{root}/card_txn.parquet/{part}-{name}")

    deliver("1")
    spark.conf.set("spark.cardwatch.output.dir", str(tmp_path / "out"))
    yield root, lambda: deliver("2")
    spark.conf.unset("spark.cardwatch.output.dir")


def test_quality_profile_of_an_empty_feed_has_all_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    got = data_quality_profile(tables.load_transactions(spark, root).limit(0), tables.load_spend_categories(spark, root))
    assert got.count() == 9 and got.agg(F.sum("null_count")).first()[0] == 0
