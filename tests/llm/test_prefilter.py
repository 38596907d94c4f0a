"""The filter ahead of a join never loses a row."""

from pyspark.sql import functions as F

from cardwatch.llm.prefilter import mark_possible


def test_no_key_is_lost_and_most_others_are(spark):
    rows = spark.range(20000).select(F.struct("id", F.lit("x").alias("t")).alias("k"), "id")
    keys = rows.where("id % 10 = 3").select("k").unionByName(rows.where("id = 13").select("k"))
    got = mark_possible(rows, F.col("k"), keys, "possible")
    assert got.columns == ["k", "id", "possible"] and got.count() == 20000
    found = {r["id"] for r in got.where("possible").collect()}
    assert set(range(3, 20000, 10)) <= found and len(found) < 2100
    assert mark_possible(rows, F.col("k"), keys.limit(0), "possible").where("possible").count() == 0
