"""Jobs that store state, learn or stream have a defined result before anything has arrived."""

import os

import pytest

from cardwatch.plans import jobs
from cardwatch.sources.schemas import TABLES

RULES = ["Amount Spike", "Max Amount", "Category", "Geographic anomaly", "Velocity"]


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(autouse=True)
def isolated_output(spark, tmp_path):
    spark.conf.set("spark.cardwatch.output.dir", str(tmp_path / "out"))
    yield
    spark.conf.unset("spark.cardwatch.output.dir")


def test_weights_without_labels(spark, empty_root):
    assert [tuple(r) for r in jobs.learned_rule_weights(spark, empty_root).collect()] == [("intercept", None)] + [(r, 0.0) for r in RULES]
