"""Intermediate results of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cardwatch.session import checkpoint_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared checkpoint folder as Parquet and read back, which cuts its lineage."""
    path = f"{checkpoint_dir(frame.sparkSession)}/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
