"""Storage helpers: whole-table overwrite, per-day partition replacement, read-back counts.

Writes go through Spark's file commit protocol, so a retried task never
leaves duplicate files behind, and every write replaces its target instead
of appending: re-running a job after a failure converges on the same
folder contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import join_path, path_exists


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table as read back from storage."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       fmt: str = "parquet") -> None:
    """Overwrite only the partitions of ``path`` present in ``df`` (dynamic overwrite)."""
    (df.write.mode("overwrite").format(fmt)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).save(path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a finished write (Spark's ``_SUCCESS`` marker)."""
    return path_exists(spark, join_path(path, "_SUCCESS"))


def read_back_count(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """One row ``(table_name, row_count)`` counted from what is stored at ``path``."""
    return (spark.read.format(fmt).load(path)
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("table_name"), "row_count"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
