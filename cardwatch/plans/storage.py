"""Where jobs keep their tables, and versioned tables for upserts.

Spark cannot overwrite a Parquet folder it is reading from, so tables that
are updated in place (upserts, merges) are stored as immutable versions:
``<table>/version=<n>/``.  A writer produces version ``n + 1`` next to the
current one; readers take the highest complete version.  A failed write
leaves an incomplete version that readers ignore and the next write
replaces, so reruns never duplicate rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import file_system, join_path, output_dir
from cardwatch.sources.sinks import is_complete, write_table


#: Raise when a release can no longer read the state an earlier one stored.
STATE_FORMAT = 1


def job_root(spark: SparkSession, source: str, job: str, output: str | None = None) -> str:
    """Output folder of ``job`` for the tables under ``source``.

    The folder name carries a digest of the source location and the version
    of the state's format, so jobs over different inputs never share state,
    and reruns resume, also with a later release.
    """
    location = file_system(spark, source)[1].toString()
    digest = hashlib.sha1(f"{location}|{STATE_FORMAT}".encode()).hexdigest()[:12]
    return join_path(output_dir(spark, output), job, digest)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop = file_system(spark, path)
    if not fs.exists(hadoop):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop) if s.isDirectory())


def versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions of a versioned table, oldest first."""
    out = []
    for name in _list_dirs(spark, table):
        if name.startswith("version="):
            n = int(name.split("=", 1)[1])
            if is_complete(spark, join_path(table, name)):
                out.append(n)
    return sorted(out)


def current_version(spark: SparkSession, table: str) -> int | None:
    vs = versions(spark, table)
    return vs[-1] if vs else None


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    v = current_version(spark, table)
    return None if v is None else spark.read.parquet(join_path(table, f"version={v}"))


def write_next_version(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as the next version of ``table`` and return it read back."""
    spark = df.sparkSession
    v = current_version(spark, table)
    return write_table(df, join_path(table, f"version={(v or 0) + 1}"))
