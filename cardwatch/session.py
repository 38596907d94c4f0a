"""Session settings the monitoring jobs rely on.

All calendar dates and clock hours in this package are UTC.  Column
expressions compute them from epoch seconds, so results do not depend on
the session time zone; timestamps are still displayed in the session zone,
so jobs pin it to UTC for readable output.

Jobs that persist intermediate results or cut lineage write below the
shared checkpoint folder named by ``spark.checkpoint.dir``.  That folder
must be reachable from every executor.  Only a session on a single machine
that names none gets a temporary folder there.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.cardwatch.output.dir"


def use_utc(spark: SparkSession) -> None:
    """Display and parse timestamps in UTC, the zone of the transaction feed."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Read from the session; raises if the cluster names none, because a
    local fallback would not survive the loss of an executor.
    """
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session: its own disk is the shared storage.
        path = tempfile.mkdtemp(prefix="cardwatch-checkpoint-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Folder that receives tables written by the jobs.

    An explicit ``output`` wins, then the ``spark.cardwatch.output.dir``
    setting, then a ``cardwatch`` folder inside the checkpoint folder.
    """
    if output:
        return output.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/cardwatch"


def join_path(*parts: str) -> str:
    """Join path pieces with '/', keeping URI schemes such as ``s3a://`` intact."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it names it.

    A path without a scheme belongs to the cluster's default file system,
    just as when Spark reads or writes it.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below a folder."""
    fs, hadoop = file_system(spark, path)
    return fs.getContentSummary(hadoop).getLength()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hadoop = file_system(spark, path)
    return fs.exists(hadoop)
