"""Streaming access to the transaction feed and end-of-input handling.

The feed is read with the file source and its declared schema, in the
order files land (rows inside a file are stored in arrival order).  Event-
time operators use a watermark on the purchase time with the feed's
lateness limit: a row is on time when it arrives at most six hours after
the purchase, so rows the watermark could drop are exactly the late rows
the reports leave out - provided arrival never precedes the purchase
(``data_quality_profile`` counts rows that break this).

The watermark follows the rows alone, so windows at the end of the feed stay
open until later rows close them.  A job's result is made of the closed
windows in its sink and, computed from the feed's latest rows, the windows
still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.session import file_system, join_path, path_exists
from cardwatch.sources.schemas import CARD_TXN
from cardwatch.sources.sinks import write_table

LATENESS = "6 hours"
LATENESS_MICROS = 6 * 3600 * 1_000_000

#: Input of one micro-batch (bytes): a backlog of many small files takes few batches, each of bounded size.
BATCH_BYTES = 1 << 30
#: The same for windowed streams, whose state holds all windows of a batch at once.
WINDOW_BATCH_BYTES = 1 << 27


def stream_location(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts for ``source``.

    A landing folder is used as it is; a single file becomes a glob that
    matches just that file, since the stream source watches folders.
    """
    fs, hpath = file_system(spark, source)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, name = source.rsplit("/", 1)
        return f"{head}/[{name[0]}]{name[1:]}"
    return source


def read_feed(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES, schema: StructType = CARD_TXN) -> DataFrame:
    """The raw feed, or another table, as a stream; a micro-batch takes files up to ``batch_bytes``, at least one."""
    return (spark.readStream.schema(schema)
                 .option("maxBytesPerTrigger", batch_bytes)
                 .parquet(stream_location(spark, source)))


def on_time(stream: DataFrame) -> DataFrame:
    """Rows with a purchase time that arrived within the lateness limit."""
    delay = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("trans_date_trans_time"))
    return stream.where(F.col("trans_date_trans_time").isNotNull() & (delay <= F.lit(LATENESS_MICROS)))


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None = None):
    """Start a streaming query whose state is split into ``state_partitions`` partitions.

    The count is fixed in the checkpoint when a query first starts; it
    defaults to the cluster's parallelism rather than the session's batch
    shuffle setting, which is usually sized for far larger batch jobs.  The
    session setting is restored once the query has started.
    """
    parts = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(parts))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def run_available(query_builder, checkpoint: str, sink: str, state_partitions: int | None = None) -> str | None:
    """Run a streaming query until all available input is processed.

    Returns the watermark its last batch worked with (ISO 8601), if it ran any.
    """
    writer = (query_builder.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink)
              .trigger(availableNow=True))
    query = start_with_state_partitions(writer, query_builder.sparkSession, state_partitions)
    query.awaitTermination()
    marks = [p["eventTime"]["watermark"] for p in query.recentProgress if "watermark" in (p["eventTime"] or {})]
    return max(marks, default=None)


def run_windows(query_builder, folder: str) -> tuple[DataFrame, DataFrame]:
    """Run a windowed query over what has arrived: the closed windows, and the watermark (``closed_until``).

    The watermark is stored next to the sink, since a run without new files
    reports none.  It may lag behind the sink after a stop between the two
    writes, so open windows must still be checked against the sink.
    """
    spark, sink, mark = query_builder.sparkSession, join_path(folder, "sink"), join_path(folder, "watermark")
    reached = run_available(query_builder, join_path(folder, "checkpoint"), sink)
    if reached is not None or not path_exists(spark, mark):
        write_table(spark.sql("SELECT to_timestamp(:t) AS closed_until", {"t": reached or "1970-01-01T00:00:00Z"}), mark)
    return spark.read.schema(query_builder.schema).parquet(sink), spark.read.parquet(mark)
