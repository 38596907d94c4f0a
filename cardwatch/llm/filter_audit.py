"""What each document filter removes, next to and in the order of the others.

Five filters judge every document; the last, a copy of a text with a smaller
id, depends on all documents.  They are read as a stream in micro-batches.
The state keeps, for every text, the smallest id seen and what it was
counted as.  When a smaller id arrives, the document counted as original
before is taken back and counted again as a copy, so the counters of failed
filters per part are right after every batch.  The report for all orders of
the filters follows from these counters alone.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cardwatch.session import path_exists
from cardwatch.sources.sinks import is_complete, write_table
from cardwatch.streaming.feed import start_with_state_partitions

FILTERS = "ABCDE"
COPY = "E"
SPACE = r"[\x20\x09-\x0D]+"
NO_ID = 2**63 - 1
COUNTED = "part string, fails string, good boolean, toxic boolean, n long"
ROW = ["digest", "id", "beaten", "part", "fails", "good", "toxic", "n"]
#: Texts of one bucket, about; their state is read and written together.
BUCKET_TEXTS = 100


def own_failures(text: Column) -> Column:
    """Letters of the filters a text fails by itself.

    A: under 200 words.  B: fewer than half its words are distinct.  C: more
    than 3 % of its characters are A-Z.  D: it holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return F.concat(F.when(F.size(words) < 200, "A").otherwise(""),
                    F.when(100 * F.size(F.array_distinct(words)) < 50 * F.size(words), "B").otherwise(""),
                    F.when(100 * capitals > 3 * F.length(text), "C").otherwise(""),
                    F.when(text.rlike("[#$%&*|]"), "D").otherwise(""))


def _only_first_by_id(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts instead of rows; within a batch only a text's smallest id can still be the original."""
    for frame in frames:
        least = frame.groupby("digest")["id"].transform("min")
        frame["beaten"], frame["id"] = frame["id"] != least, least
        yield frame.groupby(["bucket", *ROW[:-1]], sort=False)["n"].sum().reset_index()


def _count_texts(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters from new rows; the state holds the original of every text of one bucket.

    Texts share a bucket because a call costs far more than a row; each has
    its own entry: the smallest id and the counts of the rows with that id.
    """
    texts, changes = json.loads(state.get[0]) if state.exists else {}, []
    for frame in frames:
        for digest, ident, beaten, *counted in zip(*[frame[c].tolist() for c in ROW]):
            part, fails, good, toxic, n = counted
            least, originals = texts.get(digest, (None, []))
            if beaten or (least is not None and ident > least):
                changes.append([part, fails + COPY, good, toxic, n])
                continue
            if least is None or ident < least:
                for p, f, g, t, m in originals:
                    changes += [[p, f, g, t, -m], [p, f + COPY, g, t, m]]
                originals = []
            texts[digest] = (ident, [*originals, counted])
            changes.append(counted)
    state.update((json.dumps(texts),))
    yield pd.DataFrame(changes, columns=ROW[3:]).groupby(ROW[3:-1], sort=False)["n"].sum().reset_index()


def _buckets(spark: SparkSession, path: str, expected: int) -> int:
    """Number of buckets of a folder's state, fixed by its first run."""
    if not is_complete(spark, path):
        write_table(spark.createDataFrame([(expected // BUCKET_TEXTS + 1,)], "buckets long"), path)
    return spark.read.parquet(path).first()["buckets"]


def count_failures(docs: DataFrame, labels: DataFrame, folder: str, expected: int) -> DataFrame:
    """Documents by ``part`` (language), failed filters and labels, after all files of the stream ``docs``.

    The run goes on from where the last one in ``folder`` stopped, so it may
    be repeated when files have been added.  Each batch's changes replace
    those of an attempt that failed.  NULL texts count as empty, NULL
    languages as the empty name; rows without an id come after all others,
    and rows that share the smallest id of a text are no copies.

    ``expected`` is the number of documents to come, roughly; it sets how
    finely the state is split and counts only in a folder's first run.  The
    state lies where ``spark.sql.streaming.stateStore.providerClass`` says;
    choose RocksDB for corpora whose texts outnumber what memory holds.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce(F.col("text"), F.lit(""))
    judged = docs.select(F.col("doc_id").cast("long").alias("_doc"), F.left(F.sha2(text, 256), F.lit(32)).alias("digest"), F.coalesce("lang", F.lit("")).alias("part"),
                         own_failures(text).alias("fails"))
    buckets = _buckets(spark, f"{folder}/buckets", expected)
    rows = judged.join(known, F.col("_doc") == F.col("_id"), "left").select(
        F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"), "digest", F.coalesce("_doc", F.lit(NO_ID)).alias("id"), "part", "fails",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), F.lit(1).cast("long").alias("n"))
    changes = (rows.mapInPandas(_only_first_by_id, f"bucket long, digest string, id long, beaten boolean, {COUNTED}").groupBy("bucket")
                   .applyInPandasWithState(_count_texts, COUNTED, "texts string", "append", GroupStateTimeout.NoTimeout))

    def keep(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "fails", "good", "toxic").agg(F.sum("n").alias("n")) \
            .coalesce(1).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    writer = changes.writeStream.foreachBatch(keep).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
    start_with_state_partitions(writer, spark).awaitTermination()
    changed = spark.createDataFrame([], COUNTED)
    if path_exists(spark, f"{folder}/changes"):
        changed = spark.read.schema(COUNTED).parquet(f"{folder}/changes")
    return changed.groupBy("part", "fails", "good", "toxic").agg(F.sum("n").alias("n")).where("n <> 0")


def filter_interactions(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step in it, from :func:`count_failures`.

    ``kept``, ``removed`` and ``redundant`` (failing, but removed before)
    documents; ``unique_fails`` fail this filter only; ``good_lost`` and
    ``toxic_lost`` are removed here; ``shapley`` is what the filter removes
    over all orders: a document that fails k filters falls to each of them in
    one k-th of the orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = (counts.withColumn("filter_order", F.explode(F.split(F.lit(",".join(orders)), ",")))
                   .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    current = F.expr("substr(filter_order, step, 1)")
    fails, gone = F.contains("fails", current), F.expr("translate(fails, substr(filter_order, 1, step - 1), '') <> fails")

    def total(which: Column, of: Column = F.col("n")) -> Column:
        return F.sum(F.when(which, of).otherwise(0)).cast("long")

    removed = fails & ~gone
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("fails") == current).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
        total(fails, F.col("n") * F.expr(f"{len(orders)} div length(fails)")).alias("shapley"))
