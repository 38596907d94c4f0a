"""Passages that repeat across documents, removed line by line.

A rolling hash runs over the hashes of neighbouring lines.  A chunk boundary
falls wherever the rolling hash occurs only once in the corpus, so
boundaries follow from the text alone and lines inserted elsewhere do not
shift them.  What lies between two boundaries is a chunk of lines whose
every neighbourhood is repeated; chunks of enough words lose the lines that
are, byte for byte, copies of an earlier document's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.prefilter import mark_possible
from cardwatch.llm.storing import stored

LEAST_WORDS = 50


def _line_windows(texts: DataFrame, least_words: int) -> DataFrame:
    """Rolling hashes over each line and its successor, and of single lines long enough for a passage.

    Blank lines are skipped; ``at`` is a line's number, ``next`` that of the
    line the window ends with.  The lines are a column of their own, so every
    text is split and hashed once, however often its lines are used.
    """
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words")))
    split = texts.select("_doc", F.filter(numbered, lambda x: x["words"] > 0).alias("lines"))
    lines, others = F.col("lines"), F.greatest(F.size("lines") - 1, F.lit(0))
    pairs = F.zip_with(F.slice(lines, 1, others), F.slice(lines, 2, others),
                       lambda a, b: F.struct(a["at"].alias("at"), b["at"].alias("next"),
                                             F.xxhash64(a["hash"], b["hash"]).alias("rolled"),
                                             a["words"].alias("words"), b["words"].alias("next_words")))
    single = F.transform(F.filter(lines, lambda x: x["words"] >= least_words),
                         lambda a: F.struct(a["at"].alias("at"), a["at"].alias("next"), a["hash"].alias("rolled"),
                                            a["words"].alias("words"), a["words"].alias("next_words")))
    return split.select("_doc", F.explode(F.concat(pairs, single)).alias("w")).select("_doc", "w.*")


def _runs(lines: DataFrame) -> DataFrame:
    """Per document, the numbered lines as an array of unbroken runs (``start``, ``end``)."""
    order = Window.partitionBy("_doc").orderBy("line")
    return (lines.select("_doc", "line").distinct()
                 .withColumn("run", F.col("line") - F.row_number().over(order))
                 .groupBy("_doc", "run").agg(F.min("line").alias("start"), F.max("line").alias("end"))
                 .groupBy("_doc").agg(F.collect_list(F.struct("start", "end")).alias("runs")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``lines_removed``.

    A passage is a run of lines, or one line, of at least ``least_words``
    words in which each pair of neighbouring lines occurs more than once in
    the corpus.  The copy under the smallest id (within a document, the
    first) stays; every line keeps at least that copy.  A text that loses
    all its lines becomes empty.  Rows that repeat an id and text count as
    one document and keep or lose the same lines.  Rows without an id come
    after all others; NULL texts stay NULL.
    """
    kept = [c for c in docs.columns if c != "lines_removed"]
    place = F.struct(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(2**63 - 1)).alias("id"),
                     F.xxhash64(f"`{text_col}`").alias("text"))
    source = docs.select(place.alias("_doc"), *[F.col(f"`{c}`") for c in kept])
    texts = source.where(F.col(f"`{text_col}`").isNotNull()).select("_doc", F.col(f"`{text_col}`").alias("text"))

    windows = stored(_line_windows(texts, least_words), "windows")
    # The few hashes that repeat are found by a plain count, before anything is compared or sorted.  Both tables
    # of hashes are stored before they are joined, so that Spark can split the rows of a very common one.
    counted = stored(windows.groupBy("rolled").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rolled"), "repeated-hashes")
    again = stored(windows.join(counted.hint("shuffle_hash"), "rolled"), "repeated-windows")
    use = F.struct("_doc", "at", "next")
    first = stored(again.groupBy("rolled").agg(F.min(use).alias("first"), F.max(use).alias("last"))
                        .where("first <> last").select("rolled", "first"), "first-windows")
    repeated = stored(again.join(first, "rolled").select("_doc", "at", "next", "words", "next_words", "first"), "later-windows")

    # Chunks: lines touched by repeated windows, as long as each window begins where an earlier one has reached.
    order = Window.partitionBy("_doc").orderBy("at", "next")
    reached = F.max("next").over(order.rowsBetween(Window.unboundedPreceding, -1))
    chunked = repeated.withColumn("chunk", F.sum(F.when(F.col("at") <= reached, 0).otherwise(1)).over(order))
    lines = chunked.select("_doc", "chunk", F.explode(F.array(
        F.struct(F.col("at").alias("line"), F.col("words").alias("n")),
        F.struct(F.col("next").alias("line"), F.col("next_words").alias("n")))).alias("l")).select("_doc", "chunk", "l.*").distinct()
    long_enough = lines.groupBy("_doc", "chunk").agg(F.sum("n").alias("n")).where(F.col("n") >= least_words)
    copies = stored(chunked.join(long_enough, ["_doc", "chunk"])
                    .where(F.struct("_doc", "at", "next") != F.col("first"))
                    .select("_doc", F.explode(F.array_distinct(F.array(
                        F.struct(F.col("at").alias("line"), F.col("first._doc").alias("from"), F.col("first.at").alias("from_line")),
                        F.struct(F.col("next").alias("line"), F.col("first._doc").alias("from"), F.col("first.next").alias("from_line"))
                    ))).alias("c")).select("_doc", "c.*").distinct(), "copied-lines")

    # Byte comparison of every line to be removed with the line it copies; other texts stay where they are.
    sources = copies.select(F.col("from").alias("_doc"), F.col("from_line").alias("line"))
    wanted = copies.select("_doc", "line").unionByName(sources)
    involved = mark_possible(texts, F.col("_doc"), wanted.select("_doc"), "_involved").where("_involved")
    bytes_of = (involved.join(_runs(wanted), "_doc")
                     .select("_doc", "text", F.explode("runs").alias("run"))
                     .select("_doc", "run.start", F.posexplode(F.slice(
                         F.split("text", "\n"), F.col("run.start") + 1, F.col("run.end") - F.col("run.start") + 1)))
                     .select("_doc", (F.col("start") + F.col("pos")).alias("line"), F.col("col").alias("content")).distinct())
    same = (copies.join(bytes_of, ["_doc", "line"])
                  .join(bytes_of.select(F.col("_doc").alias("from"), F.col("line").alias("from_line"),
                                        F.col("content").alias("original")), ["from", "from_line"])
                  .where(F.col("content") == F.col("original")))
    left = F.array_join(F.filter(F.split(f"`{text_col}`", "\n"), lambda line, i: ~F.exists(
        "runs", lambda r: (r["start"] <= i) & (i <= r["end"]))), "\n")
    text = F.when(F.col("runs").isNull(), F.col(f"`{text_col}`")).otherwise(left).alias(text_col)
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["start"] + 1)
    marked = mark_possible(source, F.col("_doc"), copies.select("_doc"), "_shortened")
    whole = marked.where(~F.col("_shortened")).select(*[F.col(f"`{c}`") for c in kept], F.lit(0).alias("lines_removed"))
    return whole.unionByName(
        marked.where("_shortened").join(_runs(same), "_doc", "left")
              .select(*[text if c == text_col else F.col(f"`{c}`") for c in kept],
                      F.coalesce(removed, F.lit(0)).alias("lines_removed")))
