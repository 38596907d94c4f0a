"""A corpus prepared for training: five stages from raw documents to token ids.

Each stage takes the documents its predecessor kept, as read back from
Parquet, and returns those that go on.  All stages but the last return the
columns of the documents table; the last adds the token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.byte_bpe import encode_and_decode
from cardwatch.llm.decontamination import find_leaks
from cardwatch.llm.language_id import UNDETERMINED, identify_languages, train
from cardwatch.llm.line_dedup import remove_repeated_passages
from cardwatch.llm.ngram_join import similar_documents
from cardwatch.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language; NULL texts and texts without a letter go."""
    model = train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that other documents brought first; those left blank by that go."""
    cut = remove_repeated_passages(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.when(F.col("lines_removed") == 0, F.col("n_chars"))
                          .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near copies, with the smallest id if any has one.

    Ids may repeat or be missing, so rows are told apart by their place in
    the files that ``docs`` is read from.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("_metadata.file_path").alias("file"),
                   F.col("_metadata.row_index").alias("at"))
    return similar_documents(docs.select("*", row.alias("_row")), id_col="_row") \
        .where(F.col("_row") == F.col("class_id")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that give away no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("_id"), "text_hash").distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("text_hash")),
                     "left_anti")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document, and whether they decode to exactly its text."""
    encoded = encode_and_decode(docs)
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", whole.alias("decodes_to_text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_passages),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
