"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.byte_bpe import encode_and_decode, with_digests
from cardwatch.llm.decontamination import find_leaks
from cardwatch.llm.filter_audit import count_failures, filter_interactions
from cardwatch.llm.hidden_markov import held_out_likelihood
from cardwatch.llm.language_id import held_out_languages
from cardwatch.llm.line_dedup import remove_repeated_passages
from cardwatch.llm.ngram_join import similar_documents
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.pseudonyms import pseudonymise
from cardwatch.llm.secret_scan import scan_secrets, summarise_secrets
from cardwatch.llm.toxicity import held_out_toxicity
from cardwatch.llm.vector_links import link_vectors
from cardwatch.session import checkpoint_dir
from cardwatch.streaming.feed import stream_location


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return similar_documents(documents).select("doc_id", "class_id", "n_links")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return held_out_languages(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return held_out_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_tokens(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return with_digests(encode_and_decode(documents, ranks_path)) \
        .select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document."""
    return summarise_secrets(scan_secrets(_table(spark, root, "documents").select("doc_id", "text")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    return find_leaks(documents, _table(spark, root, "benchmark")).select("doc_id", "item_id", "share")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that other documents brought first."""
    return remove_repeated_passages(_table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a hidden Markov model and under word frequencies."""
    return held_out_likelihood(_table(spark, root, "documents").select("doc_id", "text"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonymise(_table(spark, root, "documents"))


def vector_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among the embeddings of each label."""
    return link_vectors(_table(spark, root, "embeddings"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in the training sequences it was packed into, its ids as a checksum."""
    pieces = pack_documents(_table(spark, root, "documents").select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove per language, in every order; each batch gives every core one file."""
    source = f"{root}/documents.parquet"
    given = spark.read.parquet(source)
    docs = spark.readStream.schema(given.schema) \
        .option("maxFilesPerTrigger", spark.sparkContext.defaultParallelism).parquet(stream_location(spark, source))
    folder = f"{checkpoint_dir(spark)}/filters-{uuid.uuid4().hex}"
    return filter_interactions(count_failures(docs, _table(spark, root, "labels"), folder, given.count()))
