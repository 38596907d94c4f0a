"""Readers for the monitoring tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import join_path
from cardwatch.sources import schemas


# Reader options per storage format; the schema always comes from ``schemas``.
# Text formats keep microseconds and surrounding spaces, which carry meaning in the feed.
_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "PERMISSIVE", "timestampFormat": _MICROS},
    "csv": {"header": "true", "mode": "PERMISSIVE", "timestampFormat": _MICROS,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
}


def table_location(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.<fmt>``."""
    return join_path(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known tables from ``root`` with its declared schema (never inferred)."""
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema).format(fmt).options(**FORMAT_OPTIONS[fmt])
    return reader.load(table_location(root, name, fmt))


def load_transactions(spark: SparkSession, root: str, columns: list[str] | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """The raw transaction feed ``card_txn``, optionally projected to ``columns``.

    Projection happens before any other operator so a columnar scan reads
    only those columns, and later filters are pushed into it.
    """
    df = read_table(spark, root, "card_txn", fmt)
    return df.select(*columns) if columns else df


def load_card_holders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_holder")


def load_chargebacks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chargeback")


def load_spend_categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spend_category")


def load_rule_settings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rule_setting")
