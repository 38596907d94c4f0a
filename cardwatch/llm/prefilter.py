"""A bounded filter of rows by key, ahead of a join that would shuffle them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB, at every size of the input.
BITS = 2**26


def mark_possible(rows: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``, false only where ``key`` is surely not in the one column of ``keys``.

    Every key sets the bit that its hash names; the bits are broadcast in
    pieces of 4 KB.  Keys that share a bit make some other rows true, the
    more the fuller the filter, so an exact join has to follow.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(BITS)) + 1

    bits = keys.select(place(F.col(keys.columns[0])).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_piece")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    at = F.bitmap_bit_position("_place").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    return rows.withColumn("_place", place(key)).withColumn("_piece", F.bitmap_bucket_number("_place")) \
        .join(F.broadcast(bits), "_piece", "left").withColumn(name, found).drop("_place", "_piece", "_bits")
