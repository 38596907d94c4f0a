"""Parts shared by the trained text classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(ident: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``; NULL without an id."""
    return F.pmod(F.crc32(ident.cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, by: str, columns: list[str], limit: int,
                   id_col: str = "doc_id") -> pd.DataFrame:
    """About ``limit`` rows at most, an equal share for each value of ``by``, picked by a hash of id and row.

    Used only to fit classifiers.  The same rows are picked, in the same
    order, whatever the partitioning.  ``by`` must have few values; how many
    rows each of them has is left in ``attrs["counts"]``.
    """
    counts = {r[by]: r["count"] for r in rows.groupBy(by).count().collect()}
    if not counts:
        return pd.DataFrame({c: [] for c in [by, *columns]})
    share = max(1, limit // len(counts))
    steps = 1 << 30
    rows = rows.withColumn("_order", F.xxhash64(id_col, *columns))
    kept = F.lit(False)
    for value, count in counts.items():
        cut = steps if count <= share else int(steps * share / count)
        kept = kept | ((F.col(by) == F.lit(value)) & (F.pmod("_order", F.lit(steps)) < cut))
    sample = (rows.where(kept).select(by, *columns, "_order").toPandas()
                .sort_values([by, "_order"], kind="stable").drop(columns="_order").reset_index(drop=True))
    sample.attrs["counts"] = counts
    return sample


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
