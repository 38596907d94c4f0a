"""Near copies among embeddings, found by which reference points lie nearest.

Each vector is described by its nearest pivots, in order.  Vectors close to
each other see nearly the same pivots nearest, so candidates come from
inverted lists: one per label and pivot, holding the vectors that have the
pivot among their nearest.  Pivots keep a distance from each other: with many
inside one tight group, it would be chance which of them are nearest to its
members.  Members of a list that share enough pivots are verified by their
cosine.  A pair is judged only in the list of the first pivot they share, so
every link counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.blocks import LINKS, classes_of, deal_blocks, summarise_links
from cardwatch.session import checkpoint_dir

THRESHOLD = 0.98
NEAREST, SHARED = 12, 3
LEAST_PIVOTS, MOST_PIVOTS = 64, 2048
#: Cosine from which on a pivot is too close to another.
PIVOTS_APART = 0.8
BLOCK_VECTORS = 1500


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_list()).astype(np.float64)
    stacked /= np.abs(stacked).max(1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """At most about twice the square root of the number of vectors, picked by hash, none close to another."""
    wanted = int(min(MOST_PIVOTS, max(LEAST_PIVOTS, 2 * count ** 0.5)))
    share = min(1.0, 8 * wanted / max(count, 1))
    picked = vectors.withColumn("_order", F.xxhash64("vector")) \
        .where(F.pmod("_order", F.lit(1 << 30)) < int(share * (1 << 30)) + 1) \
        .orderBy("_order", "vector").select("vector").limit(4 * wanted).toPandas()["vector"]
    candidates = _unit(picked)
    free, chosen = np.ones(len(candidates), bool), []
    while free.any() and len(chosen) < wanted:
        chosen.append(int(free.argmax()))
        free &= candidates @ candidates[chosen[-1]] < PIVOTS_APART
        free[chosen[-1]] = False
    return candidates[chosen]


def _describe(pivots):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                near = np.argsort(-(_unit(frame["vector"]) @ pivots.value.T), axis=1, kind="stable")[:, :NEAREST]
                yield frame.assign(pivots=list(near.astype(np.int32)))
    return run


def _compare(threshold: float, shared: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node").reset_index(drop=True)
        pivot, one, two = (int(rows[c].iloc[0]) for c in ("pivot", "block_a", "block_b"))
        named, places = np.unique(np.stack(rows["pivots"].to_list()), return_inverse=True)
        seen = np.zeros((len(rows), len(named)), np.float32)
        np.put_along_axis(seen, places.reshape(len(rows), -1), 1, axis=1)
        block, units, before = rows["block"].to_numpy(), _unit(rows["vector"]), named < pivot
        a, b = np.flatnonzero(block == one), np.flatnonzero(block == two)
        near = (seen[a] @ seen[b].T >= shared) & (seen[a][:, before] @ seen[b][:, before].T == 0) \
            & (units[a] @ units[b].T >= threshold)
        if one == two:
            near = np.triu(near, 1)
        left, right = np.nonzero(near)
        return summarise_links(rows["node"], rows["copies"].to_numpy(), a[left], b[right])
    return run


def link_vectors(embeddings: DataFrame, threshold: float = THRESHOLD, shared: int = SHARED,
                 block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Per row of ``embeddings``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors of one label are linked from a cosine of ``threshold`` on.
    ``n_links`` counts the other vectors linked directly, ``component_id``
    is the smallest ``vec_id`` reachable over links, and ``kept`` marks the
    vector that bears it.  Vectors that are NULL, empty, zero or hold NULL
    or non-finite components, and vectors without a label, link with
    nothing; vectors of different lengths never meet.  Repeated rows count
    as vectors of their own.
    """
    spark = embeddings.sparkSession
    checkpoint_dir(spark)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("label").isNotNull() & F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select("vec_id", F.when(sound, F.xxhash64("label", "embedding")).alias("_hash"),
                             F.when(sound, F.struct("label", F.col("embedding").alias("vector"))).alias("_key"))
    nodes = (rows.where(F.col("_key").isNotNull()).groupBy("_key")
                 .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                 .select(F.unhex(F.md5(F.to_json("_key").cast("binary"))).alias("node"), "_key", "first_id", "copies").checkpoint())
    found = None
    for size, count in nodes.groupBy(F.size("_key.vector")).count().collect():
        alike = nodes.where(F.size("_key.vector") == size).select("node", "copies", "_key.*")
        chosen = choose_pivots(alike, count)
        pivots = spark.sparkContext.broadcast(chosen)
        schema = alike.schema.simpleString()[len("struct<"):-1]
        described = alike.mapInPandas(_describe(pivots), f"{schema},pivots:array<int>")
        posted = deal_blocks(described.withColumn("pivot", F.explode("pivots")), ["label", "pivot"], F.lit(1), block_vectors)
        more = posted.groupBy("label", "pivot", "block_a", "block_b").applyInPandas(
            _compare(threshold, min(shared, len(chosen))), LINKS.format(type="binary"))
        found = more if found is None else found.unionByName(more)
    if found is None:
        found = spark.createDataFrame([], LINKS.format(type="binary"))
    facts = classes_of(nodes, found.checkpoint()).join(nodes.select("node", "_key"), "node")
    return (rows.join(facts, "_key", "left")
                .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("class_id", "vec_id").alias("component_id"))
                .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
