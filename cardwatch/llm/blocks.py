"""Comparing all members of a group in blocks of bounded size.

A group of any size is cut into blocks by a hash of its members; every pair
of blocks becomes a task-sized piece of work of its own.  A comparison
returns one row per member, never one per pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.graph import connected_components

LINKS = "node {type}, links long, hub {type}"


def deal_blocks(members: DataFrame, group: list[str], weight: Column, limit: int) -> DataFrame:
    """``members`` (with ``node``), once for each pair of blocks they take part in.

    Adds ``block``, the member's own, and ``block_a`` <= ``block_b``, the
    pair.  Blocks weigh about ``limit`` each, summed over ``weight``.
    """
    blocks = members.groupBy(*group).agg(F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("n_blocks"))
    return (members.join(blocks, group)
                   .withColumn("block", F.pmod(F.xxhash64("node"), F.greatest("n_blocks", F.lit(1))).cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("n_blocks", F.lit(1)) - 1)))
                   .withColumn("block_a", F.least("block", "other")).withColumn("block_b", F.greatest("block", "other"))
                   .drop("other", "n_blocks"))


def summarise_links(nodes: pd.Series, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Per node with a link: how many rows it is linked to, and the first node of its group.

    ``a`` and ``b`` are the places of the linked nodes, each link once.
    """
    links, hub = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    while True:
        low = np.minimum(hub[a], hub[b])
        after = hub.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == hub).all():
            break
        hub = after
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": nodes.to_numpy()[linked], "links": links[linked], "hub": nodes.to_numpy()[hub[linked]]})


def classes_of(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """``nodes`` (``node``, ``first_id``, ``copies``) with ``class_id`` and ``n_links`` from link summaries.

    ``class_id`` is the smallest id reachable over links, ``n_links`` the
    number of other rows linked directly, copies of the node included.
    """
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found, "node", "hub")
    linked = (classes.join(nodes.select("node", "first_id"), "node")
                     .groupBy("component").agg(F.min("first_id").alias("class_first"))
                     .join(classes, "component").select("node", "class_first"))
    return (nodes.join(linked, "node", "left").join(links, "node", "left")
                 .select("node", F.coalesce("class_first", "first_id").alias("class_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
