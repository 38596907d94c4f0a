"""Connected groups in graphs given as edge lists.

``connected_components`` turns any edge list into stars around each
component's smallest node by alternating two steps: every node hands its
larger neighbours the smallest node it knows, then its smaller neighbours
likewise.  The number of rounds grows with the logarithm of the graph, not
with the length of its longest chain, and the loop ends only when a round
changes nothing.  Each step is one map-side-combined ``min`` and one join on
a unique key, so hub nodes can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import fold_merchant
from cardwatch.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node it touches."""
    ends = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = (ends.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
                    .select("node", F.least("node", "root").alias("root")))
    return (edges.join(smallest, edges["low"] == smallest["node"])
                 .select("high", F.col("root").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    smallest = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    joined = edges.join(smallest, edges["high"] == smallest["node"])
    hung = F.array(F.struct(F.col("high"), F.col("root").alias("low")),
                   F.struct(F.col("low").alias("high"), F.col("root").alias("low")))
    return (joined.select(F.explode(hung).alias("e")).select("e.high", "e.low")
                  .where("high <> low").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per node of the undirected edge list: ``node`` and ``component``, its smallest reachable node.

    Node values may be of any orderable type.  An edge from a node to itself
    names a node without links; edges with a NULL end are ignored.  The edge
    list is checkpointed to the shared checkpoint folder after every round.
    """
    checkpoint_dir(edges.sparkSession)
    given = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"),
                         (F.col(a).isNotNull() & F.col(b).isNotNull()).alias("_whole"))
    given = given.where("_whole").drop("_whole").distinct().checkpoint()
    stars = given.where("high <> low")
    before = _fingerprint(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    nodes = given.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    return (nodes.join(roots, "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")))


def fraud_edges(tx: DataFrame) -> DataFrame:
    """Distinct (card, merchant) pairs joined by at least one fraud row."""
    return (tx.where((F.col("is_fraud") == 1) & F.col("cc_num").isNotNull())
              .select("cc_num", fold_merchant("merchant").alias("merchant"))
              .where(F.col("merchant").isNotNull())
              .distinct())


def merchant_card_components(tx: DataFrame) -> DataFrame:
    """Per card in the fraud graph: smallest card of its component and the component's size.

    Cards are linked when they suffered fraud at the same merchant.  Each
    merchant links its cards through the smallest of them, so the number of
    links stays that of the (card, merchant) pairs.
    """
    checkpoint_dir(tx.sparkSession)
    edges = fraud_edges(tx).checkpoint()
    merchants = edges.groupBy("merchant").agg(F.min("cc_num").alias("first_card"))
    labels = connected_components(edges.join(merchants, "merchant"), "cc_num", "first_card") \
        .select(F.col("node").alias("cc_num"), F.col("component").alias("label")).checkpoint()
    sizes_cards = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_cards"))
    sizes_merchants = (merchants.join(labels, merchants["first_card"] == labels["cc_num"])
                                .groupBy("label").agg(F.count(F.lit(1)).alias("component_merchants")))
    return (labels.join(sizes_cards, "label").join(sizes_merchants, "label")
                  .select("cc_num", F.col("label").alias("component_id"),
                          "component_cards", "component_merchants"))
