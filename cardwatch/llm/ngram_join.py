"""Documents that share most of their word n-grams, found by MinHash banding.

Every text is described by the smallest values of many hash functions over
its n-grams.  Bands of these values are shuffled on their hash; texts that
meet in a band are candidates.  Band and row counts follow from the wanted
recall at the similarity threshold.  Candidates that hang together are
compared on their full n-gram sets, in blocks of bounded size, so a large
group of near copies is spread over many tasks and never written out as
pairs: each block comparison returns a link count per text and the links
that hold its groups together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.blocks import LINKS, classes_of, deal_blocks, summarise_links
from cardwatch.llm.words import hash_words, pieces, remembered_hashes, shingles
from cardwatch.operators.graph import connected_components
from cardwatch.session import checkpoint_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 128
BLOCK_CHARS = 3_000_000


def band_plan(threshold: float = THRESHOLD, recall: float = RECALL,
              max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows per band): the most selective bands that still find a pair at the threshold.

    With r rows, a pair of similarity s shares one band with probability
    s**r; b bands miss it with probability (1 - s**r)**b.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        share = threshold ** rows
        bands = 1 if share >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - share))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError("the wanted recall needs more hash functions")
    return best


def _band_hashes(sets: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band; every text must have at least one shingle."""
    rng = np.random.default_rng(20)
    factors = rng.integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(starts) - 1, bands), np.uint64)
    for band in range(bands):
        value = np.full(len(out), band + 1, np.uint64)
        for factor in factors[band * rows:(band + 1) * rows]:
            lowest = np.minimum.reduceat((sets * factor) >> np.uint64(16), starts[:-1])
            value = value * np.uint64(0x9E3779B97F4A7C15) + lowest
            value ^= value >> np.uint64(29)
        out[:, band] = value
    return out


def _signatures(n: int, bands: int, rows: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = remembered_hashes()
        for frame in frames:
            texts = frame["text"].to_list()
            for piece in pieces(texts):
                words, starts = hash_words(texts[piece], known)
                values = _band_hashes(*shingles(words, starts, n), bands, rows).view(np.int64)
                yield pd.DataFrame({"node": frame["node"].iloc[piece], "bands": list(values)})
    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each left set, how many values it shares with every right set."""
    values = np.concatenate(right)
    owner = np.repeat(np.arange(len(right)), [len(s) for s in right])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    for own in left:
        first = np.searchsorted(values, own, "left")
        count = np.searchsorted(values, own, "right") - first
        ends = np.cumsum(count)
        at = np.arange(ends[-1]) + np.repeat(first - ends + count, count)
        yield np.bincount(owner[at], minlength=len(right))


def _compare(n: int, threshold: float):
    """Links between two blocks of one candidate group (or within one block)."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node").reset_index(drop=True)
        sets, begin = shingles(*hash_words(rows["text"].to_list(), remembered_hashes()), n)
        sets = [np.unique(sets[a:b]) for a, b in zip(begin, begin[1:])]
        sizes, copies = np.array([len(s) for s in sets]), rows["copies"].to_numpy()
        one, two = int(rows["block_a"][0]), int(rows["block_b"][0])
        block = rows["block"].to_numpy()
        a, b = np.flatnonzero(block == one), np.flatnonzero(block == two)
        pairs = [(np.zeros(0, np.int64),) * 2]
        if len(a) and len(b):
            for i, shared in zip(a, overlaps([sets[x] for x in a], [sets[x] for x in b])):
                near = b[shared >= threshold * (sizes[i] + sizes[b] - shared) - 1e-9]
                near = near[near > i] if one == two else near
                pairs.append((np.full(len(near), i), near))
        left, right = (np.concatenate(side) for side in zip(*pairs))
        return summarise_links(rows["node"], copies, left, right)
    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      n: int = SHINGLE_WORDS, threshold: float = THRESHOLD,
                      recall: float = RECALL, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row of ``docs``: its columns, ``class_id`` and ``n_links``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word shingles (lower case, split at white space) is at least
    ``threshold``.  ``n_links`` counts the other documents linked directly,
    exact copies included; ``class_id`` is the smallest id reachable over
    links.  A text of fewer than ``n`` words is one shingle, so only equal
    texts link to it.  NULL and blank texts link with nothing.  A NULL id
    takes part like any other and is never the smallest unless its class
    has no other.  Rows repeated with their id count as documents of their own.
    """
    bands, rows = band_plan(threshold, recall)
    columns = [F.col(f"_doc.{c}").alias(c) for c in docs.columns]
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"))
    ident, text = F.col(f"_doc.`{id_col}`"), F.coalesce(F.col(f"_doc.`{text_col}`"), F.lit(""))
    source = source.withColumn("node", F.when(text.rlike(r"(?U)\S"), F.unhex(F.md5(F.lower(text)))))
    texts = source.where(F.col("node").isNotNull()).select("node", ident.alias("id"), text.alias("text"))
    nodes = texts.groupBy("node").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))

    checkpoint_dir(docs.sparkSession)
    signed = (texts.select("node", "text")
                   .mapInPandas(_signatures(n, bands, rows), "node binary, bands array<long>")
                   .checkpoint()
                   .select("node", F.explode("bands").alias("band")))
    met = (signed.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                 .where("first <> last").select("band", "first"))
    groups = connected_components(signed.join(met, "band").select("node", "first"), "node", "first")

    members = groups.join(nodes, "node").select("node", "component", "first_id", "copies")
    wanted = texts.join(members, "node").where(F.col("id").eqNullSafe(F.col("first_id"))) \
                  .select("node", "component", "copies", "text")
    wanted = wanted.checkpoint()
    dealt = deal_blocks(wanted, ["component"], F.length("text").cast("long"), block_chars)
    found = (dealt.groupBy("component", "block_a", "block_b")
                  .applyInPandas(_compare(n, threshold), LINKS.format(type="binary"))).checkpoint()
    facts = classes_of(nodes, found)
    return (source.join(facts, "node", "left")
                  .select(*columns, F.coalesce("class_id", ident).alias("class_id"),
                          F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
