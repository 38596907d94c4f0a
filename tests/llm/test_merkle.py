"""The manifest and its proofs against a tree built directly, on rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, proof int, root string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def _digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(leaves, fanout):
    """Root, and per leaf the siblings on each level."""
    proofs, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(at, min(at + fanout, len(leaves))) for at in range(0, len(leaves), fanout)]
        for run in runs:
            for at in run:
                for i in under[at]:
                    proofs[i].append(("".join(leaves[b] for b in run if b < at), "".join(leaves[b] for b in run if b > at)))
        under = [[i for at in run for i in under[at]] for run in runs]
        leaves = [_digest(*[leaves[at] for at in run]) for run in runs]
    return leaves[0], proofs


def _expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([_leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))], fanout) for g in names]
    root, above = _tree([t[0] for t in trees], fanout)
    out = []
    for g, (subroot, proofs), top in zip(names, trees, above):
        ordered = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        out += [(r[0], _leaf(r), subroot, root, p + top) for r, p in zip(ordered, proofs)]
    return out


def _rows(sizes, rng):
    ids = list(range(sum(sizes.values())))
    rng.shuffle(ids)
    names = [g for g, n in sizes.items() for _ in range(n)]
    return [(i, rng.choice(["web", None]), g, rng.choice([3, None]), rng.choice([f"Text {i}", "äÖ☃", "", None]), 1, "x")
            for i, g in zip(ids, names)]


@pytest.mark.parametrize("sizes, fanout", [({"de": 1}, 8), ({"de": 8}, 8), ({None: 9, "": 1, "en": 70, "Ä": 8}, 8), ({"en": 40, None: 5}, 2)])
def test_proofs_equal_those_of_the_tree(spark, sizes, fanout):
    rows = _rows(sizes, random.Random(4))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumn("leaf", merkle.row_digest(*COLUMNS))
    got = merkle.prove(docs, "lang", ["doc_id"], fanout=fanout) \
        .select("doc_id", "leaf", "subroot", "root", "proof", merkle.folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert sorted((r[0], r[1], r[2], r[3], [tuple(s) for s in r[4]]) for r in got) == sorted(_expected(rows, fanout))
    assert all(r["folded"] == r["root"] for r in got)


def test_lookups_by_shuffle_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BROADCAST_NODES", 0)
    test_proofs_equal_those_of_the_tree(spark, {"en": 90, "de": 3}, 2)


def test_changed_missing_and_repeated_rows(spark):
    rows = _rows({"en": 30, "de": 4}, random.Random(5)) + [(None, "web", "en", 1, "no id", 1, "x")] * 2 + [(100, "web", "en", 1, "Twice", 1, "x")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    present = docs.where("doc_id is null or doc_id <> 3").withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    got = merkle.audit(docs, present, COLUMNS).collect()
    texts = {r[0]: r[4] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        i = r["doc_id"]
        assert r["verified"] == (i is not None and i != 3 and (i % 5 != 0 or texts[i] is None)), i
        assert (r["folded_root"] is None) == (i is None or i == 3)
    assert merkle.audit(docs.limit(0), present, COLUMNS).collect() == []
