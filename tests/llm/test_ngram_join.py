"""Near copies by shared word n-grams, against a brute-force comparison."""

import random
import tracemalloc

import pandas as pd
import pytest

from cardwatch.llm.ngram_join import _signatures, band_plan, similar_documents


def _shingles(text, n=5):
    w = text.lower().split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def _brute(rows, threshold=0.8):
    sets = [_shingles(t or "") for _, t in rows]
    links = {i: set() for i in range(len(rows))}
    for i in range(len(rows)):
        for j in range(i):
            union = sets[i] | sets[j]
            if sets[i] and sets[j] and len(sets[i] & sets[j]) / len(union) >= threshold:
                links[i].add(j)
                links[j].add(i)
    out = []
    for i in range(len(rows)):
        seen, stack = {i}, [i]
        while stack:
            for j in links[stack.pop()] - seen:
                seen.add(j)
                stack.append(j)
        out.append((rows[i][0], min((rows[j][0] for j in seen if rows[j][0] is not None), default=None),
                    len(links[i])))
    return sorted(out, key=str)


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [3_000_000, 3000])
def test_equals_brute_force(spark, block):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(30, 90))]
        rows += [_edited(rng, base, rng.randrange(0, 4)) for _ in range(rng.randrange(1, 9))]
    rows = list(enumerate(rows)) + [(500, None), (501, ""), (502, " \n "), (503, "two words"), (504, "Two  words"),
                                    (505, "x"), (506, "w1 " * 5000), (506, "w1 " * 5000), (None, "two words"), (510, "\u00a0\u2003")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, node string")
    got = similar_documents(docs, block_chars=block)
    assert got.columns == ["doc_id", "text", "node", "class_id", "n_links"]
    assert sorted(((r["doc_id"], r["class_id"], r["n_links"]) for r in got.collect()), key=str) == _brute(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_band_plan_meets_the_recall():
    bands, rows = band_plan(0.8, 0.9999)
    assert bands * rows <= 128 and (1 - 0.8 ** rows) ** bands <= 1e-4


def test_memory_does_not_grow_with_the_rows_hashed():
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(600)) for _ in range(2000)]
    frame = pd.DataFrame({"node": range(len(texts)), "text": texts})
    alone = pd.concat(_signatures(5, 2, 3)([frame[1500:1501]]))
    tracemalloc.start()
    parts = list(_signatures(5, 2, 3)([frame]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    signed = pd.concat(parts)
    assert list(signed["node"]) == list(frame["node"])
    assert list(signed["bands"].iloc[1500]) == list(alone["bands"].iloc[0])
    assert peak < 50_000_000
