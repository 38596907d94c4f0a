"""Packing, against the cheapest of all ways to cut small streams and the tokenizer's own ids."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm.packing import SEQUENCE, Packer, choose_cuts, pack_documents
from cardwatch.llm.word_bpe import WordEncoder, default_vocabulary


def _padding(size, length):
    return 0 if size & (size - 1) == 0 else length - size


@pytest.mark.parametrize("seed", range(30))
def test_cuts_are_the_cheapest(seed):
    rng, length = random.Random(seed), 16
    places = np.cumsum([5] + [rng.randrange(1, 12) for _ in range(40)])
    price = np.array([rng.choice([0, 2, 16]) for _ in places])
    least = [0]
    for j in range(1, len(places)):
        least.append(price[j] + SEQUENCE + min(least[i] + _padding(int(places[j] - places[i]), length)
                                               for i in range(j) if places[j] - places[i] <= length))
    cuts = [0, *choose_cuts(places, price, length)]
    sizes = np.diff(places[cuts])
    assert cuts[-1] == len(places) - 1 and sizes.max() <= length
    assert sum(_padding(int(s), length) for s in sizes) + price[cuts[1:]].sum() + SEQUENCE * len(sizes) == least[-1]


def test_a_stream_decided_in_parts_keeps_every_token():
    rng = np.random.default_rng(1)
    packer, documents, found = Packer(64, np.arange(100) == 7, 5), [], []
    for turn in range(40):
        fresh = [((turn, i), rng.integers(0, 100, size).astype(np.uint32)) for i, size in enumerate(rng.integers(1, 300, 5))]
        documents += fresh
        packer.add(fresh)
        found += [p for p in [packer.pieces()] if p]
    found.append(packer.pieces(last=True))
    assert packer.pieces(last=True) is None and len(found) > 10
    flat = {k: [v for part in found for v in part[k]] for k in found[0]}
    assert b"".join(flat["ids"]) == b"".join(ids.tobytes() for _, ids in documents)
    assert list(dict.fromkeys(flat["doc"])) == [d for d, _ in documents]
    fill = np.bincount(np.array(flat["sequence_id"]) - 5, flat["length"]).astype(int)
    assert fill.max() <= 64 and fill.min() > 0


def test_ids_equal_the_tokenizers():
    with open(default_vocabulary(), encoding="utf-8") as file:
        vocabulary = file.read()
    library, encoder = Tokenizer.from_str(vocabulary), WordEncoder(vocabulary)
    library.encode_special_tokens = True
    rng = random.Random(2)
    texts = ["ΑΣ Σ İstanbul", "<|endoftext|> x", "a\x00b\x1cc d", "don't I'LL we've 'street'!!!! ......", "é é ñ", "", " \n",
             "½ ² ⅷ 12", "日本語。テスト", "x" * 3000, "!?" * 500 + "\x85a\xa0b", "ÀÉÎ ß ẞ ﬁ µ ª"]
    texts += ["".join(rng.choice("aabbcdeinorst!!.'s \n-–é7") for _ in range(200)) for _ in range(300)]
    assert [e.tolist() for e in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_documents(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["word", "Other.", "third!", "x1"]) for _ in range(rng.randrange(1, 400))), i) for i in range(300)]
    rows += [(300, None, 1), (301, "", 1), (302, "long " * 30_000, 1), (None, "no id", 1), (7, rows[7][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset long").repartition(3)
    pieces = pack_documents(docs).collect()
    per_doc, sequences = {}, {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        per_doc.setdefault(p["doc_id"], []).append(p)
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc_id, text, _ in rows[:304]:
        if doc_id == 7:
            continue
        own = sorted(per_doc[doc_id], key=lambda p: p["start"])
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {sum(p["length"] for p in own)}
        assert own[-1]["ids"][-4:] == b"\x02\0\0\0"
    assert len(per_doc[300]) == len(per_doc[301]) == 1 and per_doc[300][0]["doc_tokens"] == 1
    assert sum(p["length"] for p in per_doc[7]) == 2 * per_doc[7][0]["doc_tokens"]
    padding = 0
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        size = sum(n for _, n in parts)
        assert size <= 4096
        padding += _padding(size, 4096)
    assert padding < 0.01 * sum(p["length"] for p in pieces)
    assert pack_documents(docs.limit(0)).collect() == []
