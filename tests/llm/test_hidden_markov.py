"""Likelihoods against direct computations on texts made up for the tests."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from cardwatch.llm import hidden_markov
from cardwatch.llm.hidden_markov import ENDINGS, OWN_SYMBOLS, ROUNDS, Model, count_words, held_out_likelihood, learn, tokens


def _model(rng, states=3, symbols=4):
    norm = lambda x, axis: x / x.sum(axis, keepdims=True)
    return Model(norm(rng.random(states), 0), norm(rng.random((states, states)), 1), norm(rng.random((symbols, states)), 0))


def test_forward_and_expected_counts_equal_all_paths():
    rng = np.random.default_rng(1)
    model = _model(rng)
    texts = [[0, 3, 1, 1], [2], [1, 0, 2]]
    want, counts = [], np.zeros((4 + 3 + 1, 3))
    for text in texts:
        weights = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.first[path[0]] * model.emit[text[0], path[0]]
            for i in range(1, len(text)):
                p *= model.move[path[i - 1], path[i]] * model.emit[text[i], path[i]]
            weights[path] = p
        total = sum(weights.values())
        want.append(math.log(total))
        for path, p in weights.items():
            counts[7, path[0]] += p / total
            for i, s in enumerate(path):
                counts[text[i], s] += p / total
                if i:
                    counts[4 + path[i - 1], s] += p / total
    symbols, starts = np.concatenate(texts), np.array([0, 4, 5, 8])
    assert np.allclose(model.forward(symbols, starts)[0], want)
    assert np.allclose(model.expected(symbols, starts), counts)
    assert np.allclose(model.in_single_precision().expected(symbols, starts), counts, atol=1e-5)


def test_every_round_learns_from_all_texts(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices([f"{'ab'[i % 2]}word{k}" for k in range(9)], k=12))) for i in range(60)]
    texts = spark.createDataFrame(rows, "id long, text string")
    counts = count_words(texts)
    table, model, *_ = learn(texts, counts, rounds=ROUNDS - 2)
    usual = np.zeros(OWN_SYMBOLS + ENDINGS)
    usual[:len(table.place)], usual[OWN_SYMBOLS:] = table.count[:-1], 1e-3
    usual /= usual.sum()
    _, symbols, starts, _ = table.look_up([t for _, t in rows])
    want = Model.of(model.expected(symbols, starts), usual)
    got = learn(texts, counts, rounds=ROUNDS - 1)[1]
    assert np.allclose(got.move, want.move) and np.allclose(got.emit, want.emit) and np.allclose(got.first, want.first)


def test_base_scores_are_exact_and_states_help(spark):
    rng = random.Random(2)
    topics = [[f"{t}word{i}" for i in range(40)] for t in "abcd"]
    rows = [(i, " ".join(rng.choices(topics[i % 4], k=60))) for i in range(700)]
    rows += [(800, None), (801, ""), (802, "Neu es WORT\x0b unknown\x1cword"), (803, "aword1 " * 30000), (3, rows[3][1]), (None, "bword1 x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = held_out_likelihood(docs).collect()
    assert len(got) == len(rows)

    split = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [" "]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not held(i) for w in split(t))
    n, v = sum(counts.values()), len(counts)
    want = {i: (held(i), len(split(t)), sum(w in counts for w in split(t)), n,
                sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in split(t))) for i, t in rows}
    for r in got:
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == want[r["doc_id"]][:4]
        assert math.isclose(r["base_score"], want[r["doc_id"]][4], rel_tol=1e-9)
    better = [r["score"] - r["base_score"] for r in got if r["held_out"] and r["doc_id"] < 700]
    assert np.mean(better) > 60 * 0.4  # knowing the topic saves up to log10(4) for each word
    assert held_out_likelihood(docs.limit(0)).collect() == []


def test_words_end_at_ascii_white_space_only():
    odd = [f"{chr(c)}Ab{chr(c)}{chr(c)}\u00c9{chr(c)}" for c in [*range(256), 0x2003, 0x3000]] + ["", " \n"]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert tokens(odd).to_pylist() == [[*re.findall(r"[^\x20\x09-\x0D]+", t.translate(lower)), ""] for t in odd]


def test_scoring_reads_stored_symbols_instead_of_texts(spark, tmp_path):
    rows = [(i, f"word{i % 5} and word{i % 3}") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    scored = held_out_likelihood(spark.read.parquet(f"{tmp_path}/documents"))
    assert scored.count() == 40
    assert not [f for f in scored.inputFiles() if str(tmp_path) in f]


def test_words_outside_the_table_count_in_full(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(50)) + " new new" * (i % 3)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    want = held_out_likelihood(docs).select(*exact).orderBy("doc_id").toPandas()
    monkeypatch.setattr(hidden_markov, "TABLE_WORDS", 20)
    got = held_out_likelihood(docs).orderBy("doc_id").toPandas()
    assert np.allclose(got[[*exact]], want, rtol=1e-9)
    assert (got["score"] < 0).all()


def test_pieces_hold_only_their_own_rows():
    texts = ["x" * (i * 37 % 1000) for i in range(500)]
    pieces = list(hidden_markov._batches([pa.RecordBatch.from_pydict({"text": texts})], most=20_000))
    assert [t for p in pieces for t in p["text"].to_pylist()] == sorted(texts, key=len)
    assert len(pieces) > 10 and max(p.get_total_buffer_size() for p in pieces) < 30_000
    assert not list(hidden_markov._batches([pa.RecordBatch.from_pydict({"text": pa.array([], pa.string())})]))
