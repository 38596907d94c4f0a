"""Language identification and toxicity on texts made up for the tests, by held-out accuracy."""

import random

import numpy as np

from cardwatch.llm.language_id import codewords, held_out_languages
from cardwatch.llm.toxicity import held_out_toxicity

SYLLABLES = {"aa": "ba ke mi no ru sa", "bb": "tch ör üss ein gh ack", "cc": "qué ña llo rri ción ez",
             "dd": "ouai eaux gne pré oi une", "ee": "szcz rzy ow ska łó ny", "ff": "да не ру ский ка по"}


def _text(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang) for i, lang in enumerate(rng.choice(list(SYLLABLES)) for _ in range(400))]
    rows += [(1000, None, "aa"), (1001, "", "aa"), (1002, "123 !? 456 ½ ² Ⅷ ①", "aa"), (1003, _text(rng, "aa"), None),
             (1003, _text(rng, "aa"), None), (None, _text(rng, "ff", 5000), None)]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, lang string, score double")
    got = held_out_languages(docs).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    truth = {i: lang for i, _, lang in rows}
    held = [r for r in got if r["held_out"] and r["doc_id"] < 1000]
    assert len(held) > 50 and np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held]) > 0.97
    assert {r["lang_pred"] for r in got if r["doc_id"] in (1000, 1001, 1002)} == {"und"}
    assert [r["lang_pred"] for r in got if r["doc_id"] is None] == ["ff"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r["lang_pred"] for r in held_out_languages(docs).collect()] == ["und"]
    assert held_out_languages(docs.limit(0)).collect() == []


def test_codewords_are_far_apart():
    for n in (1, 2, 4, 5, 9, 40):
        codes = codewords(n)
        distance = (codes[:, None] != codes[None]).sum(-1) + codes.shape[1] * np.eye(n)
        assert len(codes) == n and distance.min() >= (1 if n <= 2 else 2 if n < 4 else 4)


def test_pairs_of_terms_decide(spark):
    """Toxic only when both words of a pair occur, which no sum of single weights can state."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(3000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [f"w{rng.randrange(200)}" for _ in range(20)] + ["insult"] * a + ["group"] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words).upper()))
        labels.append((i, 1, int(a and b)))
    rows += [(None, "insult group"), (5000, None), (5000, None), (5001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(None, 1, 1), (7000, 0, None)], "doc_id long, quality int, toxic int")
    got = held_out_toxicity(docs, marks).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 3000]
    assert np.mean([r["predicted"] == labels[r["doc_id"]][2] for r in held]) > 0.97
    assert held_out_toxicity(docs.limit(0), marks).collect() == []
