"""The corpus stages on a few documents made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice("abcdefgh") + "".join(rng.choices("aeinrst", k=5)) for _ in range(n))
    item, passage = words(30), "\n".join(words(20) for _ in range(4))
    base = words(200)
    texts = {1: words(40), 2: f"{words(15)} {item} {words(15)}", 3: base, 4: base + " changed", 5: base, 6: "12 34",
             7: None, 8: f"{words(9)}\n{passage}\n{words(9)}", 9: f"{words(7)}\n{passage}\n{words(7)}", 10: passage}
    docs = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()] + [(None, words(20), None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 3, 8, 9, None}
    assert all(r["decodes_to_text"] and len(r["ids"]) == 4 * r["n_tokens"] for r in got.values())
    assert got[9]["n_tokens"] < got[8]["n_tokens"] / 2


def test_one_near_copy_stays_when_ids_repeat_or_are_missing(spark, tmp_path):
    rng = random.Random(6)
    a, b, c, d = (" ".join("".join(rng.choices("aeinrst", k=6)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (1, a + " more"), (None, b), (None, b), (None, b + " more"), (None, c), (2, c), (1, d), (3, None), (3, None), (4, " ")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    got = [(r["doc_id"], (r["text"] or "").removesuffix(" more")) for r in
           corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([(1, a), (None, b), (2, c), (1, d), (3, ""), (3, ""), (4, " ")], key=str)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
