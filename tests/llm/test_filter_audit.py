"""The report on filters against one that applies them in every order, on documents made up for the test."""

import random
from itertools import permutations

from cardwatch.llm.filter_audit import count_failures, filter_interactions

SCHEMA = "doc_id long, text string, lang string, good string"
COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _fails(rows, row):
    text = row[1] or ""
    words = [w for w in "".join(" " if c in " \t\n\x0b\f\r" else c for c in text).split(" ") if w]
    none = 2**63
    return "".join(letter for letter, failed in [
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)), ("D", any(c in text for c in "#$%&*|")),
        ("E", any((r[1] or "") == text and (none if r[0] is None else r[0]) < (none if row[0] is None else row[0]) for r in rows))] if failed)


def _expected(rows, labels):
    judged = [(r[2] or "", _fails(rows, r), labels.get(r[0], (0, 0))) for r in rows]
    out, taken = {}, {}
    for part in {j[0] for j in judged}:
        own = [j for j in judged if j[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [j for j in left if letter in j[1]]
                failing = sum(letter in j[1] for j in own)
                left = [j for j in left if letter not in j[1]]
                out[part, order, step] = [len(left), len(gone), failing - len(gone), sum(j[1] == letter for j in own),
                                          sum(j[2][0] == 1 for j in gone), sum(j[2][1] == 1 for j in gone)]
                taken[part, letter] = taken.get((part, letter), 0) + len(gone)
    return {k: [*v, taken[k[0], k[1][k[2] - 1]]] for k, v in out.items()}


def _documents(rng):
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "\t x\x1cy\r", "Short & loud", "SHOUT " * 250]
    texts += [" ".join(rng.choices(vocabulary[:rng.choice([60, 400])], k=rng.randrange(150, 260))) + rng.choice(["", " #1", " ABCDEFGHIJ" * 4]) for _ in range(12)]
    ids = list(range(90))
    rng.shuffle(ids)
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "x") for i in ids]
    return rows + [(5, rows[3][1], "en", "x")] * 2 + [(None, rows[4][1], "de", "x"), (None, "only here", "de", "x"), (None, "only here", "en", "x")]


def test_every_order_and_later_files(spark, workdir):
    rng = random.Random(6)
    rows = _documents(rng)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)}
    given = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    parts = [rows[k::4] for k in range(4)]
    folder = f"{workdir}/documents"

    def report():
        docs = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        got = filter_interactions(count_failures(docs, given, f"{workdir}/run", 1000)).collect()
        return {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COLUMNS] for r in got}

    for part in parts[:3]:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    assert report() == _expected(sum(parts[:3], []), labels)
    spark.createDataFrame(parts[3], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    assert report() == _expected(rows, labels)


def test_no_documents(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/documents")
    docs = spark.readStream.schema(SCHEMA).parquet(f"{workdir}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(count_failures(docs, labels, f"{workdir}/run", 1000)).collect() == []
