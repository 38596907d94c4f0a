"""Repeated passages against a direct version on small texts."""

import random
from collections import defaultdict

from cardwatch.llm.line_dedup import _line_windows, remove_repeated_passages


def _direct(rows, least):
    """Texts by (id, text) after removal, in plain Python."""
    docs = sorted({(2**63 - 1 if i is None else i, t) for i, t in rows if t is not None})
    lines = {d: [(n, x) for n, x in enumerate(d[1].split("\n")) if x.split()] for d in docs}
    uses = defaultdict(list)
    for d in docs:
        for (a, x), (b, y) in zip(lines[d], lines[d][1:]):
            uses[x, y].append((d, a, b))
        for a, x in lines[d]:
            if len(x.split()) >= least:
                uses[x].append((d, a, a))
    out = {}
    for d in docs:
        repeated = sorted((a, b, v[0]) for v in uses.values() if len(v) > 1 for e, a, b in v if e == d)
        gone, chunk, reached = set(), [], -1
        for a, b, source in [*repeated, (float("inf"), 0, None)]:
            if a > reached:
                touched = {x for p, q, _ in chunk for x in (p, q)}
                if sum(len(d[1].split("\n")[x].split()) for x in touched) >= least:
                    gone |= {x for p, q, s in chunk if s != (d, p, q) for x in (p, q)}
                chunk = []
            chunk.append((a, b, source))
            reached = max(reached, b)
        out[d] = ("\n".join(x for n, x in enumerate(d[1].split("\n")) if n not in gone), len(gone))
    return out


def test_equals_the_direct_version(spark):
    rng = random.Random(8)
    pool = [rng.choice(["", "    ", "\t"]) + rng.choice([" ", "  ", " \t"]).join(f"w{rng.randrange(90)}" for _ in range(rng.choice([1, 3, 8, 25])))
            for _ in range(60)]
    passages = [rng.sample(pool, rng.randrange(2, 6)) for _ in range(6)]
    rows = []
    for i in range(80):
        text = [" ".join(f"u{rng.randrange(10**6)}" for _ in range(5)) for _ in range(rng.randrange(0, 4))]
        at = rng.randrange(len(text) + 1)
        text[at:at] = rng.choice(passages)[rng.randrange(2):] if rng.random() < 0.7 else [rng.choice(pool), "", " "]
        rows.append((i, "\n".join(text)))
    rows += [(900, None), (901, ""), (902, "\n\n"), (None, rows[3][1]), (None, rows[4][1]), (5, rows[5][1]),
             (903, "same\n" * 4000)]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, _gone string")
    got = remove_repeated_passages(docs, least_words=20)
    assert got.columns == ["text", "doc_id", "_gone", "lines_removed"]
    got = got.collect()
    assert len(got) == len(rows)
    want = _direct(rows, 20)
    by_id = {i: want[i, t] for i, t in rows if t is not None and i is not None}
    assert any(n for _, n in by_id.values())
    for r in got:
        if r["doc_id"] == 900:
            assert r["text"] is None and r["lines_removed"] == 0
        elif r["doc_id"] is not None:
            assert (r["text"], r["lines_removed"]) == by_id[r["doc_id"]], r["doc_id"]
    left = {x for r in got for x in (r["text"] or "").split("\n") if x.split()}
    assert left == {x for _, t in rows for x in (t or "").split("\n") if x.split()}


def test_indented_lines_are_no_long_passage(spark):
    code = " " * 40 + "return x\n" + " " * 40 + "pass now"
    docs = spark.createDataFrame([(i, f"own {i}\n{code}\nend {i}") for i in range(3)], "doc_id long, text string")
    assert {r["lines_removed"] for r in remove_repeated_passages(docs).collect()} == {0}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_are_split_into_lines_once(spark):
    texts = spark.range(3).selectExpr("id AS _doc", r"concat(' a  b\t', id, ' \n \t\nc\nd e f') AS text")
    windows = _line_windows(texts, 3)
    assert windows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert sorted(tuple(r) for r in windows.drop("rolled").where("_doc = 1").collect()) == [
        (1, 0, 0, 3, 3), (1, 0, 2, 3, 1), (1, 2, 3, 1, 3), (1, 3, 3, 3, 3)]
