"""Linked embeddings against a comparison of all pairs."""

import numpy as np

from cardwatch.llm.vector_links import link_vectors


def _brute(rows):
    def sound(v, label):
        return label is not None and v is not None and len(v) and None not in v and np.isfinite(v).all() and any(v)

    unit = [np.array(v, float) / np.linalg.norm(v) if sound(v, label) else None for _, v, label in rows]
    links = {i: [j for j in range(len(rows)) if i != j and unit[i] is not None and unit[j] is not None
                 and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98]
             for i in range(len(rows))}
    out = []
    for i in range(len(rows)):
        seen, stack = {i}, [i]
        while stack:
            more = set(links[stack.pop()]) - seen
            seen |= more
            stack += more
        out.append((rows[i][0], len(links[i]), min(rows[j][0] for j in seen)))
    return sorted(out)


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for c in range(60):
        centre = rng.normal(size=32)
        for _ in range(rng.integers(1, 12)):
            v = centre + rng.normal(size=32) * 0.12 * np.linalg.norm(centre) / 32 ** 0.5
            rows.append(v.astype(np.float32).tolist())
    rows = [(i, v, int(i % 5 == 0)) for i, v in enumerate(rows)]
    v = rows[7][1]
    rows += [(2000 + i, v, 0) for i in range(40)] + [(3000, None, 0), (3001, [0.0] * 32, 0), (3002, [*v[:-1], None], 0),
             (3003, [*v[:-1], float("nan")], 0), (3004, v, None), (3005, [], 0), (3006, v[:5], 0), (3007, v[:5], 0),
             (3008, [float("inf"), *v[1:]], 0), (3009, [x * 1e20 for x in v], 0), (3007, v[:5], 0)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    want = _brute(rows)
    for block in (1500, 7):
        got = link_vectors(frame, block_vectors=block).collect()
        assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
        found = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got)
        assert [f[0] for f in found] == [w[0] for w in want]
        assert sum(f[1] for f in found) >= 0.97 * sum(w[1] for w in want)
        assert all(f[1] <= w[1] for f, w in zip(found, want))
        assert sum(f == w for f, w in zip(found, want)) >= 0.95 * len(want)


def test_links_inside_a_large_tight_group(spark):
    rng = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    group = unit(rng.normal(size=(1, 64))) + 0.13 * unit(rng.normal(size=(4000, 64)))
    vectors = unit(np.concatenate([group, rng.normal(size=(2000, 64))])).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    exact = unit(vectors.astype(float))
    want = (exact @ exact.T >= 0.98).sum(1) - 1
    got = np.array([r["n_links"] for r in link_vectors(frame).orderBy("vec_id").collect()])
    assert want.sum() > 4000 * 3000 and (got <= want).all()
    assert got.sum() >= 0.995 * want.sum()


def test_fewer_pivots_than_must_be_shared(spark):
    vectors = [[1.0, 0.01 * i] for i in range(8)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    assert {(r["n_links"], r["component_id"]) for r in link_vectors(frame).collect()} == {(7, 0)}


def test_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert link_vectors(spark.createDataFrame([], schema)).collect() == []
    assert link_vectors(spark.createDataFrame([(1, None, 1)], schema)).collect()[0][:] == (1, 0, 1, True)
