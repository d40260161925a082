"""Neighbours found against all inner products."""

import numpy as np

from estatelens.llm.posting_lists import search

SCHEMA = "vec_id long, embedding array<float>, key string"


def brute_force(rows, asked, k):
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for q in asked:
        scores = points @ points[np.flatnonzero(ids == q)[0]]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def test_recall_and_order(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16)) * 2
    points = (centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32)
    points[1000:2000] = points[5]  # a third of all vectors are equal
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0] * 15 + [None]), (9005, [1.0, 2.0]),
           (9006, [float("inf")] * 16), (None, [1.0] * 16), rows[7]]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(3)
    got = search(vectors, vectors.where("vec_id % 20 = 0 or vec_id > 9000"), 10, list_rows=50).collect()
    expected = brute_force(rows, range(0, 3000, 20), 10)
    found = {q: [] for q in expected}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(found[r.query_id]) + 1
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q, pairs in found.items():
        assert len(pairs) == 10 and pairs == sorted(pairs, key=lambda p: (-p[1], p[0]))
        assert all(abs(s - float(points[i].astype(float) @ points[q].astype(float))) < 1e-9 for i, s in pairs)
        hits += len({i for i, _ in pairs} & {i for i, _ in expected[q]})
    assert hits / (10 * len(expected)) > 0.95
    assert [i for i, _ in found[1500 - 1500 % 20]] == [i for i, _ in expected[1500 - 1500 % 20]]


def test_few_and_no_candidates(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.5, 0.5], ""), (3, [0.5, 0.5], "")], SCHEMA)
    got = [tuple(r) for r in search(vectors, vectors.where("vec_id = 2")).orderBy("rank").collect()]
    assert got == [(2, 1, 1, 0.5), (2, 2, 3, 0.5)]
    assert search(vectors.limit(0), vectors).count() == 0
