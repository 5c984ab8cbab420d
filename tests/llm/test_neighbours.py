"""Neighbour search against brute force."""

from __future__ import annotations

import numpy as np

from orderlens.llm.neighbours import neighbours_of_every

SCHEMA = "vec_id bigint, embedding array<float>, rank int"


def brute(vectors, step, k):
    out = {}
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    for i in ids[ids % step == 0]:
        score = matrix @ matrix[ids == i][0]
        order = [j for j in np.lexsort((ids, -score.round(12))) if ids[j] != i][:k]
        out[i] = [(ids[j], score[j]) for j in order]
    return out


def found(frame, step=50, k=5):
    out = {}
    for r in sorted(neighbours_of_every(frame, step, k).collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_and_scores(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 64))
    vectors = {i: (centres[i % 12] + rng.normal(size=64)).astype("float32").tolist() for i in range(3000)}
    got, want = found(spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], SCHEMA)), brute(vectors, 50, 5)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.99 * 5 * len(want)
    assert all(abs(a[1] - b[1]) < 1e-12 for q in want for a, b in zip(got[q], want[q]) if a[0] == b[0])


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1e-30, 1e-30]), (3, [3e38, 0.0]), (4, [0.0, -1.0]), (4, [0.0, -1.0])]
    junk = [(50, None), (100, []), (150, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (None, [1.0, 1.0]), (8, [1.0, 0.0, 0.0])]
    got = found(spark.createDataFrame([(*r, 9) for r in rows + junk], SCHEMA))
    assert {q: [i for i, _ in n] for q, n in got.items()} == {0: [1, 3, 2, 4]}
    assert found(spark.createDataFrame([], SCHEMA)) == {}
