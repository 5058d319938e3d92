import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.nearest import balanced_parts, learned_router, nearest_vectors, neighbour_graph

SCHEMA = "vec_id long, embedding array<double>, id string, part int"


def _nearest(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def test_recall_against_brute_force(spark):
    draw = np.random.default_rng(8)
    rows = np.repeat(draw.normal(size=(60, 16)), 50, axis=0) + draw.normal(size=(3000, 16)) * 0.4
    found = _nearest(nearest_vectors(
        spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(rows)], SCHEMA), F.col("vec_id") % 20 == 0))
    hits = 0
    for query in range(0, 3000, 20):
        away = np.linalg.norm(rows - rows[query], axis=1)
        away[query] = np.inf
        assert [rank for rank, *_ in found[query]] == list(range(1, 11))
        assert np.allclose([score for *_, score in found[query]], [away[i] for _, i, _ in found[query]], rtol=1e-14)
        hits += len({i for _, i, _ in found[query]} & set(np.argsort(away)[:10].tolist()))
    assert hits >= 0.9 * 1500


def test_parts_are_balanced_and_few_are_searched():
    draw = np.random.default_rng(9)
    rows = np.repeat(draw.normal(size=(40, 16)), 100, axis=0) + draw.normal(size=(4000, 16)) * 0.1
    near = neighbour_graph(rows)
    part = balanced_parts(near, 20)
    assert np.bincount(part, minlength=20).max() <= 2 * len(rows) / 20
    assert (part[near] == part[:, None]).mean() > 0.9
    assert learned_router(rows, 20, 0.95).probes <= 5


def test_copies_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(100, 140)] + [
        (0, [1.0, 2.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]),
        (7, [1.0]), (None, [1.0, 2.0]), (100, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    found = _nearest(nearest_vectors(vectors, F.col("vec_id").isin(0, 3, 7, 101)))
    assert found == {
        0: [(k + 1, 100 + k, 0.0) for k in range(10)],
        7: [(1, 0, 2.0), *[(k + 2, 100 + k, 2.0) for k in range(9)]],
        101: [(k + 1, i, 0.0) for k, i in enumerate([0, 100, *range(102, 110)])],
    }


def test_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(i, [1.0 + i, 0.0], "x", 1) for i in range(3)], SCHEMA)
    assert _nearest(nearest_vectors(vectors, F.col("vec_id") == 0)) == {0: [(1, 1, 1.0), (2, 2, 2.0)]}
    assert nearest_vectors(vectors.where("false"), F.col("vec_id") == 0).count() == 0
