import numpy as np

from tidemark.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<double>, id string"


def test_links_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(25, 24))
    rows = np.concatenate([c + draw.normal(size=(draw.integers(1, 9), 24)) * draw.choice([0.05, 0.25, 0.35]) for c in centres])
    rows = np.concatenate([rows, rows[:10]])
    cosine = rows @ rows.T / np.outer(*[np.linalg.norm(rows, axis=1)] * 2)
    linked = cosine >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 30) > 0
    found = near_vectors(spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], SCHEMA)).collect()
    got = {r.vec_id: r for r in found}
    links = sum(r.n_links for r in found)
    assert 0.98 * (linked.sum() - len(rows)) <= links <= linked.sum() - len(rows)
    assert sum(got[i].component_id == int(np.argmax(reach[i])) for i in range(len(rows))) >= 0.98 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 0.0]),
            (8, [2.0, 0.0]), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (7, [1.0, 0.0]), (10, [1e300, 0.0]), (11, [-1.0, -0.0])]
    found = near_vectors(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [
        *((i, 0, i) for i in range(1, 7)), (7, 2, 7), (8, 2, 7), (9, 0, 9), (10, 2, 7), (11, 0, 11)]
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
