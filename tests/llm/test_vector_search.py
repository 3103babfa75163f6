import numpy as np

from dropline.llm import vector_search
from dropline.llm.vector_search import nearest_vectors, unit_vectors


def brute(rows, queries, k):
    """Neighbours by the cosines of the vectors themselves."""
    ids = np.array([i for i, _ in rows])
    unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1)[:, None]
    out = {}
    for q in queries:
        distance = np.round(1 - unit @ unit[ids == q][0], 6)
        out[q] = [int(i) for i in ids[np.lexsort((ids, distance))] if i != q][:k]
    return out


def found(units, queries, k):
    out = {}
    for r in nearest_vectors(units, queries, k).orderBy("id", "rank").collect():
        out.setdefault(r.id, []).append(r.neighbour)
    return out


def test_neighbours_in_all_directions(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SENT_BYTES", 10_000)  # several passes
    rng = np.random.default_rng(5)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.standard_normal((3000, 64)))]
    rows += [(5000 + k, rows[40][1]) for k in range(30)]
    units = unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5))
    got, true = found(units, units.where("id % 20 = 0"), 10), brute(rows, [i for i, _ in rows if i % 20 == 0], 10)
    assert got.keys() == true.keys()
    assert got[40] == true[40] == list(range(5000, 5010)) and got[5000] == [40, *range(5001, 5010)]
    assert np.mean([len(set(got[q]) & set(true[q])) / 10 for q in true]) > 0.999


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1e200, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0]), (6, [float("nan")] * 2), (7, [None] * 2), (8, []), (None, [1.0, 0.0])]
    units = unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert units.where("unit is null").count() == 5
    assert found(units, units, 5) == {1: [2, 3], 2: [1, 3], 3: [1, 2]}
    none = unit_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found(none, none, 5) == {} == found(units, none, 5)
