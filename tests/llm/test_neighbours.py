"""Neighbours against brute force, with vectors that take no part and a vector that many rows share."""

import numpy as np

from souk.llm import neighbours
from souk.llm.neighbours import nearest_neighbours

ROWS = "vec_id long, embedding array<float>, label int"


def test_neighbours(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(3000, 16)).astype(np.float32)
    vectors[:400] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 1), (5060, [None] + [1.0] * 15, 1), (None, [1.0] * 16, 1),
           (5080, [1.0] * 3, 1), rows[1]]
    table = spark.createDataFrame(rows + odd, ROWS)
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20).toPandas()
    exact = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    assert sorted(found.query_id.unique()) == list(range(0, 3000, 20))
    right = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        wanted = [i for i in np.lexsort((np.arange(3000), -exact[query])) if i != query][:20]
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own.score, exact[query][own.vec_id], atol=1e-9)
        assert list(zip(-own.score, own.vec_id)) == sorted(zip(-own.score, own.vec_id))
        right += len(set(wanted) & set(own.vec_id))
    assert right > 0.9 * len(found)
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_large_tables_keep_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 2)  # as many leaves as a table of a million vectors would ask for
    vectors = np.random.default_rng(6).normal(size=(3000, 32)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], ROWS)
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20).toPandas()
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    right = sum(len(set(np.argsort(-exact[query])[:20]) & set(own.vec_id)) for query, own in found.groupby("query_id"))
    assert right > 0.9 * 20 * 150
