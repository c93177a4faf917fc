import math

import numpy as np

from panelwise.llm import vector_search


def best_by_hand(rows, wanted, k):
    fine = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in wanted:
        if q in fine:
            scores = sorted((-sum(a * b for a, b in zip(fine[q], v)), i) for i, v in fine.items() if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return out


def test_equals_full_comparison(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=7).tolist()) for i in range(300)]
    rows += [(300 + i, rows[3][1]) for i in range(40)]  # ties
    rows += [(400, None), (401, [1.0, None]), (402, [float("nan")] * 7), (403, [float("inf")] * 7), (404, [0.0] * 7), (405, [2.0]), (None, [9.0] * 7)]
    table = vector_search.usable(spark.createDataFrame(rows, "id long, vector array<double>").repartition(5), "id", "vector")
    wanted = [0, 3, 50, 310, 400, 404, 405]
    want = best_by_hand(rows, wanted, 5)
    queries = table.filter(table.id.isin(wanted))
    for chunk in (8192, 2):
        monkeypatch.setattr(vector_search, "CHUNK", chunk)
        assert sorted(map(tuple, vector_search.top_scores(table, queries).collect())) == want


def test_fewer_rows_than_asked(spark):
    table = vector_search.usable(spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.5, 0.5])], "id long, vector array<float>"), "id", "vector")
    assert [tuple(r) for r in vector_search.top_scores(table, table.filter("id = 1")).collect()] == [(1, 1, 2, 128 * 256 + 128 * 512)]
    assert vector_search.top_scores(table, table.limit(0)).count() == 0
