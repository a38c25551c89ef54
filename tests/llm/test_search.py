"""Exact top-k search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from forkyard.llm import maxscore


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "VECTORS", 150)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 8))
    vectors[50:60] = vectors[50]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [1.0] * 7 + [float("nan")]), (1020, [None] + [1.0] * 7), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {tuple(r) for r in maxscore.top_k(table, F.col("vec_id") % 10 == 0, k=5).collect()}
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = set()
    for query in range(0, 400, 10):
        scores = whole @ whole[query]
        best = sorted((i for i in range(400) if i != query), key=lambda i: (-scores[i], i))[:5]
        want |= {(query, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert found == want
    assert maxscore.top_k(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
