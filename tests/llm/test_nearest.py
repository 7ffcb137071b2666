"""Neighbours against an exhaustive comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventide.llm import nearest


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SAMPLE", 1500)
    monkeypatch.setattr(nearest, "LEAF", 60)
    monkeypatch.setattr(nearest, "CHUNK", 100)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    rows = {i: (centres[i % 30] + 0.4 * rng.normal(size=16)).tolist() for i in range(3000)}
    for i in range(500, 900):
        rows[i] = rows[500]  # many equal vectors, queries among them
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [None] + [1.0] * 15), (9150, [float("nan")] * 16), (None, rows[1]), (9200, [1.0])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>").withColumn("query", F.lit(1))
    got = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    unit = np.array([rows[i] for i in range(3000)])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert set(got) == set(range(0, 3000, 50))
    hits = 0
    for q, found in got.items():
        found.sort()
        scores = unit @ unit[q]
        assert [f[0] for f in found] == [1, 2, 3, 4, 5]
        assert np.allclose([f[2] for f in found], scores[[f[1] for f in found]], atol=1e-12)
        others = [i for i in np.lexsort((np.arange(3000), -scores.round(12))) if i != q][:5]
        hits += len(set(others) & {f[1] for f in found})
    assert hits >= 0.9 * 5 * len(got)
    assert [f[1] for f in got[600]] == [500, 501, 502, 503, 504]


def test_few_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest.nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], schema)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in nearest.nearest_neighbours(two, F.lit(True)).collect()) == [(0, 1, 1), (1, 1, 0)]
