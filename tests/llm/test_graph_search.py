"""Graph search against scanning all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.llm.graph_search import nearest_vectors, shard_count

SCHEMA = "vec_id long, embedding array<float>, ids string, node int"


def exact(rows, q, k):
    scores = rows.astype(float) @ rows[q].astype(float)
    scores[q] = -np.inf
    return np.lexsort((np.arange(len(rows)), -scores))[:k], np.sort(scores)[::-1][:k]


@pytest.mark.parametrize("batch_rows", [10_000, 90])
def test_recall_and_scores(spark, batch_rows):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(2_000, 24)).astype(np.float32) * rng.choice([1, 1.3], (2_000, 1)).astype(np.float32)
    rows[600:1000] = rows[5] + rng.normal(0, 0.05, (400, 24))  # near copies
    rows[1000:1400] = rows[7]  # exact copies
    df = spark.createDataFrame([(i, r.tolist(), "x", 0) for i, r in enumerate(rows)], SCHEMA)
    got = nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10, shard_rows=700).toPandas()
    spark.conf.set(setting, before)
    hits = 0
    for q in range(0, 2_000, 20):
        own = got[got["query_id"] == q].sort_values("rank")
        want, scores = exact(rows, q, 10)
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], rows[own["vec_id"]].astype(float) @ rows[q].astype(float))
        hits += len(set(own["vec_id"]) & set(want))
    assert hits / 1_000 >= 0.9


def test_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [1.0, None]), (None, [1.0, 0.0]), (2, [2.0, 0.0])]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = nearest_vectors(df, df.where(F.col("vec_id").isin(0, 3, 4)))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 2, 2.0), (0, 2, 1, 1.0)]
    assert nearest_vectors(df.limit(0), df).count() == 0
    assert nearest_vectors(df, df.limit(0)).count() == 0


def test_visits_of_shards_grow_slower_than_the_square_of_the_table():
    assert [shard_count(n, 10_000) for n in (0, 9_000, 50_000, 1_000_000)] == [1, 1, 5, 100]
    assert shard_count(4_000_000, 10_000) == 200
    assert max(n / shard_count(n, 10_000) for n in (10**6, 10**8, 10**10)) <= 200_000
