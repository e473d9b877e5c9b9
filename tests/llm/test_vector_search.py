"""Nearest vectors against all distances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm.vector_search import ByteIndex, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


def test_index_retrieves_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 256, (2000, 5), dtype=np.uint8)
    for radius in (0, 4, 9, 14, 40):
        index = ByteIndex(codes, radius)
        for code in codes[:20]:
            apart = np.bitwise_count(codes ^ code).sum(axis=1)
            assert index.within_radius(code).tolist() == np.flatnonzero(apart <= radius).tolist()


@pytest.fixture(scope="module")
def table(spark):
    """Vectors with structure: near copies, a vector that many rows share, and noise."""
    random = np.random.default_rng(4)
    base = random.standard_normal((1500, 24))
    near = base[:600] + random.normal(0, 0.05, (600, 24))
    same = np.repeat(base[:1], 700, axis=0)
    return np.concatenate([base, near, same]).astype(np.float32)


def test_recall_and_exact_scores(spark, table):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], SCHEMA).repartition(4)
    found = nearest_vectors(spark, df, F.col("vec_id") % 40 == 0).collect()
    data, hits = table.astype(np.float64), 0
    for query in range(0, len(table), 40):
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in rows] == sorted((distance[r.vec_id], r.vec_id) for r in rows)
        best = sorted(zip(distance, range(len(table)), strict=True))[:10]
        hits += len({r.vec_id for r in rows} & {i for _, i in best})
    assert hits >= 0.9 * 10 * len(range(0, len(table), 40))


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [])]
    rows += [(6, [1.0, math.nan]), (7, [1.0, None]), (8, [math.inf, 1.0]), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", code int")
    found = nearest_vectors(spark, df, F.col("vec_id") % 100 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 2, 1.0)]
    assert nearest_vectors(spark, df.where("vec_id = 0"), F.lit(True)).collect() == []
    assert nearest_vectors(spark, df.limit(0), F.lit(True)).collect() == []
