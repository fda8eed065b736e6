"""Vector operators against brute force on small rows made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherlens.llm import near_vectors, top_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    near = np.repeat(base[:10], 8, axis=0) + rng.normal(0, 0.02, (80, 16))
    vectors = np.vstack((base, near, base[:5])).astype(np.float32)
    rows = [(k, v.tolist(), k % 2 if k < 60 else 0) for k, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    return vectors, rows, spark.createDataFrame(rows + [(1000 + 50 * k, v, 0) for k, v in enumerate(odd)] + [(1001, rows[0][1], None)], SCHEMA)


def test_near_duplicate_vectors(spark):
    vectors, rows, df = table(spark)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(df).collect()}
    found = sum(got[k].n_links for k in range(len(rows)))
    assert 0.98 * links.sum() <= found <= links.sum()
    assert all(got[k].n_links == 0 and got[k].kept for k in (1000, 1050, 1100, 1150, 1001))


def test_vectors_that_share_an_id_count_one_by_one(spark):
    a, b = [1.0, 0.0, 0.0, 0.0], [0.0, 1.0, 0.0, 0.0]
    near_a, near_b = [1.0, 0.01, 0.0, 0.0], [0.01, 1.0, 0.0, 0.0]
    rows = [(5, a, 0), (5, b, 0), (7, near_a, 0), (3, near_b, 0), (9, near_b, 0), (9, a, 1)]
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == [
        (3, 2, 3, True), (5, 1, 5, True), (5, 2, 3, False), (7, 1, 5, False), (9, 0, 9, True), (9, 2, 3, False)]


def test_empty_tables_of_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_duplicate_vectors(none).isEmpty()
    assert top_products.top_products(none, F.lit(True)).isEmpty()


@pytest.mark.parametrize("size", [2, 24])
def test_lists_are_read_until_the_best_are_certain(size):
    """Ties, many queries and few or many coordinates against all scores."""
    rng = np.random.default_rng(size)
    values, queries = rng.integers(-9, 9, (3000, size)), rng.integers(-9, 9, (40, size))
    ids = rng.permutation(3000)
    for query, found, scores in top_products.Lists(ids, values).best(np.arange(40), queries, 5):
        every = values @ queries[query[0]]
        best = [k for k in np.lexsort((ids, -every)) if ids[k] != query[0]][:5]
        assert found.tolist() == ids[best].tolist() and scores.tolist() == every[best].tolist()


def test_highest_products(spark):
    vectors, _, df = table(spark)
    values, expected = np.floor(256 * vectors.astype(float)).astype(int), []
    ids = np.append(np.arange(len(values)), [1001, 1050])
    values = np.vstack((values, values[:1], np.zeros((1, 16), int)))
    for q in np.flatnonzero(ids % 50 == 0):
        scores = values @ values[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
        expected += [(int(ids[q]), n + 1, int(ids[k]), int(scores[k])) for n, k in enumerate(best)]
    assert sorted(map(tuple, top_products.top_products(df, F.col("vec_id") % 50 == 0).collect())) == sorted(expected)


def test_blocks_of_vectors_meet_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(top_products, "CANDIDATES", 50)
    rows = spark.range(1000).selectExpr("id", "array(id, -id) AS values", "id % 50 = 0 AS asks")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        pairs = top_products._grid(rows).select(F.spark_partition_id().alias("task"), F.size("candidates").alias("n")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r.n for r in pairs) == 1000 and len({r.task for r in pairs}) > 3
