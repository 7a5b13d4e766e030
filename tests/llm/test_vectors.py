"""Hard negatives and centroid clusters against plain versions, over small tables with odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepkit.llm.centroids import centroid_clusters, embedding_clusters, nearest
from prepkit.llm.hard_negatives import hard_negatives, summaries

SCHEMA = "vec_id long, label int, embedding array<float>, summary string, rank int, cluster string"


def rows_of(n: int, size: int = 8, seed: int = 5) -> list[tuple]:
    """Vectors in three groups, with ties, copies, and rows that take no part."""
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(3, size))
    rows = [(i, i % 3, (np.round((middle[i % 3] + rng.normal(size=size) / 2) * 4) / 4).tolist()) for i in range(n)]
    rows += [(n + i, 1, rows[i][2]) for i in range(0, n, 4)]
    odd = [(None, 1, rows[0][2]), (10_001, None, rows[0][2]), (10_002, 1, None), (10_003, 1, []), (10_004, 1, [None] * size),
           (10_005, 1, [float("nan")] * size), (10_006, 1, [float("inf")] * size), (10_007, 1, [3e38] * size)]
    return [(*r, "s", 7, "c") for r in rows + odd]


def plain_negatives(rows, step: int):
    usable = [(i, label, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v]) for i, label, v, *_ in rows if i is not None and i < 10_000]
    out = set()
    for a, own, x in usable:
        if a % step:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, label) for i, label, y in usable if i != a)
        for s, p, _ in [r for r in scored if r[2] == own][:5]:
            near = [(n, i) for n, i, label in scored if label != own and 30 * -s <= 100 * -n <= 90 * -s][:10]
            out |= {(a, p, k + 1, i, -s, -n) for k, (n, i) in enumerate(near)}
    return out


@pytest.mark.parametrize("block", [1000, 3])
def test_hard_negatives_equal_a_plain_search(spark, block):
    rows = rows_of(60)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0, block=block)
    expected = plain_negatives(rows, 5)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_without_rows_or_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).collect() == []
    assert hard_negatives(spark.createDataFrame(rows_of(8), SCHEMA), F.lit(None).cast("boolean")).collect() == []


def test_segment_summaries_bound_inner_products():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(2, 50, 21))
    for segments in (1, 4, 16, 40):
        (m, d), (n, e) = summaries(x, segments), summaries(y, segments)
        assert (np.abs((x * y).sum(axis=1) - (m * n).sum(axis=1)) <= (d * e).sum(axis=1) + 1e-9).all()


def test_nearest_centroid_with_ties():
    rng = np.random.default_rng(2)
    vectors, centroids = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (9, 3))
    centroids[5] = centroids[2]
    far = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = nearest(vectors, centroids)
    assert (cluster == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def plain_clusters(vectors: dict, k: int, rounds: int):
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    x, centroids = np.array([vectors[i] for i in ids]), np.array([vectors[i] for i in ids[:k]])
    for turn in range(rounds + 1):
        far = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        near = far.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else centroids[c] for c in range(len(centroids))])
    return {(i, int(c), int(d)) for i, c, d in zip(ids, near, far.min(axis=1))}, centroids


@pytest.mark.parametrize("k, rounds", [(4, 3), (500, 2), (1, 1)])
def test_centroid_clusters_equal_plain_rounds(spark, k, rounds):
    rows = rows_of(80)
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, _, v, *_ in rows if i is not None and i < 10_002}
    found, centroids = centroid_clusters(spark.createDataFrame([r for r in rows if r[0] is not None], SCHEMA).repartition(3), k, rounds, size=8)
    expected, last = plain_clusters(whole, k, rounds)
    assert {tuple(r) for r in found.collect()} == expected and (centroids == last).all()


def test_clusters_of_an_empty_table(spark):
    found, centroids = centroid_clusters(spark.createDataFrame([], SCHEMA), size=8)
    assert found.collect() == [] and len(centroids) == 0


def test_embedding_clusters_add_up(spark, odd_dir):
    found = embedding_clusters(spark, odd_dir)
    assert dict(found.dtypes) == {"vec_id": "bigint", "cluster": "int", "distance": "bigint", "cluster_inertia": "bigint", "inertia": "bigint", "centroid_sha256": "string"}
    rows = found.toPandas()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("size(embedding) = 64").count()
    assert (rows.inertia == rows.distance.sum()).all()
    assert (rows.groupby("cluster").distance.transform("sum") == rows.cluster_inertia).all()
