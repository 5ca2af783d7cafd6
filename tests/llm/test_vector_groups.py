"""Clusters and codes of vectors against plain loops over the same whole numbers."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.centroids import clustered
from tessera.llm.vector_codes import Slices, compressed

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, distance int, id string"


def made_up_rows(n=300, length=8, seed=4):
    """Invented vectors in a few groups, with equal ones, ties and unusable ones."""
    random = np.random.default_rng(seed)
    middle = random.normal(size=(6, length))
    vectors = [(middle[i % 6] + random.normal(size=length) / 5).tolist() for i in range(n)]
    vectors[20:40] = [vectors[20]] * 20
    vectors[50], vectors[51] = [0.0] * length, [-0.0005] * length
    odd = [None, [], [1.0] * (length - 1), [float("nan")] + [0.0] * (length - 1), [float("inf")] * length, [None] + [1.0] * (length - 1)]
    return [(i * 7 + 3, v, None if i % 5 == 0 else i % 3, "x", 1, "y") for i, v in enumerate(vectors + odd)]


def whole(rows):
    good = sorted((r for r in rows if r[1] and len(r[1]) == 8 and None not in r[1] and np.isfinite(r[1]).all()), key=lambda r: r[0])
    return [r[0] for r in good], np.floor(np.array([r[1] for r in good]) * 1024).astype(np.int64)


def nearest(points, entries):
    far = ((points[:, None] - entries[None]) ** 2).sum(2)
    return far.argmin(1), far.min(1)


def moved(points, entries):
    group = nearest(points, entries)[0]
    return np.array([points[group == i].sum(0) // (group == i).sum() if (group == i).any() else e for i, e in enumerate(entries)])


@pytest.mark.parametrize("n", [300, 3])
def test_clusters_equal_a_plain_loop(spark, n):
    rows = made_up_rows(n=300)[:n]
    ids, points = whole(rows)
    centroids = points[sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:5]]
    for _ in range(4):
        centroids = moved(points, centroids)
    group, distance = nearest(points, centroids)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = {i: (g, d, distance[group == g].sum(), distance.sum(), sha[g]) for i, g, d in zip(ids, group, distance)}
    found = clustered(spark.createDataFrame(rows, SCHEMA).repartition(3), k=5, rounds=4, length=8)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_codes_equal_a_plain_loop(spark):
    rows = made_up_rows()
    ids, points = whole(rows)
    books, parts = np.split(points[:70], 2, 1), np.split(points, 2, 1)
    for _ in range(3):
        books = [moved(p, b) for p, b in zip(parts, books)]
    found = [nearest(p, b) for p, b in zip(parts, books)]
    sha = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    label = {r[0]: r[2] for r in rows}
    expected = {i: (label[i], [found[0][0][at], found[1][0][at]], found[0][1][at] + found[1][1][at], sha) for at, i in enumerate(ids)}
    coded = compressed(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=2, entries=70, rounds=3)
    assert {r[0]: tuple(r[1:]) for r in coded.collect()} == expected


def test_slices_find_far_parts_and_ties():
    entries = np.array([[0, 0], [10, 0], [10, 0], [0, 1 << 20]])
    entry, distance = Slices(entries).nearest(np.array([[5, 0], [10, 1], [-(1 << 24), 0], [0, 1 << 21]]))
    assert entry.tolist() == [0, 1, 0, 3] and distance.tolist() == [25, 1, 1 << 48, 1 << 40]


def test_empty_tables_and_too_large_components(spark):
    rows = spark.createDataFrame(made_up_rows(), SCHEMA)
    for found in (clustered(rows.where("false"), length=8), compressed(rows.where("false")), clustered(rows, length=7).where("false")):
        assert found.collect() == []
    large = rows.withColumn("embedding", F.array_repeat(F.lit(1e9), 8))
    with pytest.raises(Exception, match="too large for exact distances"):
        clustered(large, length=8).collect()
    with pytest.raises(ValueError, match="equal parts"):
        compressed(rows, parts=3)
