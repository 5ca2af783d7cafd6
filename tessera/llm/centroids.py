"""Clusters of vectors around centroids, with distances kept up to date by small changes.

The squared distance of a vector to a centroid is the sum of their squared lengths less
twice their dot product.  The dot products are stored beside each vector.  When centroids
move, only their changed components are multiplied anew; the nearest centroid then follows
from the stored numbers.  All of it is whole-number arithmetic, so results are the same
however Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import complete, lists, matrix, whole_numbers
from tessera.sources.steps import Versions


def with_changes(points: DataFrame, change: np.ndarray) -> DataFrame:
    """``points`` with the dot products that belong to the moved centroids; ``change`` is
    what each centroid's components grew by."""
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, dots = matrix(batch.column("vector")), matrix(batch.column("dots"))
            for centroid, row in enumerate(change):
                moved = np.flatnonzero(row)
                dots[:, centroid] += vectors[:, moved] @ row[moved]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), lists(dots)], ["id", "vector", "dots"])

    return points.mapInArrow(update, points.schema)


def with_nearest(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds ``cluster``, the nearest centroid (the first of equally near ones), and
    ``gain``, its squared distance less the vector's own squared length."""
    gains = F.array(*[F.lit(int((c * c).sum())) - 2 * F.col("dots")[i] for i, c in enumerate(centroids)])
    return (points.withColumn("gains", gains).withColumn("gain", F.array_min("gains"))
            .withColumn("cluster", (F.array_position("gains", F.col("gain")) - 1).cast("int")).drop("gains"))


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, length: int = 64,
              id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for each
    vector of ``length`` finite components, taken as whole numbers (``whole_numbers``).

    The first centroids are the ``k`` vectors that come first by a hash of ``seed`` and their
    id.  In each round vectors go to their nearest centroid, and centroids move to the
    rounded-down mean of their vectors; those without vectors stay.  ``distance`` is squared,
    and the inertias are its sums over the cluster and over all vectors.  The last column is
    a hash of the centroid's components.

    Null vectors and ones of another length or with null or non-finite components are left
    out; repeated rows all count; rows without an id are clustered, but start no cluster.
    Fewer than ``k`` vectors make fewer clusters, and an empty table gives an empty result.
    """
    spark, table = vectors.sparkSession, Versions("centroid-distances")
    points = vectors.where(complete(column) & (F.size(column) == length)).select(
        F.col(id_column).cast("long").alias("id"), whole_numbers(column).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = points.where("id is not null").orderBy(order, "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first] or [[0] * length], np.int64)
    points = points.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    change = centroids
    for left in range(rounds, -1, -1):
        points = table.next(with_changes(points, change))
        if not left:
            break
        sums = (with_nearest(points, centroids).groupBy("cluster")
                .agg(F.count(F.lit(1)), *[F.sum(F.col("vector")[i]) for i in range(length)]).collect())
        moved = centroids.copy()
        for cluster, n, *total in sums:
            moved[cluster] = [t // n for t in total]
        change, centroids = moved - centroids, moved
        if not change.any():
            break
    size = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    found = with_nearest(points, centroids).select(F.col("id").alias("vec_id"), "cluster", (size + F.col("gain")).alias("distance"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(c, i, sum(inertia.values()), sha[c]) for c, i in inertia.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
