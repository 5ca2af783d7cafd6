"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

The nearest entry is found by slices.  For each dimension of a part, the entries are sorted
by their coordinate, and a bit mask is kept of the entries before each place.  Two masks
give the entries whose coordinate lies within a radius of the part's own, and the
intersection over all dimensions leaves the few entries in a cube around the part, whose
distances are then computed.  A cube as wide as the distance found holds all entries that
could be nearer, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import complete, lists, matrix, usual_length, whole_numbers
from tessera.sources.steps import stored

#: Parts whose candidates are compared at once; bounds the working arrays.
BLOCK = 1024
FAR = np.iinfo(np.int64).max


class Slices:
    """The entries of one part's codebook, ready for searches."""

    def __init__(self, entries: np.ndarray):
        n, self.entries = len(entries), entries
        order = np.argsort(entries, 0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, order, 1)
        bit = np.zeros((n, -(-n // 64)), np.uint64)
        bit[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        self.before = np.zeros((len(order), n + 1, bit.shape[1]), np.uint64)
        self.before[:, 1:] = np.bitwise_or.accumulate(bit[order], 1)
        # Half of the usual spread of a coordinate is a good first guess of the distance.
        self.radius = 1 + int(np.median(self.sorted[:, -1 - n // 4] - self.sorted[:, n // 4]) // 2)

    def inside(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Marks the entries in the cube of each part."""
        masks = np.full((len(parts), self.before.shape[2]), ~np.uint64(0))
        for place, before, x in zip(self.sorted, self.before, parts.T):
            masks &= before[np.searchsorted(place, x + radius, "right")] ^ before[np.searchsorted(place, x - radius)]
        return np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, :len(self.entries)]

    def best_inside(self, parts: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry in each cube, the first of equally near ones, and its squared
        distance (``FAR`` for an empty cube)."""
        entry, distance = np.zeros(len(parts), np.int64), np.full(len(parts), FAR)
        part, candidate = np.nonzero(self.inside(parts, radius))
        if len(part):
            far = ((parts[part] - self.entries[candidate]) ** 2).sum(1)
            some, first, count = np.unique(part, return_index=True, return_counts=True)
            distance[some] = np.minimum.reduceat(far, first)
            entry[some] = np.minimum.reduceat(np.where(far == np.repeat(distance[some], count), candidate, len(self.entries)), first)
        return entry, distance

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance."""
        entry, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for at in range(0, len(parts), BLOCK):
            open_ = np.arange(at, min(at + BLOCK, len(parts)))
            radius = np.full(len(open_), self.radius)
            while len(open_):
                found, far = self.best_inside(parts[open_], radius)
                entry[open_], distance[open_] = found, far
                wider = far > radius * radius
                radius = np.where(far == FAR, 2 * radius, np.sqrt(far).astype(np.int64) + 1)[wider]
                open_ = open_[wider]
        return entry, distance


def searched(codebooks: list[np.ndarray], vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the parts, their nearest entries and squared distances."""
    for entries, parts in zip(codebooks, np.split(vectors, len(codebooks), 1)):
        yield parts, *Slices(entries).nearest(parts)


def moved(points: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry at the rounded-down mean of the parts nearest to it."""
    width = codebooks[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(codebooks), len(codebooks[0]), 1 + width), np.int64)
        for batch in batches:
            for position, (parts, entry, _) in enumerate(searched(codebooks, matrix(batch.column("vector")))):
                np.add.at(total[position], entry, np.c_[np.ones(len(parts), np.int64), parts])
        position, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(position), pa.array(entry), lists(total[position, entry])], ["position", "entry", "total"])

    new = [c.copy() for c in codebooks]
    totals = points.select("vector").mapInArrow(sums, "position long, entry long, total array<long>")
    for position, entry, n, *total in totals.groupBy("position", "entry").agg(*[F.sum(F.col("total")[i]) for i in range(1 + width)]).collect():
        new[position][entry] = [t // n for t in total]
    return new


def compressed(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_column: str = "vec_id",
               column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``vec_id, label, code, error, codebooks_sha256`` for each vector: ``code`` lists the
    nearest codebook entry of each of its ``parts`` equal parts, counted from 0, and
    ``error`` is the sum of their squared distances.  The last column is a hash of the
    final codebooks.

    Components are taken as whole numbers (``whole_numbers``).  Codebooks start as the parts
    of the ``entries`` smallest ids and move ``rounds`` times to the rounded-down mean of the
    parts nearest to each entry; entries without parts stay.

    Null vectors, ones with null or non-finite components and ones of another length than
    most are left out; repeated rows all count, and rows without an id start no entry.
    Fewer vectors than ``entries`` make smaller codebooks, and an empty table gives an empty
    result.  The usual length must be a multiple of ``parts``.
    """
    length = usual_length(vectors, column) or parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    points = stored(vectors.where(complete(column) & (F.size(column) == length)).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"), whole_numbers(column).alias("vector")), "vectors")
    first = points.where("vec_id is not null").orderBy("vec_id", "vector").limit(entries).collect()
    codebooks = np.split(np.array([r.vector for r in first] or [[0] * length], np.int64), parts, 1)
    for _ in range(rounds):
        codebooks = moved(points, codebooks)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(searched(codebooks, matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), lists(np.stack([entry for _, entry, _ in found], 1)),
                 pa.array(sum(distance for *_, distance in found))], ["vec_id", "label", "code", "error"])

    sha = hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()
    label = points.schema["label"].dataType.simpleString()
    return points.mapInArrow(codes, f"vec_id long, label {label}, code array<long>, error long").withColumn("codebooks_sha256", F.lit(sha))
