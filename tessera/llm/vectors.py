"""Vectors as whole numbers, so that sums and distances are exact on any partitioning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components lie below this, so that sums of a few hundred squares fit 64 bits.
LARGEST = 1 << 26


def whole_numbers(column: str, scale: int = 1024) -> Column:
    """Each component ``x`` as the integer ``floor(scale * x)``, ``x`` as a double; larger
    ones than ``LARGEST`` are an error, since their distances would not be exact."""
    def whole(x: Column) -> Column:
        return F.when(F.abs(x * scale) < LARGEST, F.floor(x * float(scale)).cast("int")).otherwise(
            F.raise_error(F.lit(f"a component of {column} is too large for exact distances")).cast("int"))
    return F.transform(F.col(column).cast("array<double>"), whole)


def complete(column: str) -> Column:
    """True for a vector that is not null and holds only finite numbers."""
    return F.coalesce(F.forall(F.col(column).cast("array<double>"),
                               lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have (the smaller one of two equally common ones)."""
    row = vectors.where(complete(column)).groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return row.n if row else 0


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The inverse of ``matrix``."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))
