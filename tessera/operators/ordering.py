"""Ordered cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Spark runs an ordered limit as a top-k per partition followed by one small merge, so
    the table is never fully sorted.  Give a total order (end with a unique column) for a
    deterministic cut, and say where NULLs go (``asc_nulls_first`` puts missing values
    first when ascending, as the default ascending order does).
    """
    return df.orderBy(*order).limit(k)
