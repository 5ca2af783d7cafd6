"""Array helpers that treat absent elements as missing rather than as errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.common import col_of


def array_length(c) -> Column:
    """Number of elements; NULL for a NULL array whatever the session settings."""
    x = col_of(c)
    return F.when(x.isNotNull(), F.size(x))


def element(c, i: int) -> Column:
    """Element at zero-based position ``i``; NULL when out of range."""
    return F.get(col_of(c), i)


def spread(c, prefix: str, width: int) -> list[Column]:
    """Numbered columns ``prefix1 .. prefix<width>`` for the first ``width`` elements."""
    return [element(c, i).alias(f"{prefix}{i + 1}") for i in range(width)]
