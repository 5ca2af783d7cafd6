"""Exact percentiles of columns with any number of different values.

Each wanted rank is narrowed down: a sketch proposes three values around it, one pass counts
exactly how many values lie below and at each, and the search goes on between the two that
enclose the rank.  A sketch is exact for few values, so even huge columns take only a few
passes, and no task ever holds more than sketches and counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.common import col_of

#: A sketch of n values is off by at most n / ACCURACY ranks.
ACCURACY = 10_000


def ranked_values(df: DataFrame, c, ranks: Sequence[int], n: int) -> dict[int, float]:
    """The values at the given ranks, from 0, of the ``n`` sorted values of a column that has
    no NULL, NaN or infinite one."""
    x = col_of(c)
    found: dict[int, float] = {}
    # For each rank: the open range that holds it, the values at or below its lower end, and
    # the values inside.
    ranges = {r: (-math.inf, math.inf, 0, n) for r in ranks}
    while ranges:
        order = sorted(ranges)
        sketches = []
        for r in order:
            low, high, below, inside = ranges[r]
            at = (r - below + 0.5) / inside
            near = [min(1.0, max(0.0, at + shift / ACCURACY)) for shift in (-2, 0, 2)]
            sketches.append(F.percentile_approx(F.when((x > low) & (x < high), x), near, ACCURACY))
        pivots = [sorted(set(p)) for p in df.agg(*sketches).first()]
        values = sorted({p for ps in pivots for p in ps})
        counts = df.agg(*[F.count_if(x < v) for v in values], *[F.count_if(x == v) for v in values]).first()
        under = dict(zip(values, zip(counts, counts[len(values):])))
        for r, ps in zip(order, pivots):
            low, high, below, inside = ranges.pop(r)
            end = below + inside
            for p in ps:
                less, equal = under[p]
                if less <= r < less + equal:
                    found[r] = p
                elif less + equal <= r:
                    low, below = p, less + equal
                elif less < end:
                    high, end = p, less
            if r not in found:
                ranges[r] = (low, high, below, end - below)
    return found


def exact_percentiles(df: DataFrame, c, percents: Sequence[int]) -> DataFrame:
    """``percent, value`` for each percent, interpolated between the two closest ranks.

    NULL, NaN and infinite values are passed over; without any other value the results are
    NULL.
    """
    x = col_of(c).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") < math.inf))
    n = values.count()
    places = {p: (n - 1) * p / 100 for p in percents}
    found = ranked_values(values, "x", sorted({f(h) for h in places.values() for f in (math.floor, math.ceil)}), n) if n else {}

    def between(h: float) -> float | None:
        low, high = found.get(math.floor(h)), found.get(math.ceil(h))
        return None if low is None else low + (h - math.floor(h)) * (high - low)

    return df.sparkSession.createDataFrame([(p, between(h)) for p, h in places.items()], "percent int, value double")
