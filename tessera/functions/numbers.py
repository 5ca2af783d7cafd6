"""Exact numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.common import col_of


def ratio_half_even(num, den, digits: int = 1) -> Column:
    """``num / den`` rounded half to even at ``digits`` decimals, computed exactly.

    ``num`` and ``den`` are integer sums and counts, so the quotient is formed in integer
    arithmetic and no binary rounding can fake or hide a tie (362.25 gives 362.2).
    Returns a DOUBLE; NULL when ``den`` is 0 or NULL.
    """
    n = col_of(num).cast("decimal(38,0)") * F.lit(10 ** digits)
    d = col_of(den).cast("decimal(38,0)")
    q = F.floor(F.try_divide(n, d))
    r = n - q * d
    twice = r * 2
    up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(d != 0, (rounded.cast("double") / (10 ** digits)))
