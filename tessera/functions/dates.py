"""Date parsing and date parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.common import col_of
from tessera.functions.strings import trim_ws

# ISO dates and English month-name dates such as 'Aug 5, 2023'.
DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "MMM d, yyyy")


def parse_date(c, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Read trimmed text as a date, trying each format in turn.

    Month names match in any letter case; impossible dates and other text give NULL.
    """
    t = trim_ws(c)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def date_parts(c) -> list[Column]:
    """Year, month and day of a date or timestamp, as INT columns."""
    x = col_of(c)
    return [F.year(x).alias("year"), F.month(x).alias("month"), F.dayofmonth(x).alias("day")]


def period_start(c, minutes: int = 60) -> Column:
    """The start of the period of the hour (``minutes`` long) that a time without a zone
    lies in.  No session time zone is involved."""
    x = col_of(c)
    return x - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(x) % minutes, F.extract(F.lit("SECOND"), x))
