"""Log line fields: ``LEVEL:PROGRAM: [TIME] MESSAGE``.

The level is the text before the first ``:``, the program runs to the next ``: [``, the
time to the next ``] `` and the message is the rest, which may itself contain ``: [``
or ``] ``.  The time holds colons, so a plain split on ``:`` would be wrong.  Nothing is
trimmed, cast or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.common import col_of

# The same rule as a regular expression (groups: level, program, time, message).
LOG_LINE_PATTERN = r"(?s)^([^:]*):(.*?): \[(.*?)\] (.*)$"
LOG_FIELDS = ("level", "program", "event_ts", "msg")


def _positions(x: Column) -> tuple[Column, Column, Column]:
    """1-based starts of the first ``:``, the next ``: [`` after it and the next ``] ``
    after that (0 when absent).  Plain substring searches: no regular expression."""
    p1 = F.position(F.lit(":"), x)
    p2 = F.position(F.lit(": ["), x, p1 + 1)
    p3 = F.position(F.lit("] "), x, p2 + 3)
    return p1, p2, p3


def log_parses(c) -> Column:
    x = col_of(c)
    p1, p2, p3 = _positions(x)
    return F.coalesce((p1 > 0) & (p2 > 0) & (p3 > 0), F.lit(False))


def log_fields(c) -> list[Column]:
    """``level``, ``program``, ``event_ts``, ``msg`` (NULL when the line does not parse)
    and ``parse_ok``, cut at the positions of the three delimiters."""
    x = col_of(c)
    p1, p2, p3 = _positions(x)
    ok = F.coalesce((p1 > 0) & (p2 > 0) & (p3 > 0), F.lit(False))
    parts = {
        "level": F.substring(x, F.lit(1), p1 - 1),
        "program": F.substring(x, p1 + 1, p2 - p1 - 1),
        "event_ts": F.substring(x, p2 + 3, p3 - p2 - 3),
        "msg": F.substring(x, p3 + 2, F.length(x)),
    }
    return [F.when(ok, parts[name]).alias(name) for name in LOG_FIELDS] + [ok.alias("parse_ok")]


def log_time(c, to_hour: bool = False) -> Column:
    """The log time text read as ``yyyy-MM-dd HH:mm:ss`` without a zone; NULL otherwise
    (also for impossible times).  With ``to_hour`` the minutes and seconds are dropped.

    The value is built from its fields, so no session time zone is involved."""
    x = col_of(c)
    ok = x.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$")
    parts = [F.substring(x, 1, 4), F.substring(x, 6, 2), F.substring(x, 9, 2),
             F.substring(x, 12, 2), F.substring(x, 15, 2), F.substring(x, 18, 2)]
    ints = [p.cast("int") for p in parts]
    full = F.try_make_timestamp_ntz(*ints[:5], ints[5].cast("decimal(8,6)"))
    if not to_hour:
        return F.when(ok, full)
    hour = F.try_make_timestamp_ntz(*ints[:4], F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return F.when(ok & full.isNotNull(), hour)
