"""Results that involve dates and times do not depend on the session time zone."""

import pytest

from tessera.plans import weather


def test_log_hours_in_any_zone(spark):
    from pyspark.sql import functions as F

    from tessera.functions.logs import log_time
    df = spark.createDataFrame([("2026-03-29 02:30:00",), ("2026-03-01 23:59:59",), ("2026-02-30 10:00:00",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        got = [str(r.h) if r.h else None for r in df.select(log_time(F.col("t"), to_hour=True).alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2026-03-29 02:00:00", "2026-03-01 23:00:00", None]
