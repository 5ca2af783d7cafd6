"""Ingestion jobs over landed files.

Every job reads finished files from a landing folder as a stream (existing files
first), applies the same column expressions a batch run would, and delivers to a table
under ``dest`` with its checkpoint beside it.  Called with ``available_now=True`` a job
processes what is there and stops; with ``False`` it keeps running on an interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import period_start
from tessera.functions.logs import log_fields, log_time
from tessera.operators.documents import flatten_json
from tessera.plans.landed import REVIEW_SCHEMA, order_fields, parse_orders, routed
from tessera.sources.csv import csv_values, type_fields
from tessera.streaming.files import numbered_lines, stream_file_lines
from tessera.streaming.sinks import append_batches, replace_with_totals, run_until_caught_up

LOG_GLOB = "app-*.log"
ORDER_GLOB = "orders-*.json"
JSON_GLOB = "*.json"
# Files per micro-batch: bounds the work and state update of one batch, also when a
# backlog of files is waiting.
FILES_PER_BATCH = 1000
# Errors of a program that are at most so many minutes apart belong to one incident; a
# divisor of 60.
GAP_MINUTES = 10


def log_records(lines: DataFrame) -> DataFrame:
    """One row per line: the line as ``message`` and its parsed fields (NULL and
    ``parse_ok = false`` for lines that do not parse)."""
    return lines.select("file_name", "line_no", F.col("line").alias("message"), *log_fields("line"))


def error_hours(records: DataFrame) -> DataFrame:
    """Parsed ERROR lines with a readable time, truncated to the hour."""
    hour = log_time(F.col("event_ts"), to_hour=True)
    return (records.where(F.col("parse_ok") & (F.col("level") == "ERROR") & hour.isNotNull())
            .select("program", hour.alias("hour")))


def placed_day(placed_at) -> F.Column:
    """The UTC calendar day of an ISO instant written with a trailing Z; NULL otherwise."""
    c = F.col(placed_at) if isinstance(placed_at, str) else placed_at
    pat = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d(?:\.\d+)?)Z$"
    parts = [F.regexp_extract(c, pat, i) for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(*[p.cast("int") for p in parts[:5]], parts[5].cast("decimal(16,6)"))
    return F.when(c.rlike(pat), F.to_date(ts))


def order_revenue(orders: DataFrame) -> DataFrame:
    """``day, revenue`` per parsed order: the sum of qty * unit_price over its items where
    both are present."""
    rev = F.aggregate("items", F.lit(0.0).cast("double"),
                      lambda acc, it: acc + F.coalesce(it["qty"] * it["unit_price"], F.lit(0.0)))
    return (orders.where(F.col("corrupt").isNull())
            .select(placed_day("placed_at").alias("day"), F.coalesce(rev, F.lit(0.0)).alias("revenue"))
            .where(F.col("day").isNotNull()))


def _run(query) -> None:
    run_until_caught_up(query)


def ingest_logs(spark: SparkSession, landing: str, dest: str, available_now: bool = True):
    """Stream log files into ``dest/logs``: every line once, parsed or flagged."""
    lines = stream_file_lines(spark, landing, LOG_GLOB, FILES_PER_BATCH)
    q = append_batches(lines, {f"{dest}/logs": lambda batch: log_records(numbered_lines(batch))}, f"{dest}/_checkpoints/logs", available_now)
    if available_now:
        _run(q)
    return q


def ingest_orders(spark: SparkSession, landing: str, dest: str, available_now: bool = True):
    """Stream JSON order files into ``dest/orders``: fields lifted, broken lines kept."""
    lines = stream_file_lines(spark, landing, ORDER_GLOB, FILES_PER_BATCH)
    q = append_batches(lines, {f"{dest}/orders": lambda batch: parse_orders(numbered_lines(batch))}, f"{dest}/_checkpoints/orders", available_now)
    if available_now:
        _run(q)
    return q


def ingest_json(spark: SparkSession, landing: str, dest: str, available_now: bool = True):
    """Stream JSON files of unknown shape into ``dest/leaves``: a row for each field that
    arrives, whatever its name and depth, and one for each broken line."""
    lines = stream_file_lines(spark, landing, JSON_GLOB, FILES_PER_BATCH)
    q = append_batches(lines, {f"{dest}/leaves": lambda batch: flatten_json(numbered_lines(batch))}, f"{dest}/_checkpoints/leaves", available_now)
    if available_now:
        _run(q)
    return q


def count_levels(spark: SparkSession, landing: str, dest: str, available_now: bool = True):
    """Running line counts per (level, program) of parsed log lines, in ``dest/level_counts``."""
    rec = stream_file_lines(spark, landing, LOG_GLOB, FILES_PER_BATCH).select(*log_fields("line")).where("parse_ok")
    agg = rec.groupBy("level", "program").agg(F.count(F.lit(1)).alias("lines"))
    q = replace_with_totals(agg, f"{dest}/level_counts", f"{dest}/_checkpoints/level_counts", available_now)
    if available_now:
        _run(q)
    return q


def count_errors_per_hour(spark: SparkSession, landing: str, dest: str, available_now: bool = True):
    """Error lines per (program, hour of the logged time), in ``dest/errors_per_hour``.

    No watermark: a late line still counts in the hour it names, however late it
    arrives.  The state holds one counter per (program, hour)."""
    rec = stream_file_lines(spark, landing, LOG_GLOB, FILES_PER_BATCH).select(*log_fields("line"))
    agg = error_hours(rec).groupBy("program", "hour").agg(F.count(F.lit(1)).alias("errors"))
    q = replace_with_totals(agg, f"{dest}/errors_per_hour", f"{dest}/_checkpoints/errors_per_hour",
                            available_now)
    if available_now:
        _run(q)
    return q


def error_incidents(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``program, started_at, ended_at, errors`` of each chain of errors with gaps of at most
    ``gap_minutes``, from their first and last time and number in each slot of that length.

    Errors within one slot always belong together, so only slots need to be put in order."""
    ordered = Window.partitionBy("program").orderBy("slot")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    starts = F.coalesce(F.col("first") > F.lag("last").over(ordered) + gap, F.lit(True))
    return (slots.withColumn("starts", starts.cast("int")).withColumn("incident", F.sum("starts").over(ordered)).groupBy("program", "incident")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("errors").alias("errors")).drop("incident"))


def find_incidents(spark: SparkSession, landing: str, dest: str, available_now: bool = True):
    """Incidents of each program's ERROR lines, in ``dest/incidents``.

    No watermark: a late line counts at the time it names and can join two incidents.  The
    state holds one row for each program and slot of ten minutes with errors."""
    at = log_time("event_ts")
    errors = (stream_file_lines(spark, landing, LOG_GLOB, FILES_PER_BATCH).select(*log_fields("line"))
              .where(F.col("parse_ok") & (F.col("level") == "ERROR")).select("program", at.alias("at")).where("at is not null"))
    slots = errors.groupBy("program", period_start("at", GAP_MINUTES).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("errors"))
    q = replace_with_totals(slots, f"{dest}/incidents", f"{dest}/_checkpoints/incidents", available_now, shape=error_incidents)
    if available_now:
        _run(q)
    return q


def ingest_landing(spark: SparkSession, landing: str, dest: str, available_now: bool = True):
    """Stream the whole landing folder: each line goes to the log, order or review table
    under ``dest``, or unchanged to ``dest/quarantine``, and ``dest/routes`` says where
    (NULL for empty lines and CSV headers, which go nowhere).

    Files are told apart by their names.  A line goes to quarantine if it doesn't have its
    kind's form or its file is of no known kind."""
    def to(name: str, *fields):
        return lambda batch: routed(numbered_lines(batch)).where(F.col("table_name") == name).select("file_name", "line_no", *fields)

    values = csv_values("line")
    tables = {"routes": lambda batch: routed(numbered_lines(batch)).drop("line"), "logs": to("logs", *log_fields("line")),
              "orders": to("orders", *order_fields("line")[:-1]), "reviews": to("reviews", *type_fields(values, REVIEW_SCHEMA)[0]),
              "quarantine": to("quarantine", "line")}
    q = append_batches(stream_file_lines(spark, landing, "*", FILES_PER_BATCH), {f"{dest}/{name}": shape for name, shape in tables.items()},
                       f"{dest}/_checkpoints/landing", available_now)
    if available_now:
        _run(q)
    return q


def daily_revenue(spark: SparkSession, landing: str, dest: str, available_now: bool = True):
    """Orders and revenue per UTC day of placement, in ``dest/daily_revenue``."""
    orders = stream_file_lines(spark, landing, ORDER_GLOB, FILES_PER_BATCH).select(*order_fields("line"))
    agg = order_revenue(orders).groupBy("day").agg(F.count(F.lit(1)).alias("orders"),
                                                   F.sum("revenue").alias("revenue"))
    q = replace_with_totals(agg, f"{dest}/daily_revenue", f"{dest}/_checkpoints/daily_revenue",
                            available_now)
    if available_now:
        _run(q)
    return q
