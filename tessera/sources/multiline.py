"""CSV files whose quoted fields hold line breaks, read by many tasks.

A line begins a record if an even number of quotes stands before it in the file.  So quotes
are counted in runs of lines, and each run starts from what the runs before it add up to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.csv import csv_values, type_fields
from tessera.sources.steps import stored
from tessera.streaming.files import read_file_lines

#: Lines in a run, which one task puts in order.
RUN = 1 << 16


def csv_records(lines: DataFrame) -> DataFrame:
    """``record, text`` from the numbered lines of one file: each record whole, with its line
    breaks, and the number of its first line.  A quote that is never closed makes the rest of
    the file one record."""
    run = Window.partitionBy("run").orderBy("line_no")
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    placed = lines.select("line_no", "line", F.floor((F.col("line_no") - 1) / RUN).alias("run"), quotes.alias("quotes"))
    placed = stored(placed.withColumn("odd", (F.sum("quotes").over(run) - F.col("quotes")) % 2), "csv-lines")
    # One row for each run; which lines begin records depends on the quotes before the run.
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy("run").agg(F.sum("quotes").alias("quotes"), *[F.max(F.when(F.col("odd") == i, F.col("line_no"))).alias(f"last{i}") for i in (0, 1)])
            .withColumn("carried", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
            .withColumn("last", F.when(F.col("carried") == 0, F.col("last0")).otherwise(F.col("last1")))
            .select("run", "carried", F.max("last").over(earlier).alias("begun")))
    begins = F.when(F.col("odd") == F.col("carried"), F.col("line_no"))
    record = F.coalesce(F.max(begins).over(run), F.col("begun"))
    parts = placed.join(F.broadcast(runs), "run").select(record.alias("record"), "line_no", "line")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda part: part["line"])
    return parts.groupBy("record").agg(F.array_join(ordered, "\n").alias("text"))


def read_multiline_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed rows of one CSV file with a header line and any line breaks within quotes.

    Fields are matched with ``schema`` by position and typed as in ``type_fields``.  A field
    that can't be typed fails the load.  Records may end with LF or CRLF.
    """
    records = csv_records(read_file_lines(spark, path, keep_cr=True)).where("record > 1 and text not in ('', '\r')")
    rows = records.select(csv_values(F.regexp_replace("text", r"\r\z", "")).alias("fields"))
    columns, bad = type_fields(F.col("fields"), schema)
    sound = F.when(bad | (F.size("fields") != len(schema.fields)), F.raise_error(F.lit("malformed record in CSV input"))).otherwise(F.lit(True))
    return rows.where(sound).select(*columns)
