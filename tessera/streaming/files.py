"""Lines of finished files, as a stream or as a batch, with their numbers.

A large file is cut into ranges that different tasks read.  A line's number is then the
lines of all earlier ranges of its file plus its place in its own range, so a batch is read
twice: once to count lines and once to deliver them.  The source expects finished files: one
that is still being appended to is read once, when it is first seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _lines(files: DataFrame, keep_cr: bool = False) -> DataFrame:
    """``file_name, line`` and the range of the file that the line was read from.  Lines end
    with LF or CRLF (only LF with ``keep_cr``); a last line without one counts too."""
    line = F.col("value") if keep_cr else F.regexp_replace("value", r"\r\z", "")
    return files.select(F.col("_metadata.file_name").alias("file_name"), line.alias("line"),
                        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("range_start"))


def stream_file_lines(spark: SparkSession, folder: str, glob: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of files in ``folder`` whose names match ``glob``, starting
    with the files already there.  ``numbered_lines`` numbers the lines of a micro-batch."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader.load(folder))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` with numbers from 1 in each file."""
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    ranges = placed.groupBy("file_path", "range_start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("file_path", "range_start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # One row for each range of the files, so it is small enough to send to every task.
    return placed.join(F.broadcast(ranges), ["file_path", "range_start"]).select(
        "file_name", (F.col("place") + F.col("shift") + 1).alias("line_no"), "line")


def read_file_lines(spark: SparkSession, folder: str, glob: str = "*", keep_cr: bool = False) -> DataFrame:
    """The same numbered lines read as a batch (for backfills and checks)."""
    return numbered_lines(_lines(spark.read.format("text").option("lineSep", "\n").option("pathGlobFilter", glob).load(folder), keep_cr))
