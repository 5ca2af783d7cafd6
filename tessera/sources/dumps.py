"""Database text dumps that hold several tables.

A dump lists each table's rows between a line ``COPY name (columns) FROM stdin;`` and a line
``\\.``; other lines are statements and comments.  A large dump is read by many tasks, most of
which see rows without the line that says whose they are.  So the few marker lines are found
first, and every row then looks up the block that its line number lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.copy_text import copy_values, typed_value
from tessera.sources.sinks import write_tables
from tessera.streaming.files import read_file_lines

HEADER = r"^COPY (\S+) \((.*)\) FROM stdin;$"
END = r"\."
#: Blocks are looked up by runs of this many lines, so that a row meets few of them.
RUN = 1 << 20


def dump_blocks(lines: DataFrame) -> DataFrame:
    """``table_name, columns, first_line, last_line`` of each block of rows.

    Within a block only its end marker counts: a row may read like a header.  A dump that
    stops within a block is an error.
    """
    markers = lines.where((F.col("line") == END) | F.col("line").rlike(HEADER))
    ended = F.count_if(F.col("line") == END).over(Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1))
    header = F.col("line") != END
    blocks = (markers.withColumn("block", F.coalesce(ended, F.lit(0))).groupBy("block")
              .agg(F.min_by(F.when(header, F.col("line")), F.when(header, F.col("line_no"))).alias("header"),
                   F.min(F.when(header, F.col("line_no"))).alias("first"), F.max(F.when(~header, F.col("line_no"))).alias("end"))
              .where("header is not null")
              .select(F.regexp_extract("header", HEADER, 1).alias("table_name"),
                      F.split(F.replace(F.regexp_extract("header", HEADER, 2), F.lit('"'), F.lit("")), ", *").alias("columns"),
                      (F.col("first") + 1).alias("first_line"), (F.col("end") - 1).alias("last_line")).collect())
    for b in blocks:
        if b.last_line is None:
            raise ValueError(f"the dump ends within the rows of {b.table_name}")
    return lines.sparkSession.createDataFrame(blocks, "table_name string, columns array<string>, first_line long, last_line long")


def dump_rows(lines: DataFrame) -> DataFrame:
    """``table_name, columns, fields`` of each row of any block of a dump, given as numbered
    lines; fields are text, NULL for ``\\N``."""
    runs = F.sequence(F.floor(F.col("first_line") / RUN), F.floor(F.col("last_line") / RUN))
    blocks = dump_blocks(lines).where("first_line <= last_line").withColumn("run", F.explode(runs))
    # A few rows for each table of the dump, and one for each run of lines.
    rows = lines.withColumn("run", F.floor(F.col("line_no") / RUN)).join(F.broadcast(blocks), "run")
    return rows.where("line_no between first_line and last_line").select("table_name", "columns", copy_values("line").alias("fields"))


def load_dump(spark: SparkSession, path: str, dest: str, schemas: dict[str, StructType]) -> DataFrame:
    """Load each table of the dump at ``path`` (one file) into ``dest/<table>`` with its
    declared schema; columns are matched by name, and a table that the dump lacks becomes
    empty.  Returns all rows as ``dump_rows`` does."""
    split = f"{dest}/rows_by_table"
    rows = dump_rows(read_file_lines(spark, path))
    rows.write.mode("overwrite").partitionBy("table_name").parquet(split)
    stored = spark.read.schema(rows.schema).parquet(split)

    def typed(name: str, schema: StructType) -> DataFrame:
        place = lambda column: F.array_position("columns", F.lit(column)).cast("int") - 1
        return stored.where(F.col("table_name") == name).select(
            *[typed_value(F.get("fields", place(f.name)), f.dataType).alias(f.name) for f in schema.fields])

    write_tables({f"{dest}/{name}": (typed(name, schema), schema) for name, schema in schemas.items()})
    return stored.select("table_name", "columns", "fields")
