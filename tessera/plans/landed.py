"""Landed files kept as lines (``file_name, line_no, line``): log files, JSON order
files and review CSV exports.  Batch jobs over the lines: a per-file inventory, typed
loading of the review CSV with quarantine, insert-if-new into a review table, order
parsing with item unwinding and revenue per country, and the error share per log
program.  The same parsers serve the stream jobs in ``tessera.streaming``."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from tessera.functions.json import is_json_object, json_fields
from tessera.functions.logs import log_fields, log_parses, log_time
from tessera.session import fresh_dir
from tessera.sources.csv import csv_fields, csv_values, csv_well_formed, type_fields
from tessera.sources.sinks import insert_ignore, one_per_key, replace_table
from tessera.sources.tables import read_table

REVIEW_SCHEMA = StructType([
    StructField("review_id", LongType()), StructField("clothing_id", IntegerType()),
    StructField("age", IntegerType()), StructField("title", StringType()),
    StructField("review_text", StringType()), StructField("rating", IntegerType()),
    StructField("recommended", BooleanType()), StructField("positive_feedback", IntegerType()),
    StructField("division_name", StringType()), StructField("department_name", StringType()),
    StructField("class_name", StringType()),
])

ORDER_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("customer", StructType([StructField("id", LongType()), StructField("country", StringType())])),
    StructField("items", ArrayType(StructType([
        StructField("sku", StringType()), StructField("qty", LongType()),
        StructField("unit_price", DoubleType())]))),
    StructField("total", DoubleType()), StructField("currency", StringType()),
    StructField("placed_at", StringType()),
])


def glob_regex(pattern: str) -> str:
    """A file-name glob (``*`` and ``?``) as an anchored regular expression."""
    return "^" + "".join(".*" if ch == "*" else "." if ch == "?" else re.escape(ch) for ch in pattern) + "$"


def files_named(lines: DataFrame, pattern: str) -> DataFrame:
    return lines.where(F.col("file_name").rlike(glob_regex(pattern)))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_lines")


def file_kind(name: Column) -> Column:
    return (F.when(name.endswith(".log"), F.lit("log")).when(name.endswith(".json"), F.lit("json"))
            .when(name.endswith(".csv"), F.lit("csv")))


def inventory(lines: DataFrame) -> DataFrame:
    """Per file: kind, lines, empty lines and non-empty lines that fail their kind's form
    (log line shape, JSON object, CSV field count equal to the file's header).

    Lines are first aggregated per (file, CSV field count), so only a few rows per file
    meet the per-file header counts: a file holding a large share of the lines never
    lands whole in one task.
    """
    kind = file_kind(F.col("file_name"))
    n_fields = F.when(csv_well_formed("line"), F.size(csv_fields("line")))
    empty = F.col("line") == ""
    fails = (F.when(F.col("kind") == "log", ~log_parses("line"))
             .when(F.col("kind") == "json", ~is_json_object("line")))
    base = lines.select("file_name", "line_no", "line").select(
        "file_name", "line_no", "line", kind.alias("kind"))
    base = base.withColumn("_n", F.when(F.col("kind") == "csv", n_fields))
    per_count = base.groupBy("file_name", "kind", "_n").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(empty).alias("_empty"),
        F.count_if(~empty & F.coalesce(fails, F.lit(False))).alias("_bad_other"),
        F.count_if(~empty).alias("_filled"))
    headers = (base.where(F.col("kind") == "csv").groupBy("file_name")
               .agg(F.min_by("_n", "line_no").alias("_header_n")))
    joined = per_count.join(headers, "file_name", "left")
    csv_bad = F.when((F.col("kind") == "csv")
                     & ~F.coalesce(F.col("_n") == F.col("_header_n"), F.lit(False)), F.col("_filled"))
    return joined.groupBy("file_name", "kind").agg(
        F.sum("_lines").cast("bigint").alias("lines"), F.sum("_empty").cast("bigint").alias("empty"),
        (F.sum("_bad_other") + F.coalesce(F.sum(csv_bad), F.lit(0))).cast("bigint").alias("bad"))


def landed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: kind, line count, empty lines and lines that fail to parse."""
    return inventory(_lines(spark, root))


_CSV_FIELDS_SQL = ("CASE WHEN REGEXP_REPLACE(line, '\"([^\"]|\"\")*\"', '', 'g') LIKE '%\"%' THEN NULL "
                   "ELSE 1 + LENGTH(REGEXP_REPLACE(line, '\"([^\"]|\"\")*\"', '', 'g')) "
                   "- LENGTH(REPLACE(REGEXP_REPLACE(line, '\"([^\"]|\"\")*\"', '', 'g'), ',', '')) END")
LANDED_FILE_INVENTORY_SQL = f"""
WITH l AS (SELECT *, CASE WHEN file_name LIKE '%.log' THEN 'log' WHEN file_name LIKE '%.json' THEN 'json'
                          WHEN file_name LIKE '%.csv' THEN 'csv' END AS kind FROM landed_lines),
c AS (SELECT file_name, line_no, {_CSV_FIELDS_SQL} AS n FROM l WHERE kind = 'csv'),
h AS (SELECT file_name, ARG_MIN(n, line_no) AS hn FROM c GROUP BY 1),
x AS (SELECT l.*, c.n, h.hn FROM l LEFT JOIN c USING (file_name, line_no) LEFT JOIN h USING (file_name))
SELECT file_name, kind, COUNT(*)::BIGINT AS lines, COUNT(*) FILTER (WHERE line = '')::BIGINT AS empty,
  COUNT(*) FILTER (WHERE line <> '' AND CASE
     WHEN kind = 'log' THEN NOT REGEXP_MATCHES(line, '(?s)^([^:]*):(.*?): \\[(.*?)\\] (.*)$')
     WHEN kind = 'json' THEN NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END
     WHEN kind = 'csv' THEN n IS NULL OR hn IS NULL OR n <> hn ELSE FALSE END)::BIGINT AS bad
FROM x GROUP BY file_name, kind
"""


def review_fault(values: Column, well_formed: Column) -> Column:
    """Why a review CSV line, given as its field values, can't be typed; NULL if it can."""
    cols, bad = type_fields(values, REVIEW_SCHEMA)
    return (F.when(~(well_formed & (F.size(values) == len(REVIEW_SCHEMA.fields))), F.lit("field_count"))
            .when(bad, F.lit("not_an_integer")).when(cols[0].isNull(), F.lit("missing_review_id")))


def routed(lines: DataFrame) -> DataFrame:
    """Landed lines with ``table_name``: ``logs``, ``orders``, ``reviews`` or ``quarantine``,
    by file name and form; NULL for empty lines and CSV headers."""
    def named(pattern: str) -> Column:
        return F.col("file_name").rlike(glob_regex(pattern))

    values, sound = csv_values("line"), csv_well_formed("line")
    review = F.when(F.coalesce(F.get(values, 0) == "review_id", F.lit(False)), F.lit(None)).when(
        review_fault(values, sound).isNull(), F.lit("reviews")).otherwise(F.lit("quarantine"))
    return lines.withColumn("table_name", F.when(F.col("line") == "", F.lit(None).cast("string"))
                            .when(named("reviews-*.csv"), review)
                            .when(named("app-*.log") & log_parses("line"), F.lit("logs"))
                            .when(named("orders-*.json") & is_json_object("line"), F.lit("orders"))
                            .otherwise(F.lit("quarantine")))


def typed_review_lines(lines: DataFrame) -> DataFrame:
    """Every data line of the landed review CSV exports with its typed columns and a
    ``reason`` (NULL when the line types cleanly).

    Header lines (first field ``review_id``) and empty lines give nothing.  A line with a
    wrong field count, a malformed quote, an integer that is not one, or a blank review
    id gets a reason; its text is kept in ``line`` (NULL for clean lines).
    """
    csv = files_named(lines, "reviews-*.csv").where(F.col("line") != "")
    vals = csv.select("file_name", "line_no", "line", csv_values("line").alias("_v"),
                      csv_well_formed("line").alias("_wf"))
    data = vals.where(F.get("_v", 0).isNull() | (F.get("_v", 0) != "review_id"))
    cols, _ = type_fields(F.col("_v"), REVIEW_SCHEMA)
    reason = review_fault(F.col("_v"), F.col("_wf"))
    typed = data.select("file_name", "line_no", "line", *cols, reason.alias("reason"))
    return typed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def split_typed_lines(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(reviews, quarantine)`` from ``typed_review_lines``: one review per review id (the
    line with the smallest (file_name, line_no)), and the rejected lines."""
    quarantine = typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    good = typed.where(F.col("reason").isNull()).drop("line", "reason")
    first = one_per_key(good, ["review_id"], ["file_name", "line_no"])
    return first.select(*REVIEW_SCHEMA.fieldNames()), quarantine


def type_review_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` from landed review CSV lines (see ``typed_review_lines``)."""
    return split_typed_lines(typed_review_lines(lines))


def load_review_csv(lines: DataFrame, dest: str) -> DataFrame:
    """Replace ``dest/reviews`` with the typed rows (declared schema) and
    ``dest/quarantine`` with the rejected lines; return the stored review table.

    The lines are parsed once: the typed lines are written to ``dest/_typed_lines`` and
    both outputs are cut from that table."""
    spark = lines.sparkSession
    staged = f"{dest}/_typed_lines"
    typed_review_lines(lines).write.mode("overwrite").parquet(staged)
    typed, quarantine = split_typed_lines(spark.read.parquet(staged))
    quarantine.write.mode("overwrite").parquet(f"{dest}/quarantine")
    return replace_table(typed, f"{dest}/reviews", REVIEW_SCHEMA)


def review_csv_typed_load(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Type the landed review CSV exports into a fresh review table, with quarantine."""
    dest = dest or fresh_dir(spark, "review_csv")
    return load_review_csv(_lines(spark, root), dest)


_V = "list_transform(regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^,\"]*),', 1), lambda f: CASE WHEN f LIKE '\"%\"' THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)"


def _int_sql(i, t):
    v = f"trim(v[{i}])"
    return (f"CASE WHEN {v} = '' THEN NULL WHEN regexp_matches({v}, '^[+-]?[0-9]+(\\.0*)?$') "
            f"THEN TRY_CAST(regexp_extract({v}, '^([+-]?[0-9]+)', 1) AS {t}) END")


def _bad_int_sql(i, t):
    v = f"trim(v[{i}])"
    return (f"({v} <> '' AND (NOT regexp_matches({v}, '^[+-]?[0-9]+(\\.0*)?$') "
            f"OR TRY_CAST(regexp_extract({v}, '^([+-]?[0-9]+)', 1) AS {t}) IS NULL))")


_INTS = {1: "BIGINT", 2: "INTEGER", 3: "INTEGER", 6: "INTEGER", 7: "BIGINT", 8: "INTEGER"}
REVIEW_CSV_TYPED_LOAD_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, {_V} AS v FROM landed_lines
           WHERE regexp_matches(file_name, '^reviews-.*\\.csv$') AND line <> ''),
d AS (SELECT * FROM l WHERE v[1] IS DISTINCT FROM 'review_id'
        AND LEN(v) = 11 AND NOT regexp_matches(regexp_replace(line, '"([^"]|"")*"', '', 'g'), '"')
        AND NOT ({' OR '.join(_bad_int_sql(i, t) for i, t in _INTS.items())})
        AND trim(v[1]) <> ''),
t AS (SELECT file_name, line_no,
        {_int_sql(1, 'BIGINT')} AS review_id, {_int_sql(2, 'INTEGER')} AS clothing_id,
        {_int_sql(3, 'INTEGER')} AS age, v[4] AS title, v[5] AS review_text,
        {_int_sql(6, 'INTEGER')} AS rating, ({_int_sql(7, 'BIGINT')}) <> 0 AS recommended,
        {_int_sql(8, 'INTEGER')} AS positive_feedback, v[9] AS division_name,
        v[10] AS department_name, v[11] AS class_name FROM d)
SELECT review_id, clothing_id, age, title, review_text, rating, recommended, positive_feedback,
       division_name, department_name, class_name
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY file_name, line_no) AS rn FROM t) WHERE rn = 1
"""


REVIEW_FILE_COLUMNS = ["review_id", "clothing_id", "age", "title", "review_text", "rating", "recommended_ind",
                       "positive_feedback_count", "division_name", "department_name", "class_name"]


def csv_text_rows(lines: DataFrame, columns: list[str], dest: str) -> DataFrame:
    """The data lines of landed CSV files as text columns, by each file's own header line.

    A header name, in lower case and with ``_`` for spaces, names the column of its fields,
    so files may order columns differently.  Nothing is typed or left out: an empty field is
    ``''``, a column that the file or a short line lacks is NULL, and fields beyond the
    header are listed in ``extra``.  Names that aren't among ``columns`` aren't loaded.
    The headers are written to ``dest`` first, so that Spark knows how small they are and
    can leave the lines where they are.
    """
    names = F.transform(csv_values("header"), lambda name: F.translate(F.lower(name), " ", "_"))
    headers = replace_table(lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("header_line"))
                            .select("file_name", "header_line", names.alias("names")), dest)
    rows = lines.where("line <> ''").join(headers, "file_name").where("line_no > header_line").withColumn("fields", csv_values("line"))
    beyond = F.when(F.size("fields") > F.size("names"), F.slice("fields", F.size("names") + 1, F.size("fields")))
    return rows.select("file_name", "line_no", *[F.when(F.array_contains("names", c), F.get("fields", F.array_position("names", F.lit(c)).cast("int") - 1)).alias(c)
                                                 for c in columns], beyond.alias("extra"))


def review_csv_strings_load(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Load the landed review CSV exports as they are, every field as text."""
    dest = dest or fresh_dir(spark, "review_csv_text")
    rows = csv_text_rows(files_named(_lines(spark, root), "reviews-*.csv"), REVIEW_FILE_COLUMNS, f"{dest}/headers")
    return replace_table(rows, f"{dest}/reviews")


REVIEW_CSV_STRINGS_LOAD_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, {_V} AS v FROM landed_lines WHERE regexp_matches(file_name, '^reviews-.*\\.csv$')),
h AS (SELECT file_name, MIN(line_no) AS first_no FROM l GROUP BY 1),
n AS (SELECT l.file_name, h.first_no, list_transform(l.v, lambda x: replace(lower(x), ' ', '_')) AS names
      FROM l JOIN h ON l.file_name = h.file_name AND l.line_no = h.first_no)
SELECT l.file_name, l.line_no, {", ".join(f"CASE WHEN list_contains(names, '{c}') THEN v[list_position(names, '{c}')] END AS {c}" for c in REVIEW_FILE_COLUMNS)},
       CASE WHEN len(v) > len(names) THEN v[len(names) + 1:len(v)] END AS extra
FROM l JOIN n ON l.file_name = n.file_name WHERE l.line_no > n.first_no AND l.line <> ''
"""


def archive_logs(lines: DataFrame, archive: str, load: str) -> None:
    """Write log lines to the archive, in a folder for each day that they name (NULL for
    lines without a time) and in it one for each load.

    A load is a delivery of files under a name of the caller's choice.  Running it again
    replaces its own part of each day and nothing else, so late lines of later loads join
    the day that they name.  Rows are dealt out by day, and a day with many lines is split
    over several tasks and files.
    """
    day = F.to_date(log_time("event_ts"))
    dated = lines.select("file_name", "line_no", "line", *log_fields("line")).select("file_name", "line_no", "line", day.alias("day"), F.lit(load).alias("load"))
    (dated.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "load").parquet(archive))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """``file_name, line_no, line, day, load``; a filter on ``day`` reads only its folder."""
    return spark.read.schema("file_name string, line_no long, line string, day date, load string").parquet(archive)


def log_archive_by_day(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Archive the landed log lines by day; lines and files of each day in the archive."""
    archive = f"{dest or fresh_dir(spark, 'log_archive')}/logs"
    archive_logs(files_named(_lines(spark, root), "app-*.log"), archive, "landed")
    by_file = read_archive(spark, archive).groupBy("day", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    return by_file.groupBy("day").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"))


LOG_ARCHIVE_BY_DAY_SQL = r"""
WITH l AS (SELECT file_name, regexp_extract(line, '(?s)^([^:]*):(.*?): \[(.*?)\] (.*)$', 3) AS t
           FROM landed_lines WHERE regexp_matches(file_name, '^app-.*\.log$'))
SELECT CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$')
            THEN TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S')::DATE END AS day,
       COUNT(*)::BIGINT AS lines, COUNT(DISTINCT file_name)::BIGINT AS files FROM l GROUP BY 1
"""


def insert_new_reviews(lines: DataFrame, table: str) -> DataFrame:
    """Append the typed review CSV rows whose review id is not yet in the review table at
    ``table``; stored rows win and a rerun inserts nothing.  Returns the table."""
    typed, _ = type_review_lines(lines)
    insert_ignore(typed, table, ["review_id"])
    return lines.sparkSession.read.parquet(table)


def order_fields(line) -> list[Column]:
    """The fields of an order's JSON line as columns.

    A field whose JSON type does not fit is NULL and the rest of the row is kept; a line
    that is not a JSON object has every parsed column NULL and ``corrupt`` set to it."""
    j, corrupt = json_fields(line, ORDER_SCHEMA)
    return [j["order_id"].alias("order_id"), j["customer"]["id"].alias("customer_id"), j["customer"]["country"].alias("country"),
            j["items"].alias("items"), j["total"].alias("total"), j["currency"].alias("currency"),
            j["placed_at"].alias("placed_at"), corrupt.alias("corrupt")]


def parse_orders(lines: DataFrame) -> DataFrame:
    """Order lines (files ``orders-*.json``) with their fields lifted to columns."""
    return files_named(lines, "orders-*.json").select("file_name", "line_no", *order_fields("line"))


def unwind_items(orders: DataFrame) -> DataFrame:
    """One row per order item with its zero-based index; empty or absent arrays give none."""
    return orders.select("file_name", "line_no", "order_id",
                         F.posexplode("items").alias("item_index", "item")).select(
        "file_name", "line_no", F.col("item_index").cast("int"), "order_id",
        F.col("item.sku").alias("sku"), F.col("item.qty").alias("qty"),
        F.col("item.unit_price").alias("unit_price"))


def order_items_unwind(spark: SparkSession, root: str) -> DataFrame:
    """One row per ordered item from the landed JSON order lines."""
    return unwind_items(parse_orders(_lines(spark, root)).where(F.col("corrupt").isNull()))


ORDER_OBJECTS_SQL = """
SELECT file_name, line_no, line FROM landed_lines
WHERE regexp_matches(file_name, '^orders-.*\\.json$') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END
"""


def _json_int(x):
    return f"CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT') THEN ({x})::BIGINT END"


def _json_dbl(x):
    return f"CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({x})::DOUBLE END"


ORDER_ITEMS_UNWIND_SQL = f"""
WITH o AS ({ORDER_OBJECTS_SQL}),
a AS (SELECT file_name, line_no, line, json_extract(line, '$.items') AS items FROM o),
u AS (SELECT file_name, line_no, line, UNNEST(RANGE(json_array_length(items)::BIGINT)) AS i, items
      FROM a WHERE json_type(items) = 'ARRAY')
SELECT file_name, line_no, i::INTEGER AS item_index, {_json_int("json_extract(line, '$.order_id')")} AS order_id,
       CASE WHEN json_type(json_extract(items, '$[' || i || '].sku')) = 'VARCHAR'
            THEN json_extract_string(items, '$[' || i || '].sku') END AS sku,
       {_json_int("json_extract(items, '$[' || i || '].qty')")} AS qty,
       {_json_dbl("json_extract(items, '$[' || i || '].unit_price')")} AS unit_price
FROM u
"""


def order_country_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per customer country: parsed orders and the revenue of their items (qty times unit
    price where both are present).  Orders without a country form a NULL group."""
    orders = parse_orders(_lines(spark, root)).where(F.col("corrupt").isNull())
    rev = F.aggregate("items", F.lit(0.0).cast("double"),
                      lambda acc, it: acc + F.coalesce(it["qty"] * it["unit_price"], F.lit(0.0)))
    return orders.groupBy("country").agg(F.count(F.lit(1)).alias("orders"),
                                         F.sum(F.coalesce(rev, F.lit(0.0))).alias("revenue"))


ORDER_COUNTRY_REVENUE_SQL = f"""
WITH o AS ({ORDER_OBJECTS_SQL}),
j AS (SELECT CASE WHEN json_type(json_extract(line, '$.customer.country')) = 'VARCHAR'
                  THEN json_extract_string(line, '$.customer.country') END AS country,
             json_extract(line, '$.items') AS items FROM o),
i AS (SELECT country, CASE WHEN json_type(items) = 'ARRAY' THEN
        list_transform(range(json_array_length(items)::BIGINT), lambda k:
          {_json_int("json_extract(items, '$[' || k || '].qty')")} *
          {_json_dbl("json_extract(items, '$[' || k || '].unit_price')")}) END AS amounts FROM j)
SELECT country, COUNT(*)::BIGINT AS orders,
       SUM(COALESCE(list_sum(list_transform(amounts, lambda a: COALESCE(a, 0.0))), 0.0))::DOUBLE AS revenue
FROM i GROUP BY country
"""


def log_program_error_share(spark: SparkSession, root: str) -> DataFrame:
    """Per program of the parsed log lines (files ``app-*.log``): lines, ERROR lines and
    their share."""
    logs = files_named(_lines(spark, root), "app-*.log").select(*log_fields("line")).where("parse_ok")
    return logs.groupBy("program").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("level") == "ERROR").alias("errors")).withColumn(
        "error_share", (F.col("errors") / F.col("lines")).cast("double"))


LOG_PROGRAM_ERROR_SHARE_SQL = r"""
WITH l AS (SELECT regexp_extract(line, '(?s)^([^:]*):(.*?): \[(.*?)\] (.*)$', 1) AS level,
                  regexp_extract(line, '(?s)^([^:]*):(.*?): \[(.*?)\] (.*)$', 2) AS program
           FROM landed_lines WHERE regexp_matches(file_name, '^app-.*\.log$')
             AND regexp_matches(line, '(?s)^([^:]*):(.*?): \[(.*?)\] (.*)$'))
SELECT program, COUNT(*)::BIGINT AS lines, COUNT(*) FILTER (WHERE level = 'ERROR')::BIGINT AS errors,
       (COUNT(*) FILTER (WHERE level = 'ERROR') / COUNT(*))::DOUBLE AS error_share
FROM l GROUP BY program
"""
