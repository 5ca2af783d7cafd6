"""Readers and writers on invented rows: COPY text round trip, CSV typing, JSON
documents, insert-if-new."""


import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from tessera.sources.copy_text import parse_copy_lines, render_copy_text
from tessera.sources.csv import csv_values, read_csv
from tessera.sources.documents import read_documents, write_documents
from tessera.sources.sinks import insert_ignore

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType()),
                     StructField("size", DecimalType(5, 1)), StructField("flag", BooleanType()),
                     StructField("n", IntegerType())])

# Values made up for this test to stress the escapes: a literal backslash-N, tabs, newlines, a
# trailing backslash, accents and apostrophes.
TRICKY = [
    (1, r"\N", 1.5, True, 3),
    (2, "tab\there", None, False, None),
    (3, "line\nbreak\r\n", 0.0, None, -4),
    (4, "back\\slash\\", 12.3, True, 0),
    (5, "Crème d'Ødin ✓", None, None, None),
    (6, None, None, None, None),
    (7, "", 9999.9, False, 1),
]


def test_copy_text_round_trip(spark):
    df = spark.createDataFrame(TRICKY, "id long, name string, size double, flag boolean, n int").select(
        "id", "name", F.col("size").cast("decimal(5,1)").alias("size"), "flag", "n")
    lines = render_copy_text(df)
    assert lines.where(F.col("value").contains("\n")).count() == 0
    back = parse_copy_lines(lines, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_values_quotes_and_blanks(spark):
    rows = [('a,"b, c","say ""hi""",,""',), (',',)]
    got = [r.v for r in spark.createDataFrame(rows, "line string").select(csv_values("line").alias("v")).collect()]
    assert got == [["a", "b, c", 'say "hi"', "", ""], ["", ""]]


def test_read_csv_keeps_empty_strings_and_types(spark, tmp_path):
    path = tmp_path / "cars.csv"
    path.write_text('make,seats,electric\nVolt,5,1\n"Mini, Cooper",,0\n,4,\n', encoding="utf-8")
    raw = read_csv(spark, str(path))
    assert [tuple(r) for r in raw.collect()] == [("Volt", "5", "1"), ("Mini, Cooper", "", "0"), ("", "4", "")]
    schema = StructType([StructField("make", StringType()), StructField("seats", IntegerType()),
                         StructField("electric", BooleanType())])
    typed = read_csv(spark, str(path), schema)
    assert [tuple(r) for r in typed.collect()] == [("Volt", 5, True), ("Mini, Cooper", None, False), ("", 4, None)]


def test_read_csv_malformed_number_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("make,seats\nVolt,n/a\n", encoding="utf-8")
    schema = StructType([StructField("make", StringType()), StructField("seats", IntegerType())])
    with pytest.raises(Exception):
        read_csv(spark, str(path), schema).collect()


def test_documents_round_trip_keeps_arrays(spark, tmp_path):
    ddl = "id BIGINT, tags ARRAY<STRING>, at TIMESTAMP_NTZ, note STRING"
    df = spark.createDataFrame(
        [(1, ["Java", "java", "", None], None, None), (2, [], None, "x")], "id long, tags array<string>, at timestamp_ntz, note string")
    df = df.withColumn("at", F.when(F.col("id") == 1, F.lit("2009-12-31 05:00:00").cast("timestamp_ntz")))
    path = str(tmp_path / "docs")
    write_documents(df, path)
    back = read_documents(spark, path, ddl)
    assert sorted(back.collect()) == sorted(df.collect())


def test_insert_ignore_twice_is_once(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.createDataFrame([(1, "stored")], "k long, v string").write.parquet(table)
    incoming = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a"), (3, "c")], "k long, v string")
    insert_ignore(incoming, table, ["k"], order=["v"])
    insert_ignore(incoming, table, ["k"], order=["v"])
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert got == [(1, "stored"), (2, "a"), (3, "c")]


def test_read_csv_header_names_with_spaces(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_text('Clothing ID,Review Text,Recommended IND\n767,"Nice, soft",1\n1080,,0\n', encoding="utf-8")
    schema = StructType([StructField("Clothing ID", IntegerType()), StructField("Review Text", StringType()),
                         StructField("Recommended IND", BooleanType())])
    typed = read_csv(spark, str(path), schema)
    assert typed.columns == ["Clothing ID", "Review Text", "Recommended IND"]
    assert [tuple(r) for r in typed.collect()] == [(767, "Nice, soft", True), (1080, "", False)]


def test_append_rows_aligns_columns_and_fills_defaults(spark, tmp_path):
    from tessera.sources.sinks import append_rows
    table = str(tmp_path / "orders")
    schema = StructType([StructField("id", LongType()), StructField("status", StringType()),
                         StructField("qty", IntegerType())])
    append_rows(spark.createDataFrame([(2, 1)], "qty int, id long"), table, schema, defaults={"status": "new"})
    append_rows(spark.createDataFrame([(3, "done", 4)], "id long, status string, qty int"), table, schema)
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert got == [(1, "new", 2), (3, "done", 4)]


def test_documents_read_without_schema(spark, tmp_path):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    books = spark.read.parquet(f"{root}/books.parquet")
    path = str(tmp_path / "books")
    write_documents(books, path)
    inferred = read_documents(spark, path)
    assert set(inferred.columns) == set(books.columns)
    back = inferred.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in books.schema.fields])
    assert back.exceptAll(books).count() == 0 and books.exceptAll(back).count() == 0


def test_insert_ignore_key_range_and_null_keys(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.createDataFrame([(k, "stored") for k in range(0, 100, 10)], "k long, v string").write.parquet(table)
    incoming = spark.createDataFrame([(20, "x"), (25, "y"), (500, "z"), (None, "n")], "k long, v string")
    insert_ignore(incoming, table, ["k"])
    got = sorted((r.k if r.k is not None else -1, r.v) for r in spark.read.parquet(table).collect())
    assert (20, "stored") in got and (20, "x") not in got
    assert (25, "y") in got and (500, "z") in got and (-1, "n") in got
    assert len(got) == 10 + 3
