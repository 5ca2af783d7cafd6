"""Dumps of several tables, on lines made up for the tests."""

import pytest
from pyspark.sql.types import StructType

from tessera.plans.landed import csv_text_rows
from tessera.sources import dumps

LINES = ["-- a dump", "", r"\.", "COPY b (x) FROM stdin;", "", r"\\.", "COPY a (id, t) FROM stdin;", r"\N", r"\.", "SELECT 1;",
         'COPY public.a ("t", id) FROM stdin;', "tab\\t\t1", r"\.", "COPY empty (id) FROM stdin;", r"\."]


def numbered(spark, lines):
    return spark.createDataFrame([(i + 1, x) for i, x in enumerate(lines)], "line_no long, line string").repartition(4)


@pytest.mark.parametrize("run", [1 << 20, 2])
def test_rows_find_their_block(spark, monkeypatch, run):
    monkeypatch.setattr(dumps, "RUN", run)
    rows = dumps.dump_rows(numbered(spark, LINES)).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, [
        ("b", ["x"], [""]), ("b", ["x"], [r"\."]), ("b", ["x"], ["COPY a (id, t) FROM stdin;"]), ("b", ["x"], [None]),
        ("public.a", ["t", "id"], ["tab\t", "1"])]))


def test_a_cut_dump_is_an_error(spark):
    with pytest.raises(ValueError, match="within the rows of empty"):
        dumps.dump_rows(numbered(spark, LINES[:-1]))


def test_columns_are_loaded_by_name(spark, tmp_path):
    path, dest = str(tmp_path / "dump.sql"), str(tmp_path / "tables")
    with open(path, "w") as f:
        f.write("COPY a (t, id) FROM stdin;\nx\t1\n\\N\t2\n\\.\n")
    dumps.load_dump(spark, path, dest, {"a": StructType.fromDDL("id int, t string"), "none": StructType.fromDDL("id int")})
    assert sorted(map(tuple, spark.read.parquet(f"{dest}/a").collect())) == [(1, "x"), (2, None)]
    assert spark.read.parquet(f"{dest}/none").count() == 0


def test_csv_files_with_their_own_column_order(spark, tmp_path):
    files = {"one": ["My Id,title", '1,"a, ""b"""', "2", "", "3, x ,n/a,4.0"], "two": ["TITLE,other,my id", ",skipped,007"]}
    lines = [(f, i, x) for f, rows in files.items() for i, x in enumerate(rows, 5)]
    found = csv_text_rows(spark.createDataFrame(lines, "file_name string, line_no long, line string"), ["my_id", "title", "age"], str(tmp_path / "headers"))
    assert sorted(map(tuple, found.collect())) == [
        ("one", 6, "1", 'a, "b"', None, None), ("one", 7, "2", None, None, None), ("one", 9, "3", " x ", None, ["n/a", "4.0"]), ("two", 6, "007", "", None, None)]
