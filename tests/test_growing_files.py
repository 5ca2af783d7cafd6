"""Files read in pieces: one that grows, and a CSV file with line breaks in its fields.
All lines are made up for the tests."""

import csv
import os

import pytest
from pyspark.sql.types import StructType

from tessera.sources import multiline
from tessera.streaming import growing, jobs
from tessera.streaming.sinks import delivered


@pytest.mark.parametrize("size", [1 << 24, 64, 7])
def test_each_line_of_a_growing_file_comes_once(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(growing, "RANGE", size)
    monkeypatch.setattr(growing, "CHUNK", 5)
    path, dest = str(tmp_path / "app.log"), str(tmp_path / "out")
    body = "first\n\n\réé\r\n".encode() + b"x" * 200 + b"\nsame\nsame\n" + "a\u2028b漢\n\n".encode() + b"unfinished"
    cuts = [0, 0, 3, 6, 11, 60, len(body) - 12, len(body), len(body)]
    for start, end in zip(cuts, cuts[1:]):
        with open(path, "ab") as file:
            file.write(body[start:end])
        growing.follow_file(spark, path, dest)
        expected, at = [], 0
        for i, line in enumerate(body[:end].split(b"\n")[:-1], 1):
            expected.append((i, at, line.decode()))
            at += len(line) + 1
        assert sorted(map(tuple, growing.followed_lines(spark, dest).collect())) == expected


def test_a_whole_folder_is_routed_once(spark, tmp_path):
    landing, dest = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(landing)
    review = "7,1,30,t,text,5,1,0,d,e,f"
    files = {"app-1.log": ["INFO:a: [2026-03-01 10:00:00] x", "no log", ""], "orders-1.json": ['{"order_id": 1, "order_id": 2}', "[1]"],
             "reviews-1.csv": ["review_id,Clothing ID", review, review, "7,x", ""], "other.txt": ["what?", ""]}
    for name, lines in files.items():
        with open(os.path.join(landing, name), "w") as file:
            file.write("".join(f"{line}\n" for line in lines))
        jobs.ingest_landing(spark, landing, dest)
    routes = {(r.file_name, r.line_no): r.table_name for r in delivered(spark, f"{dest}/routes").collect()}
    expected = {"app-1.log": ["logs", "quarantine", None], "orders-1.json": ["orders", "quarantine"],
                "reviews-1.csv": [None, "reviews", "reviews", "quarantine", None], "other.txt": ["quarantine", None]}
    assert routes == {(name, i): table for name, tables in expected.items() for i, table in enumerate(tables, 1)}
    counts = {name: delivered(spark, f"{dest}/{name}").count() for name in ("routes", "logs", "orders", "reviews", "quarantine")}
    assert counts == {"routes": 12, "logs": 1, "orders": 1, "reviews": 2, "quarantine": 4}
    assert [r.order_id for r in delivered(spark, f"{dest}/orders").collect()] == [2]


@pytest.mark.parametrize("run,end", [(1 << 16, "\n"), (2, "\n"), (3, "\r\n")])
def test_records_span_lines(spark, tmp_path, monkeypatch, run, end):
    monkeypatch.setattr(multiline, "RUN", run)
    rows = [(1, "a"), (2, 'x\n\n"quoted",\n'), (3, ""), (None, '"\n"\n'), (5, "line\r\nbreak\r"), (6, " é\\ "), (7, "\n" * 9), (8, "last")]
    path = str(tmp_path / "rows.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows([("id", "text"), *rows])
    found = multiline.read_multiline_csv(spark, path, StructType.fromDDL("id int, text string")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, rows))
