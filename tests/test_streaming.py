"""Stream jobs on invented files: restart adds no duplicate and loses no line, and the
stream result equals a batch run over the same files."""

import os

from pyspark.sql import functions as F

from tessera.streaming import jobs
from tessera.streaming.files import read_file_lines
from tessera.streaming.sinks import delivered

# Log lines made up for this test, with odd ones: empty, no delimiters, time cut short, delimiters
# inside the message, a late time.
LOG_A = [
    "INFO:gateway: [2026-03-01 10:00:00] started",
    "ERROR:gateway: [2026-03-01 10:05:00] failed: [x] retry] later",
    "",
    "no delimiters here",
    "WARNING:auth: [2026-03-01 1",
    "ERROR:billing: [2026-03-01 11:59:59] boom",
]
LOG_B = [
    "ERROR:gateway: [2026-03-01 09:30:00] late line",
    "DEBUG:gateway:  [2026-03-01 12:00:00] two spaces, so no ': [' and no parse",
    "ERROR:gateway: [not a time] still parses",
]
# Order lines made up for this test: a type mismatch, an extra field, a missing total, a cut line.
ORDERS = [
    '{"order_id":1,"customer":{"id":7,"country":"FR"},"items":[{"sku":"A","qty":2,"unit_price":1.5}],'
    '"total":3.0,"currency":"EUR","placed_at":"2026-03-07T00:34:53Z"}',
    '{"order_id":2,"customer":{"id":8,"country":"DE"},"items":[{"sku":"B","qty":"3","unit_price":2.0},'
    '{"sku":"C","qty":1,"unit_price":4.0}],"currency":"EUR","coupon":"X","placed_at":"2026-03-07T23:59:59Z"}',
    '{"order_id":3,"customer":{"id":9',
    "",
    '{"order_id":4,"items":[],"placed_at":"2026-03-08T01:00:00Z"}',
]


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_log_stream_restart_and_batch_equality(spark, tmp_path):
    landing, dest = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(landing)
    _write(landing, "app-1.log", LOG_A)
    _write(landing, "notes.txt", ["ignored"])
    jobs.ingest_logs(spark, landing, dest)
    jobs.count_levels(spark, landing, dest)
    first = delivered(spark, f"{dest}/logs").count()
    assert first == len(LOG_A)
    _write(landing, "app-2.log", LOG_B)
    jobs.ingest_logs(spark, landing, dest)
    jobs.ingest_logs(spark, landing, dest)
    jobs.count_levels(spark, landing, dest)
    out = delivered(spark, f"{dest}/logs")
    batch = jobs.log_records(read_file_lines(spark, landing, jobs.LOG_GLOB))
    assert sorted(out.collect()) == sorted(batch.collect())
    assert out.count() == len(LOG_A) + len(LOG_B)
    row = out.where((F.col("file_name") == "app-1.log") & (F.col("line_no") == 2)).first()
    assert (row.level, row.program, row.event_ts, row.msg) == (
        "ERROR", "gateway", "2026-03-01 10:05:00", "failed: [x] retry] later")
    assert out.where(~F.col("parse_ok")).count() == 4
    counts = {(r.level, r.program): r.lines for r in spark.read.parquet(f"{dest}/level_counts").collect()}
    assert counts == {("INFO", "gateway"): 1, ("ERROR", "gateway"): 3, ("ERROR", "billing"): 1}


def test_errors_per_hour_counts_late_lines(spark, tmp_path):
    landing, dest = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(landing)
    _write(landing, "app-1.log", LOG_A)
    jobs.count_errors_per_hour(spark, landing, dest)
    _write(landing, "app-2.log", LOG_B)
    jobs.count_errors_per_hour(spark, landing, dest)
    got = {(r.program, str(r.hour)): r.errors for r in spark.read.parquet(f"{dest}/errors_per_hour").collect()}
    assert got == {("gateway", "2026-03-01 10:00:00"): 1, ("billing", "2026-03-01 11:00:00"): 1,
                   ("gateway", "2026-03-01 09:00:00"): 1}


def test_order_stream_keeps_broken_lines(spark, tmp_path):
    landing, dest = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(landing)
    _write(landing, "orders-1.json", ORDERS)
    jobs.ingest_orders(spark, landing, dest)
    jobs.daily_revenue(spark, landing, dest)
    rows = {r.line_no: r for r in delivered(spark, f"{dest}/orders").collect()}
    assert len(rows) == len(ORDERS)
    assert rows[2].items[0].qty is None and rows[2].items[1].qty == 1 and rows[2].total is None
    assert rows[3].corrupt == ORDERS[2] and rows[3].order_id is None
    assert rows[4].corrupt == ""
    assert rows[5].items == [] and rows[5].corrupt is None
    rev = {str(r.day): (r.orders, r.revenue) for r in spark.read.parquet(f"{dest}/daily_revenue").collect()}
    assert rev == {"2026-03-07": (2, 3.0 + 4.0), "2026-03-08": (1, 0.0)}


def test_log_fields_agree_with_the_pattern(spark):
    import os

    from tessera.functions.logs import LOG_FIELDS, LOG_LINE_PATTERN, log_fields
    # Lines made up for this test, around each delimiter.
    odd = ["a:b: [c] d", ":: [] ", "x: [y] z", "L:p: [t]", "L:p: [t] ", "L:p:: [t]] ] m",
           "L:p: [t]] m", "L:: [: [t] m] x", "no colon", "", "L:p: [t\n] m\nnext"]
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    real = spark.read.parquet(f"{root}/landed_lines.parquet").select(F.col("line").alias("l"))
    df = spark.createDataFrame([(x,) for x in odd], "l string").unionByName(real)
    by_pattern = [F.when(F.col("l").rlike(LOG_LINE_PATTERN), F.regexp_extract("l", LOG_LINE_PATTERN, i + 1)).alias(n)
                  for i, n in enumerate(LOG_FIELDS)]
    a = df.select("l", *by_pattern, F.col("l").rlike(LOG_LINE_PATTERN).alias("parse_ok"))
    b = df.select("l", *log_fields("l"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_order_stream_restart_adds_each_line_once(spark, tmp_path):
    landing, dest = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(landing)
    _write(landing, "orders-1.json", ORDERS[:2])
    jobs.ingest_orders(spark, landing, dest)
    jobs.daily_revenue(spark, landing, dest)
    _write(landing, "orders-2.json", ORDERS[2:])
    jobs.ingest_orders(spark, landing, dest)
    jobs.ingest_orders(spark, landing, dest)
    jobs.daily_revenue(spark, landing, dest)
    rows = delivered(spark, f"{dest}/orders")
    assert rows.count() == len(ORDERS)
    assert rows.select("file_name", "line_no").distinct().count() == len(ORDERS)
    rev = {str(r.day): (r.orders, r.revenue) for r in spark.read.parquet(f"{dest}/daily_revenue").collect()}
    assert rev == {"2026-03-07": (2, 7.0), "2026-03-08": (1, 0.0)}


def test_lines_are_numbered_over_the_ranges_of_a_file(spark, tmp_path):
    landing, dest = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(landing)
    # Lines made up for this test: of uneven length, some empty, some ended by CRLF.
    lines = {f"app-{f}.log": [f"{f} {i} " + "é" * (i % 97) + "\r" * (i % 5 == 0) if i % 7 else "" for i in range(3000)] for f in "ab"}
    for name, rows in lines.items():
        _write(landing, name, rows)
    _write(landing, "app-empty.log", [])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_file_lines(spark, landing, jobs.LOG_GLOB)
        assert found.rdd.getNumPartitions() > 10
        expected = sorted((name, i + 1, row.removesuffix("\r")) for name, rows in lines.items() for i, row in enumerate(rows))
        assert sorted(map(tuple, found.collect())) == expected
        jobs.ingest_logs(spark, landing, dest)
        assert sorted(map(tuple, delivered(spark, f"{dest}/logs").select("file_name", "line_no", "message").collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_tables_exist_before_any_file_arrives(spark, tmp_path):
    landing, dest = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(landing)
    for job in (jobs.ingest_logs, jobs.ingest_json, jobs.count_levels):
        job(spark, landing, dest)
    assert delivered(spark, f"{dest}/logs").columns[:3] == ["file_name", "line_no", "message"]
    assert delivered(spark, f"{dest}/leaves").count() == spark.read.parquet(f"{dest}/level_counts").count() == 0


def test_json_of_unknown_shape_is_lifted_once(spark, tmp_path):
    landing, dest = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(landing)
    # Lines made up for this test.
    _write(landing, "a.json", ['{"id": 1, "tags": ["x", {"deep/er": {"~": [true, null]}}], "id": "2"}', "{}", '{"a": NaN}', '{"a": 1} {}', ""])
    jobs.ingest_json(spark, landing, dest)
    _write(landing, "b.json", ['{"new": -1.5e2, "none": {}, "list": [], "half": "\\ud800é"}', "[1]"])
    jobs.ingest_json(spark, landing, dest)
    jobs.ingest_json(spark, landing, dest)
    assert sorted(map(repr, map(tuple, delivered(spark, f"{dest}/leaves").collect()))) == sorted(map(repr, [
        ("a.json", 1, "/id", "string", "2", None), ("a.json", 1, "/tags/0", "string", "x", None),
        ("a.json", 1, "/tags/1/deep~1er/~0/0", "boolean", "true", None), ("a.json", 1, "/tags/1/deep~1er/~0/1", "null", None, None),
        ("a.json", 2, "", "object", None, None), ("a.json", 3, None, "corrupt", '{"a": NaN}', None),
        ("a.json", 4, None, "corrupt", '{"a": 1} {}', None), ("a.json", 5, None, "corrupt", "", None),
        ("b.json", 1, "/new", "number", None, -150.0), ("b.json", 1, "/none", "object", None, None), ("b.json", 1, "/list", "array", None, None),
        ("b.json", 1, "/half", "string", "?é", None), ("b.json", 2, None, "corrupt", "[1]", None)]))
