"""Jobs that write tables: what they leave on disk."""

import json
import os

from pyspark.sql import functions as F

from tessera.plans import  kennel, landed, reviews
from tessera.sources.sinks import append_rows
from tests.conftest import sf_dir


def test_facet_report_writes_request_and_response(spark, tmp_path):
    dest = str(tmp_path / "facets")
    summary = {r.request: r for r in reviews.review_facet_report(spark, sf_dir("0.01"), dest).collect()}
    listed = reviews.review_facet_report_layout(spark, sf_dir("0.01"), dest).collect()
    assert len(listed) == 16 and {r.request for r in listed} == set(summary)
    for r in listed:
        assert isinstance(json.loads(spark.read.text(f"{dest}/{r.request_path}").first().value), dict)
        assert os.path.isdir(os.path.join(dest, r.response_path))
        assert summary[r.request].rows > 0 or r.request == "5-4"
    top = spark.read.json(f"{dest}/q_5-2_response.json")
    assert [r.rating for r in top.select("rating").distinct().collect()] == [1] and top.count() == 20
    assert spark.read.json(f"{dest}/q_4-2_response.json").first().median >= 1


def test_client_fact_joins_back_to_every_key(spark, tmp_path):
    root = sf_dir("odd")
    dest = str(tmp_path / "clients")
    kennel.kennel_client_dimension(spark, root, dest)
    fact, dim = spark.read.parquet(f"{dest}/ledger"), spark.read.parquet(f"{dest}/client")
    keyed = kennel.client_keys(spark.read.parquet(f"{root}/kennel_ledger.parquet")).select(
        "ledger_line", *kennel.CLIENT_KEY)
    back = fact.join(dim.select("client_id", *kennel.CLIENT_KEY), "client_id", "left").select(
        "ledger_line", *kennel.CLIENT_KEY)
    has = F.col("last_key").isNotNull() | F.col("first_key").isNotNull() | F.col("phone_key").isNotNull()
    assert sorted(back.collect()) == sorted(keyed.where(has).unionByName(
        keyed.where(~has).select("ledger_line", *[F.lit(None).cast("string").alias(c) for c in kennel.CLIENT_KEY])).collect())
    assert dim.count() == dim.select("client_id").distinct().count()


def test_facet_report_responses_equal_the_jobs(spark, tmp_path):
    dest = str(tmp_path / "facets")
    root = sf_dir("0.01")
    reviews.review_facet_report(spark, root, dest, parallel=3).collect()
    for name, job in (("2-6", reviews.department_terms), ("4-3", reviews.class_rating_stats),
                      ("4-1", lambda *where: reviews.age_histogram(*where, 20))):
        want = job(spark, root)
        got = spark.read.schema(want.schema).json(f"{dest}/q_{name}_response.json")
        assert sorted(got.collect()) == sorted(want.collect()), name


def test_archive_of_one_day_and_of_one_load(spark, tmp_path):
    archive = str(tmp_path / "logs")
    # Log lines made up for this test; the last one of each file is late.
    line = lambda day, text: f"INFO:app: [2026-03-{day:02d} 10:00:00] {text}"
    first = [("app-1.log", i + 1, x) for i, x in enumerate([line(1, "a"), line(2, "b"), "", line(1, "late")])]
    second = [("app-2.log", i + 1, x) for i, x in enumerate([line(3, "c"), line(2, "late")])]
    for load, rows in (("one", first), ("two", second), ("one", first)):
        landed.archive_logs(spark.createDataFrame(rows, "file_name string, line_no long, line string"), archive, load)
    stored = landed.read_archive(spark, archive)
    assert sorted(map(tuple, stored.select("file_name", "line_no", "line").collect())) == first + second
    one_day = stored.where("day = date'2026-03-02'")
    assert sorted(r.line for r in one_day.collect()) == [line(2, "b"), line(2, "late")]
    plan = one_day._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(day" in plan.toString()
    assert {path.split("day=")[1][:10] for path in one_day.inputFiles()} >= {"2026-03-02"}
    scan = plan.collectLeaves().head()
    assert scan.selectedPartitions().filePartitionIterator().size() == 2  # the folders of both loads


def test_register_numbers_run_on_and_stored_rows_stay(spark, tmp_path):
    register = str(tmp_path / "register")
    ledger = spark.read.parquet(f"{sf_dir('odd')}/kennel_ledger.parquet")
    kennel.fill_register(ledger, register)
    stored = {name: os.path.getmtime(os.path.join(register, name)) for name in os.listdir(register) if name.endswith(".parquet")}
    n = ledger.count()
    append_rows(ledger.limit(3).select("ledger_line", "dog_name"), register, spark.read.parquet(register).schema, serial="dog_id", order=["ledger_line"])
    assert sorted(r.dog_id for r in spark.read.parquet(register).collect()) == list(range(1, n + 4))
    assert all(os.path.getmtime(os.path.join(register, name)) == at for name, at in stored.items())
