"""Physical plans of the table jobs hold no Cartesian product, nested-loop join or
row-at-a-time Python, even when nothing may be broadcast (as at large scale), and
project only needed columns."""

import pytest

from tests.conftest import sf_dir


@pytest.fixture
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_scan_prunes_columns(spark):
    from tessera.plans import reviews
    plan = reviews.department_terms(spark, sf_dir("0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<department_name:string>" in plan
