"""Plan shapes that keep a hot key from landing whole in one task."""

from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.plans import kennel
from tests.conftest import sf_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_label_counts_aggregate_per_key_before_the_join(spark):
    # Made-up bridge where one key holds a third of the links.
    bridge = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"))
    dim = spark.range(0, 50).select(F.col("id").alias("k"), F.concat(F.lit("n"), F.col("id")).alias("label"))
    out = relational.count_by_label(bridge, dim, "k", "label")
    plan = _plan(out)
    assert "partial_count" in plan and "HashAggregate(keys=[k#" in plan
    got = {r.label: r["count"] for r in out.collect()}
    want = {}
    for i in range(3000):
        k = 0 if i % 3 == 0 else i % 50
        want[f"n{k}"] = want.get(f"n{k}", 0) + 1
    assert got == want


def test_rows_without_a_client_skip_the_join(spark):
    ledger = spark.read.parquet(f"{sf_dir('0.01')}/kennel_ledger.parquet")
    fact, _ = kennel.client_dimension(ledger)
    assert "Union" in _plan(fact)
    assert fact.count() == ledger.count()
