"""Approximate jobs stay within their stated error of the exact answers."""

import duckdb

from tessera.plans import reviews
from tests.conftest import sf_dir


def test_cardinality_estimates_within_5_percent(spark):
    root = sf_dir("0.01")
    got = {r.column_name: r.estimate for r in reviews.review_cardinality_approx(spark, root).collect()}
    con = duckdb.connect()
    for c in reviews.APPROX_FIELDS:
        exact = con.execute(f"SELECT COUNT(DISTINCT {c}) FROM '{root}/garment_reviews.parquet'").fetchone()[0]
        assert abs(got[c] - exact) <= 0.05 * exact, (c, got[c], exact)


def test_age_percentiles_rank_error(spark):
    root = sf_dir("0.01")
    got = sorted((r.percent, r.value) for r in reviews.age_percentiles_approx(spark, root).collect())
    ages = [a for (a,) in duckdb.connect().execute(
        f"SELECT age FROM '{root}/garment_reviews.parquet' WHERE age IS NOT NULL").fetchall()]
    n = len(ages)
    assert [p for p, _ in got] == reviews.APPROX_PERCENTS
    values = [v for _, v in got]
    assert values == sorted(values)
    for p, v in got:
        assert v in set(ages)
        assert sum(a <= v for a in ages) >= (p / 100 - 0.01) * n
        assert sum(a >= v for a in ages) >= (1 - p / 100 - 0.01) * n
