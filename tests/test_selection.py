"""Exact percentiles against numpy, over values spread in awkward ways."""

import numpy as np
import pytest

from tessera.operators import selection

random = np.random.default_rng(1)
COLUMNS = {
    "wide": np.exp(random.normal(0, 60, 5000)),
    "mostly one value": np.r_[np.zeros(4000), random.normal(size=500), [5.0] * 500],
    "two": np.array([1.0, 2.0]),
    "one": np.array([-3.5]),
}


@pytest.mark.parametrize("accuracy", [50, 10_000])
@pytest.mark.parametrize("name", COLUMNS)
def test_percentiles_equal_numpy(spark, monkeypatch, name, accuracy):
    monkeypatch.setattr(selection, "ACCURACY", accuracy)  # the smaller one needs several rounds
    values = COLUMNS[name]
    rows = [(float(v),) for v in values] + [(None,), (float("nan"),), (float("inf"),)]
    percents = [0, 1, 5, 25, 50, 75, 99, 100]
    got = selection.exact_percentiles(spark.createDataFrame(rows, "v double").repartition(3), "v", percents).collect()
    assert [r.percent for r in got] == percents
    assert [r.value for r in got] == pytest.approx(np.percentile(values, percents).tolist(), rel=1e-12)


def test_no_values_give_nulls(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    assert [tuple(r) for r in selection.exact_percentiles(df, "v", [50]).collect()] == [(50, None)]
