"""Facet rules on invented rows, with properties checked by Hypothesis."""

import statistics

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import facets, relational

KEYS = st.one_of(st.none(), st.sampled_from(["", "a", "A", "b", " b", "c", "d", "é"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(KEYS, max_size=60), st.integers(min_value=1, max_value=4))
def test_terms_remainder_property(spark, keys, size):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = facets.terms(df, "k", size).collect()
    nonnull = [k for k in keys if k is not None]
    counts = {}
    for k in nonnull:
        counts[k] = counts.get(k, 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert [(r.key, r.doc_count) for r in rows] == ranked[:size]
    if rows:
        assert sum(r.doc_count for r in rows) + rows[0].other_count == len(nonnull)


def test_bucket_selector_runs_after_cut(spark):
    data = [("a", 5)] * 4 + [("b", 1)] * 3 + [("c", 5)] * 2 + [("d", 5)]
    df = spark.createDataFrame(data, "k string, r int")
    out = facets.terms(df, "k", 2, metrics={"avg": F.avg("r")}, keep=F.col("avg") >= 4).collect()
    assert [(r.key, r.doc_count, r.other_count) for r in out] == [("a", 4, 3)]


def test_histogram_fills_inner_gaps_and_floors_negatives(spark):
    df = spark.createDataFrame([(-1,), (3,), (35,), (None,), (39,)], "x int")
    out = [(r.key, r.doc_count) for r in facets.histogram(df, "x", 10).orderBy("key").collect()]
    assert out == [(-10.0, 1), (0.0, 1), (10.0, 0), (20.0, 0), (30.0, 2)]
    empty = spark.createDataFrame([(None,)], "x int")
    assert facets.histogram(empty, "x", 10).count() == 0


def test_nested_terms_parent_counts_include_null_children(spark):
    data = [("p", "x"), ("p", None), ("p", "y"), ("p", "x"), ("q", None), (None, "x")]
    df = spark.createDataFrame(data, "p string, c string")
    out = {(r.parent, r.key): (r.parent_count, r.doc_count, r.other_count)
           for r in facets.nested_terms(df, "p", "c", (10, 1)).collect()}
    assert out == {("p", "x"): (4, 2, 1)}


def test_exact_percentiles_interpolate(spark):
    vals = [1, 2, 2, 9, None]
    df = spark.createDataFrame([(v,) for v in vals], "x int")
    got = {r.percent: r.value for r in facets.percentiles(df, {"x": [25, 50, 75]}).collect()}
    assert got == {25: 1.75, 50: 2.0, 75: 3.75}
    assert got[50] == statistics.median([1, 2, 2, 9])


def test_extended_stats_small_counts(spark):
    one = facets.extended_stats(spark.createDataFrame([(4,)], "x int"), "x").first()
    assert (one["count"], one["avg"], one["variance"], one["variance_sampling"]) == (1, 4.0, 0.0, None)
    none = facets.extended_stats(spark.createDataFrame([(None,)], "x int"), "x").first()
    assert none["count"] == 0 and none["avg"] is None


def test_group_avg_edges(spark):
    # Generation 1 mean 20; generation 2 mean 50; cumulative mean up to 2 is 35.
    rows = [(1, 1, 10), (2, 1, 20), (3, 1, 30), (4, 2, 40), (5, 2, 60), (6, 2, 30), (7, None, 99)]
    df = spark.createDataFrame(rows, "id long, g int, v int")
    above = sorted(r.id for r in relational.above_group_avg(df, "g", "v").collect())
    assert above == [3, 5]
    labels = {r.id: r.label for r in relational.label_vs_avg(df, "g", "v").collect()}
    assert labels == {1: "low", 2: "high", 3: "high", 4: None, 5: "high", 6: "low", 7: None}


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") % 37).cast("string").alias("k"))
    a = facets.terms(df.repartition(1), "k", 5).collect()
    b = facets.terms(df.repartition(13), "k", 5).collect()
    assert a == b


def test_ranked_operators_do_not_depend_on_partitioning(spark):
    from tessera.operators import text
    base = spark.range(0, 4000).select(
        (F.col("id") % 7).cast("string").alias("p"), (F.col("id") % 23).cast("string").alias("c"),
        (F.col("id") % 90).alias("age"),
        F.concat_ws(" ", F.lit("dress"), (F.col("id") % 13).cast("string"), F.lit("fits")).alias("t"),
        (F.col("id") % 5).alias("rating"), F.col("id").alias("doc"))

    def runs(fn):
        return [sorted(map(tuple, fn(base.repartition(n)).collect())) for n in (1, 5, 17)]

    for fn in (lambda d: facets.nested_terms(d, "p", "c", (3, 4)),
               lambda d: facets.histogram_terms(d, "age", 10, "c", 2),
               lambda d: text.top_terms(d, "doc", "t", "rating", 3)):
        a, b, c = runs(fn)
        assert a == b == c and a


def test_rating_statistics_golden(spark):
    # A rating column rebuilt from published totals: rows per rating 1..5.
    freq = {1: 842, 2: 1565, 3: 2871, 4: 5077, 5: 13131}
    df = spark.createDataFrame([(r,) for r, n in freq.items() for _ in range(n)], "rating int")
    s = facets.extended_stats(df, "rating").first()
    assert s["count"] == 23486
    assert abs(s["avg"] - 4.196031678447) < 1e-9
    assert abs(s["variance_population"] - 1.232115735009) < 1e-9
    assert abs(s["variance_sampling"] - 1.232168198954) < 1e-9
    assert abs(s["lower"] - 1.976017502808) < 1e-9 and abs(s["upper"] - 6.416045854086) < 1e-9
    median = facets.percentiles(df, {"rating": [50]}).first().value
    assert median == 5.0


def test_histogram_grid_spans_blocks(spark):
    vals = [(-5000,), (3,), (9000,), (9000,)]
    out = facets.histogram(spark.createDataFrame(vals, "x int"), "x", 1).orderBy("key").collect()
    assert len(out) == 14001 and out[0].key == -5000.0 and out[-1].key == 9000.0
    assert sum(r.doc_count for r in out) == 4 and [r.key for r in out] == [float(k) for k in range(-5000, 9001)]


def test_histogram_lists_every_bucket_of_a_wide_range(spark):
    wide = spark.createDataFrame([(-3,), (20_000_000,)], "x long")
    assert facets.histogram(wide, "x", 1).count() == 20_000_004


def test_sketched_cardinality_counts_empty_strings_and_rejects_impossible_errors(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "x string")
    assert facets.cardinality(df, ["x"], rsd=0.05).first().distinct_values == 3
    with pytest.raises(ValueError):
        facets.cardinality(df, ["x"], rsd=0.0001)


def test_array_top_k_do_not_depend_on_partitioning(spark):
    from tessera.functions.arrays import element
    from tessera.operators import arrays
    base = spark.range(0, 3000).select(F.array(
        (F.col("id") % 11).cast("string"), F.lit(""), (F.col("id") % 5).cast("string")).alias("a"))

    def runs(fn):
        return [fn(base.repartition(n)).collect() for n in (1, 7, 19)]

    for fn in (lambda d: arrays.position_frequency(d, "a", 6, "v"),
               lambda d: arrays.top_groups(d, element("a", 0), 4, "first")):
        a, b, c = runs(fn)
        assert a == b == c and a
