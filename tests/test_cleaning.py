"""Cleaning expressions and normalization jobs on invented rows."""

import unicodedata

from pyspark.sql import functions as F

from tessera.functions.dates import parse_date
from tessera.functions.strings import blank_to_null, canonical_label, recode
from tessera.operators.cleaning import extract_dimension, split_column
from tessera.operators.keys import assign_keys
from tessera.plans import kennel


def test_recode_folds_case_space_and_unicode_form(spark):
    decomposed = unicodedata.normalize("NFD", " MÂLE ")
    df = spark.createDataFrame([(decomposed,), ("Femelle",), ("x",), ("",), (None,)], "s string")
    got = [r.v for r in df.select(recode("s", kennel.SEX_FLAGS).alias("v")).collect()]
    assert got == [True, False, None, None, None]


def test_canonical_label_distance_ties_and_aliases(spark):
    df = spark.createDataFrame([("Hsky",), (" labrador\t",), ("Lab",), ("Alsatian",), ("Chihuahua",),
                                ("Setr",), (None,)], "b string")
    got = [r.v for r in df.select(kennel.canonical_breed("b").alias("v")).collect()]
    assert got == ["Husky", "Labrador", "Labrador", "Shepherd", None, "Setter", None]
    # Characters, not bytes: one accented letter is one edit.
    d = spark.createDataFrame([("Bœxer",)], "b string").select(
        canonical_label("b", ["Boxer"], None, 1).alias("v")).first().v
    assert d == "Boxer"


def test_blank_and_dates(spark):
    df = spark.createDataFrame([(" \t",), (" x ",), (" Aug 5, 2023",), ("2023-02-30",), ("sep 09, 2021",)], "s string")
    got = df.select(blank_to_null("s").alias("b"), parse_date("s").alias("d")).collect()
    assert [r.b for r in got] == [None, "x", "Aug 5, 2023", "2023-02-30", "sep 09, 2021"]
    assert [str(r.d) if r.d else None for r in got] == [None, None, "2023-08-05", None, "2021-09-09"]


def test_split_column_counts_parts(spark):
    df = spark.createDataFrame([("1 Rue A, 01234, Ville, France ",), ("2 Rue B, Ville, France",), (None,)], "a string")
    got = split_column(df, "a", ",", ["street", "postcode", "city", "country"]).collect()
    assert (got[0].postcode, got[0].country, got[0].parts, got[0].ok) == ("01234", "France", 4, True)
    assert (got[1].street, got[1].parts, got[1].ok) == (None, 3, False)
    assert (got[2].parts, got[2].ok) == (None, None)


def test_assign_keys_consecutive_across_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("x")).repartition(7)
    keyed = assign_keys(df, ["x"], "seq")
    rows = keyed.collect()
    assert sorted(r.seq for r in rows) == list(range(1, 5001))
    assert all(r.seq == r.x + 1 for r in rows)


def test_extract_dimension_null_safe(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, None, None), (4, "b", "x")],
                               "id long, k1 string, k2 string")
    fact, dim = extract_dimension(df, ["k1", "k2"], "dim_id")
    assert sorted(tuple(r) for r in dim.collect()) == [("a", None, 1), ("b", "x", 2)]
    assert sorted(tuple(r) for r in fact.collect()) == [(1, 1), (2, 1), (3, None), (4, 2)]


def test_cleanup_migration_restores_client_keys(spark, tmp_path):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ledger = spark.read.parquet(f"{root}/kennel_ledger.parquet")
    dest = str(tmp_path / "kennel")
    dogs = kennel.kennel_cleanup_migration(spark, root, dest)
    clients, breeds = spark.read.parquet(f"{dest}/client"), spark.read.parquet(f"{dest}/breed")
    assert dogs.count() == ledger.count()
    assert dogs.join(clients, "client_id", "left_anti").where(F.col("client_id").isNotNull()).count() == 0
    assert dogs.join(breeds, "breed_id", "left_anti").where(F.col("breed_id").isNotNull()).count() == 0
    ids = [r.client_id for r in clients.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


from hypothesis import given, settings
from hypothesis import strategies as st

VALUES = st.one_of(st.none(), st.sampled_from(["a", "A", "", "b c", "é"]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(VALUES, VALUES), max_size=25))
def test_dimension_round_trip_property(spark, pairs):
    rows = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id long, k1 string, k2 string")
    fact, dim = extract_dimension(df, ["k1", "k2"], "dim_id")
    back = fact.join(dim, "dim_id", "left").select("id", "k1", "k2")
    assert sorted(back.collect()) == sorted(df.collect())
    ids = sorted(r.dim_id for r in dim.collect())
    assert ids == list(range(1, len(ids) + 1))
