"""Integrity checks and cascades on invented rows."""

from pyspark.sql import functions as F

from tessera.operators import integrity


def test_check_key_counts_repeats_and_null_parts(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (2, None)], "a long, b int")
    got = {(r.a, r.b, r.copies) for r in integrity.check_key(df, ["a", "b"]).collect()}
    assert got == {(1, 1, 2), (None, 3, 1), (2, None, 1)}


def test_orphans_skip_null_references(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "pid long")
    got = sorted(r.pid for r in integrity.orphans(child, parent, {"pid": "id"}).collect())
    assert got == [3, 3]


def test_delete_cascade_leaves_no_orphans(spark):
    parent = spark.createDataFrame([(1, 9), (2, 1), (3, 9)], "id long, gen int")
    kids = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, "z"), (None, "w")], "id long, v string")
    kept, children = integrity.delete_cascade(parent, F.col("gen") == 9, "id", {"kids": kids})
    assert [r.id for r in kept.collect()] == [2]
    left = sorted((r.id, r.v) for r in children["kids"].collect() if r.id is not None)
    assert left == [(2, "y")]
    assert children["kids"].where(F.col("id").isNull()).count() == 1
    assert integrity.orphans(children["kids"], kept, {"id": "id"}).count() == 0


def test_check_rows_one_row_per_broken_rule(spark):
    # E-mail addresses made up for this test, one with a doubled @.
    df = spark.createDataFrame([(1, None, "a@@b"), (2, 5, "ok@x")], "id long, price int, email string")
    rules = {"price_missing": F.col("price").isNull(), "email_invalid": F.col("email").contains("@@")}
    got = sorted(tuple(r) for r in integrity.check_rows(df, ["id"], rules).collect())
    assert got == [(1, "email_invalid"), (1, "price_missing")]


def test_ledger_rules_on_edge_rows(spark):
    import datetime as dt

    from tessera.plans import kennel
    # Ledger rows made up for this test.
    rows = [
        (1, " Oui", None, dt.date(2020, 1, 1), "Jan 5, 2019", None, "a@b@c"),
        (2, "non", 5, dt.date(2020, 1, 1), "2021-01-01", 10.0, "  "),
        (3, "maybe", None, None, "2019-01-01", 1.0, None),
        (4, "Y", 7, dt.date(2020, 5, 1), "may 01, 2020", 2.0, "ok@example.test"),
        (5, "0", None, dt.date(2020, 5, 2), "2020-05-01", 3.0, "x@@y"),
    ]
    df = spark.createDataFrame(rows, "ledger_line long, tattooed string, tattoo_no int, born date, "
                                     "sold_on string, price double, email string")
    from tessera.operators import integrity
    got = sorted(tuple(r) for r in integrity.check_rows(df, ["ledger_line"], kennel.ledger_rules(df)).collect())
    assert got == [(1, "email_invalid"), (1, "price_missing"), (1, "sold_before_born"), (1, "tattoo_mismatch"),
                   (2, "tattoo_mismatch"), (5, "email_invalid"), (5, "sold_before_born")]
