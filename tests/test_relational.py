"""Relational operators on rows made up for this test."""

from tessera.operators import relational


def test_nth_related_orders_by_id_and_keeps_duplicates(spark):
    entity = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    links = spark.createDataFrame([(1, 9, "nine"), (1, 4, "four"), (2, 7, "seven"), (2, 7, "seven")],
                                  "id long, other int, label string")
    got = {r.id: (r.first, r.second) for r in relational.nth_related(
        entity, links, "id", ["other"], "label", ["first", "second"]).collect()}
    assert got == {1: ("four", "nine"), 2: ("seven", "seven"), 3: (None, None)}


def test_counts_and_means_per_link(spark):
    bridge = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (3, 20), (4, 99)], "e long, k int")
    dim = spark.createDataFrame([(10, "x"), (20, "y")], "k int, label string")
    counts = {r.label: r.n for r in relational.count_by_label(bridge, dim, "k", "label", "n").collect()}
    assert counts == {"x": 3, "y": 1}
    entity = spark.createDataFrame([(1, 100), (2, 40), (3, 7), (4, 1)], "e long, v int")
    means = {r.label: r.avg for r in relational.mean_by_label(entity, bridge, dim, "e", "k", "label", "v").collect()}
    assert means == {"x": 80.0, "y": 7.0}
