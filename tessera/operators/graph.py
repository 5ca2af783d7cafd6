"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.steps import Versions, stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node (only larger or only smaller ones) to the
    smallest node among the neighbours and the node itself."""
    near = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        near = near.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    moved = near.where("b > a") if larger_only else near
    linked = moved.join(least, F.col("a") == F.col("node"))
    pairs = linked.select(F.col("b").alias("x"), F.col("least").alias("y"))
    if not larger_only:
        pairs = pairs.union(least.select(F.col("node").alias("x"), F.col("least").alias("y")))
    return pairs.where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns ``node`` and ``component``,
    the smallest node reachable from it.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; nulls, loops and repeats
    are ignored.  Neighbours are moved to the smallest node near them, first the larger
    ones and then the smaller ones, until every component is a star; a few rounds do for
    any size, and a node with very many edges is aggregated before it is joined.
    """
    table = Versions("edges")
    edges = table.next(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        edges = table.next(_to_smallest(_to_smallest(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def linked_rows(df: DataFrame, id_column: str, values: dict[str, Column]) -> DataFrame:
    """``id, group`` of the rows that have a value in any of ``values``: rows with an equal
    value in the same one are linked, and ``group`` is the smallest id that links lead to.

    NULL and ``''`` link nothing.  Each value's rows are linked to the first of them, so a
    value that very many rows share makes no more links than it has rows.
    """
    pairs = df.select(F.col(id_column).alias("id"), F.explode(F.array(*[
        F.when(value != "", F.struct(F.lit(name).alias("kind"), value.alias("value"))) for name, value in values.items()])).alias("shared"))
    pairs = stored(pairs.where("shared is not null"), "shared-values")
    first = pairs.groupBy("shared").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    groups = components(pairs.join(first, "shared").select(F.col("id").alias("a"), F.col("first").alias("b")))
    return (pairs.select("id").distinct().join(groups, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("component", "id").alias("group")))
