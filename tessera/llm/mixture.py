"""Mixing overlapping sources to target sizes.

Documents that belong to the same sources are alike to the mix, so they are summed up by
this membership pattern.  A minimum-cost flow then routes words from patterns to source
quotas.  Every further use of a pattern's words costs more than the one before, so words
are repeated only where the quotas can't be met without.  Last, a seeded order of each
pattern's documents decides which of them are taken, and how often.

The driver solves the flow and holds one row for each pattern, not for documents.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.sources.steps import stored

#: Parts that a pattern's seeded order is summed up in.
PARTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shared_out(sizes: Mapping[Hashable, float], weights: Mapping[Hashable, float], total: float, most: float) -> dict[Hashable, float]:
    """``total`` dealt out by weight, none getting more than ``most`` times its size; what
    is left over by that goes to the others, by weight again."""
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), total
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = float(most * sizes[s] if full else unit * weights[s])
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def routed(sizes: Sequence[float], members: Sequence[Sequence[Hashable]], quotas: Mapping[Hashable, float], uses: int) -> list[dict[Hashable, float]]:
    """Words that each pattern gives to each of its sources at the least cost.

    Paths of growing cost are filled one by one.  The ``n``-th use of a pattern's words
    costs ``n - 1``; a path may take back words routed before and send them elsewhere.
    """
    flow = [dict.fromkeys(m, 0.0) for m in members]
    open_, tiny = dict(quotas), 1e-6
    for use in range(1, uses + 1):
        while True:
            # Breadth-first from patterns with words left at this cost to sources with quota left.
            given = [sum(f.values()) for f in flow]
            came = {("p", i): None for i, size in enumerate(sizes) if use * size - given[i] > tiny}
            queue, end = list(came), None
            for node in queue:
                kind, x = node
                if kind == "s" and open_.get(x, 0) > tiny:
                    end = node
                    break
                ahead = [("s", s) for s in members[x]] if kind == "p" else [("p", i) for i, f in enumerate(flow) if f.get(x, 0) > tiny]
                for n in ahead:
                    if n not in came:
                        came[n] = node
                        queue.append(n)
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            first = path[0][1]
            amount = min([open_[end[1]], use * sizes[first] - given[first], *(flow[b[1]][a[1]] for a, b in zip(path, path[1:]) if a[0] == "s")])
            for (kind, a), (_, b) in zip(path, path[1:]):
                if kind == "p":
                    flow[a][b] += amount
                else:
                    flow[b][a] -= amount
            open_[end[1]] -= amount
    return flow


def mixed(docs: DataFrame, members: Column, quotas: Mapping[str | None, float], uses: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words of ``text``) and ``copies``: how often the mix takes
    each row, from 0 to ``uses``.

    ``members`` is an array with the sources that a row belongs to (null is a source as
    well), and ``quotas`` has the words wanted of each.  Each pattern's words are met to
    within half a document.  Rows with equal content are taken alike, whatever order they
    are read in; null and empty texts have size 0 and are taken with what surrounds them.
    Columns of ``docs`` named ``size`` or ``copies`` give way; all others are kept.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), members.alias("pattern"), n_words(F.col("text")).alias("size"))
    rows = stored(rows.withColumn("place", F.xxhash64("doc_id", "version", F.lit(seed))).withColumn("part", F.pmod("place", F.lit(PARTS)).cast("int")), "mix-rows")
    parts = stored(rows.groupBy("pattern", "part").agg(F.sum("size").alias("part_size")), "mix-parts")
    patterns = parts.groupBy("pattern").agg(F.sum("part_size").alias("total")).collect()
    flow = routed([float(p.total) for p in patterns], [p.pattern for p in patterns], quotas, uses)
    schema = StructType([parts.schema["pattern"], StructField("given", DoubleType())])
    given = spark.createDataFrame([(p.pattern, sum(f.values())) for p, f in zip(patterns, flow)], schema)
    total = F.sum("part_size").over(Window.partitionBy("pattern"))
    earlier = F.sum("part_size").over(Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumns({"earlier": F.coalesce(earlier, F.lit(0)), "total": total}).join(given, "pattern")
    within = Window.partitionBy("pattern", "part").orderBy("place", "doc_id", "version").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("earlier") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    copies = sum((middle <= F.col("given") - i * F.col("total")).cast("int") for i in range(uses))
    taken = rows.join(parts, ["pattern", "part"]).withColumn("copies", copies)
    taken = taken.groupBy("doc_id", "version").agg(F.max("copies").alias("copies"), F.first("size").alias("size"))
    key = docs.select(F.struct(*(c for c in docs.columns if c not in ("size", "copies"))).alias("row"), F.xxhash64("text").alias("row_version"))
    return key.join(taken, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("row_version") == F.col("version"))).select("row.*", "copies", "size")


def source_quotas(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> tuple[dict[str | None, int], dict[str | None, float]]:
    """Size and target of each ``source``: weights repeat over the sources in the order of
    their code points, null last; targets add up to ``share`` of all words and are at most
    ``most`` times a source's size."""
    sizes = {r.source: r.size for r in docs.groupBy("source").agg(F.sum(n_words(F.col("text"))).alias("size")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    return sizes, shared_out(sizes, {s: weights[i % len(weights)] for i, s in enumerate(order)}, share * sum(sizes.values()), most)


def mix_report(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for the mix of all documents by source."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("source").cast("string"))
    sizes, targets = source_quotas(docs)
    schema = StructType([StructField("name", StringType()), StructField("source_size", DoubleType()), StructField("target", DoubleType())])
    table = docs.sparkSession.createDataFrame([(s, float(sizes[s]), targets[s]) for s in sizes], schema)
    rows = mixed(docs, F.array("source"), targets).drop("text")
    return rows.join(table, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", (F.col("size") * F.col("copies")).alias("taken"))
