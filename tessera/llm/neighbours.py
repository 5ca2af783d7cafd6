"""Approximate nearest neighbours on sharded, robustly pruned directed graphs.

Vectors are dealt to shards of a bounded size.  In each shard, points join the graph in
growing batches: a beam search from a central point proposes neighbours for a new point,
and pruning keeps an edge only if no kept neighbour is much nearer to its end, so that
edges lead in different directions.  A query walks the graph of every shard with a beam and
the best of all shards are merged.  Returned similarities are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.steps import stored

#: Vectors in a shard and queries searched together, at most (in the mean, for shards).
SHARD, QUERIES = 4096, 8192
#: Edges of a point, and how much nearer than the point itself a kept neighbour must be to
#: a candidate to replace its edge.
EDGES, RELAXED = 32, 1.2


def beam_search(vectors: np.ndarray, edges: np.ndarray, entry: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` nearest points (-1: none) that a greedy walk finds for each query;
    all queries take each step together."""
    n, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, -1] = True
    beam = np.full((n, width), -1)
    near = np.full((n, width), -np.inf, np.float32)
    done = np.ones((n, width), bool)
    first = entry[:width]
    beam[:, :len(first)], near[:, :len(first)], done[:, :len(first)] = first, queries @ vectors[first].T, False
    seen[:, first] = True
    while len(rows):
        at = np.where(done[rows], -np.inf, near[rows]).argmax(1)
        open_ = ~done[rows, at]
        rows, at = rows[open_], at[open_]
        if not len(rows):
            break
        done[rows, at] = True
        new = edges[beam[rows, at]]
        fresh = ~seen[rows[:, None], new]
        seen[rows[:, None], new] = True
        score = np.where(fresh, np.einsum("rd,red->re", queries[rows], vectors[new]), -np.inf).astype(np.float32)
        ids, all_near = np.concatenate([beam[rows], new], 1), np.concatenate([near[rows], score], 1)
        best = np.argpartition(-all_near, width - 1, 1)[:, :width]
        near[rows] = np.take_along_axis(all_near, best, 1)
        beam[rows] = np.where(np.isfinite(near[rows]), np.take_along_axis(ids, best, 1), -1)
        finished = np.concatenate([done[rows], ~fresh], 1)
        done[rows] = np.take_along_axis(finished, best, 1) | (beam[rows] < 0)
    return beam


def pruned(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most ``EDGES`` of each point's candidates (-1: none): the nearest one again and
    again, without those that lie much nearer to it than to the point."""
    candidates = np.where(candidates == points[:, None], -1, candidates)
    ordered = np.sort(candidates, 1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    place = vectors[ordered]
    distance = np.where(ordered >= 0, 2 - 2 * np.einsum("pd,pcd->pc", vectors[points], place), np.inf)
    left, rows, kept = distance.copy(), np.arange(len(points)), np.full((len(points), EDGES), -1)
    for i in range(EDGES):
        best = left.argmin(1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        kept[some, i] = ordered[rows, best][some]
        between = 2 - 2 * np.einsum("pd,pcd->pc", place[rows, best], place)
        left[RELAXED ** 2 * between <= distance] = np.inf
        left[rows, best] = np.inf
    return kept


def built_graph(vectors: np.ndarray, width: int = 96) -> tuple[np.ndarray, np.ndarray]:
    """Edges of every point (-1: none) and the points where searches begin."""
    n, random = len(vectors), np.random.default_rng(5)
    edges = np.full((n + 1, EDGES), -1)
    order = random.permutation(n)
    entry = np.array([(vectors @ vectors.mean(0)).argmax()])
    order = np.r_[entry, order[order != entry[0]]]
    at = 1
    while at < n:
        new = order[at:at + max(1, min(at, 512))]
        found = beam_search(vectors, edges, entry, vectors[new], width) if at > width else np.tile(order[:at], (len(new), 1))
        mates = new[np.argsort(-(vectors[new] @ vectors[new].T), 1)[:, :EDGES]]
        edges[new] = pruned(vectors, new, np.concatenate([found, mates], 1))
        start, end = np.repeat(new, EDGES), edges[new].ravel()
        start, end = start[end >= 0], end[end >= 0]
        by_end = np.argsort(end, kind="stable")
        ends, first, count = np.unique(end[by_end], return_index=True, return_counts=True)
        back = np.full((len(ends), count.max()), -1)
        back[np.repeat(np.arange(len(ends)), count), np.arange(len(end)) - np.repeat(first, count)] = start[by_end]
        for part in np.array_split(np.arange(len(ends)), 1 + len(ends) * back.shape[1] // 200_000):
            edges[ends[part]] = pruned(vectors, ends[part], np.concatenate([edges[ends[part]], back[part]], 1))
        at += len(new)
    return edges, entry


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """``id, vector`` (doubles): one row for each id, without null, zero or non-finite
    vectors or ones of another length than most."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, width: int = 160, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k`` rows of
    ``vectors`` with the largest cosine that the search finds, its own id excepted, or all
    if there are fewer.  Ties go to the smaller id.

    Null, zero and non-finite vectors and rows without an id take no part; of rows with one
    id the smallest vector counts.  ``width`` is the beam: wider ones find more and take
    longer.
    """
    points = stored(usable(vectors, id_column, column), "vectors")
    asked = usable(queries, id_column, column)
    # Equal vectors are one point; only their first ids can be in a result.
    equal = Window.partitionBy("vector").orderBy("id")
    points = points.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    points = stored(points.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("copies")), "points")
    shards = max(1, -(-points.count() // SHARD))
    blocks = max(1, -(-asked.count() // QUERIES))
    points = points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def matrix(column) -> np.ndarray:
        column = column.combine_chunks()
        return column.flatten().to_numpy().reshape(len(column), -1)

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        edges, entry = built_graph(unit(matrix(table.column("vector"))))
        edges[-1] = entry[0]
        return pa.table({"shard": table.column("shard"), "id": table.column("id"), "copies": table.column("copies"), "vector": table.column("vector"),
                         "edges": pa.array(list(edges[:-1].astype(np.int32))), "entry": np.arange(len(table)) == entry[0]})

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table({"query_id": pa.array([], pa.int64()), "copies": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        shard = shard.sort_by("id")
        ids, own, exact, asked = (shard.column("id").to_numpy(), block.column("id").to_numpy(), matrix(shard.column("vector")), matrix(block.column("vector")))
        edges = np.concatenate([matrix(shard.column("edges")), np.full((1, EDGES), -1)])
        entry, out = np.flatnonzero(shard.column("entry").to_numpy()), []
        size, points = np.sqrt((exact * exact).sum(1)), unit(exact)
        for part in np.array_split(np.arange(len(own)), 1 + len(own) // 512):
            found = beam_search(points, edges, entry, unit(asked[part]), min(width, len(ids)))
            rows, at = np.nonzero(found >= 0)
            query, point = part[rows], found[rows, at]
            score = (asked[query] * exact[point]).sum(1) / (np.sqrt((asked[query] ** 2).sum(1)) * size[point])
            order = np.lexsort((ids[point], -score, query))
            query, point, score = query[order], point[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            keep = place <= k
            out.append(pa.table({"query_id": own[query[keep]], "copies": shard.column("copies").take(pa.array(point[keep])), "score": score[keep]}))
        return pa.concat_tables(out)

    graph = stored(points.groupBy("shard").applyInArrow(build, "shard int, id long, copies array<long>, vector array<double>, edges array<int>, entry boolean"), "graph")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    found = (graph.withColumn("block", every(blocks)).groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, copies array<long>, score double")
             .select("query_id", "score", F.explode("copies").alias("vec_id")).where("vec_id <> query_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
