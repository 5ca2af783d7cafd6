"""Faceted aggregations: top terms with remainders, nested terms, histograms, statistics.

Bucket rules shared by every terms operator:

* a NULL key forms no bucket; ``''`` is a key like any other; keys compare exactly;
* buckets rank by ``doc_count`` descending, then key ascending in binary order;
* ``other_count`` is the summed ``doc_count`` of the buckets cut off (0 if none), taken
  before any bucket selector runs.

Everything is aggregated first (partial, map-side aggregation), so hot keys never meet
in one task; top-k cuts use ``orderBy().limit()`` or a ``row_number`` filter, which Spark
runs as ``TakeOrderedAndProject`` and ``WindowGroupLimit``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.common import col_of

_TOTAL_FLAG = "__total_row"


def _with_remainder(top: DataFrame, total: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach ``other_count`` = group total minus the kept ``doc_count``s.

    ``total`` holds one row per ``by`` group with column ``_total``; ``top`` holds the
    kept buckets, at most a handful per group.  The two are unioned and a window per
    group (over at most ``size + 1`` rows) spreads the total: no join, and each input
    is consumed once.
    """
    t = total.withColumnRenamed("_total", "doc_count").withColumn(_TOTAL_FLAG, F.lit(True))
    u = top.withColumn(_TOTAL_FLAG, F.lit(False)).unionByName(t, allowMissingColumns=True)
    w = Window.partitionBy(*[F.col(b) for b in by]) if by else Window.partitionBy(F.lit(0))
    tot = F.max(F.when(F.col(_TOTAL_FLAG), F.col("doc_count"))).over(w)
    kept = F.sum(F.when(~F.col(_TOTAL_FLAG), F.col("doc_count"))).over(w)
    out = u.withColumn("other_count", F.coalesce(tot - kept, F.lit(0)).cast("bigint"))
    return out.where(~F.col(_TOTAL_FLAG)).drop(_TOTAL_FLAG)


def terms(df: DataFrame, key, size: int = 10, metrics: Mapping[str, Column] | None = None,
          keep: Column | None = None, key_name: str = "key") -> DataFrame:
    """The ``size`` most frequent values of ``key``.

    Returns ``key, doc_count, <metrics...>, other_count``.  ``metrics`` are aggregate
    expressions computed per bucket.  ``keep`` is a bucket selector over the bucket's
    columns, applied after the top-``size`` cut: a rejected bucket is not replaced and
    ``other_count`` ignores it.
    """
    metrics = dict(metrics or {})
    k = col_of(key)
    buckets = (df.where(k.isNotNull())
               .groupBy(k.alias(key_name))
               .agg(F.count(F.lit(1)).alias("doc_count"),
                    *[e.alias(n) for n, e in metrics.items()]))
    top = buckets.orderBy(F.desc("doc_count"), F.asc(key_name)).limit(size)
    total = buckets.agg(F.sum("doc_count").alias("_total"))
    out = _with_remainder(top, total)
    if keep is not None:
        out = out.where(keep)
    return out.select(key_name, "doc_count", *metrics.keys(), "other_count")


def nested_terms(df: DataFrame, outer, inner, sizes: tuple[int, int] = (10, 10),
                 parent_name: str = "parent", key_name: str = "key") -> DataFrame:
    """Top ``inner`` values inside each of the top ``outer`` values.

    Returns ``parent, parent_count, key, doc_count, other_count`` with one row per kept
    (parent, child).  ``parent_count`` counts all the parent's rows, including rows with a
    NULL child; ``other_count`` is the per-parent remainder of the child cut.
    """
    p_size, c_size = sizes
    pairs = (df.where(col_of(outer).isNotNull())
             .groupBy(col_of(outer).alias(parent_name), col_of(inner).alias(key_name))
             .agg(F.count(F.lit(1)).alias("doc_count")))
    parents = pairs.groupBy(parent_name).agg(F.sum("doc_count").alias("parent_count"))
    top_parents = parents.orderBy(F.desc("parent_count"), F.asc(parent_name)).limit(p_size)
    # At most p_size parents: a bounded broadcast.
    kept_pairs = pairs.join(F.broadcast(top_parents), parent_name, "inner")
    return _top_children(kept_pairs, parent_name, key_name, c_size)


def _top_children(pairs: DataFrame, parent: str, key: str, size: int) -> DataFrame:
    """Rank children per parent and attach per-parent remainders.

    ``pairs`` has ``parent, parent_count, key, doc_count`` (``key`` may be NULL).
    """
    children = pairs.where(F.col(key).isNotNull())
    w = Window.partitionBy(parent).orderBy(F.desc("doc_count"), F.asc(key))
    top = (children.withColumn("_rn", F.row_number().over(w))
           .where(F.col("_rn") <= size).drop("_rn"))
    totals = children.groupBy(parent).agg(F.sum("doc_count").alias("_total"))
    out = _with_remainder(top, totals, by=[parent])
    return out.select(parent, "parent_count", key, "doc_count", "other_count")


def histogram_index(c, interval: float) -> Column:
    """Bucket number of a value, ``floor(x / interval)``; negative values floor down."""
    return F.floor(col_of(c) / F.lit(interval)).cast("bigint")


def histogram(df: DataFrame, c, interval: float, min_count: int = 0) -> DataFrame:
    """Fixed-width buckets ``[key, key + interval)``, keyed by their lower bound as a double.

    NULLs are skipped.  With ``min_count = 0`` the empty buckets between the lowest and
    the highest occupied bucket are listed with ``doc_count`` 0, however many they are.
    """
    idx = histogram_index(c, interval)
    counts = (df.where(col_of(c).isNotNull()).groupBy(idx.alias("_b"))
              .agg(F.count(F.lit(1)).alias("doc_count")))
    if min_count > 0:
        out = counts.where(F.col("doc_count") >= min_count)
    else:
        out = _bucket_grid(counts.agg(F.min("_b").alias("lo"), F.max("_b").alias("hi"))).join(counts, "_b", "left").withColumn(
            "doc_count", F.coalesce("doc_count", F.lit(0)).cast("bigint"))
    return out.select((F.col("_b") * F.lit(interval)).cast("double").alias("key"),
                      "doc_count")


_GRID_BLOCK = 4096


def _bucket_grid(bounds: DataFrame) -> DataFrame:
    """Every bucket number from ``lo`` to ``hi`` (one-row ``bounds``), as ``_b``.

    The range is divided into blocks, and these into blocks of ``_GRID_BLOCK`` buckets;
    each level is spread over the partitions before it expands its own part, so neither a
    task nor an array grows with the range.
    """
    block = lambda c, size: F.floor(F.col(c) / size).cast("bigint")
    wide = bounds.select("lo", "hi", F.explode(F.sequence(
        block("lo", _GRID_BLOCK ** 2), block("hi", _GRID_BLOCK ** 2))).alias("_wide")).repartition("_wide")
    spread = wide.select("lo", "hi", F.explode(F.sequence(
        F.greatest(block("lo", _GRID_BLOCK), F.col("_wide") * _GRID_BLOCK),
        F.least(block("hi", _GRID_BLOCK), F.col("_wide") * _GRID_BLOCK + (_GRID_BLOCK - 1)))).alias("_blk"))
    spread = spread.repartition("_blk")
    start = F.greatest(F.col("lo"), F.col("_blk") * _GRID_BLOCK)
    stop = F.least(F.col("hi"), F.col("_blk") * _GRID_BLOCK + (_GRID_BLOCK - 1))
    return spread.select(F.explode(F.sequence(start, stop)).alias("_b"))


def histogram_terms(df: DataFrame, c, interval: float, inner, size: int = 10,
                    key_name: str = "key", inner_name: str = "term") -> DataFrame:
    """Top ``inner`` values inside every occupied histogram bucket.

    Returns ``key, bucket_count, <inner_name>, doc_count, other_count``.
    """
    pairs = (df.where(col_of(c).isNotNull())
             .groupBy(histogram_index(c, interval).alias("_b"), col_of(inner).alias(inner_name))
             .agg(F.count(F.lit(1)).alias("doc_count")))
    buckets = pairs.groupBy("_b").agg(F.sum("doc_count").alias("parent_count"))
    ranked = _top_children(pairs.join(buckets, "_b"), "_b", inner_name, size)
    return ranked.select((F.col("_b") * F.lit(interval)).cast("double").alias(key_name),
                         F.col("parent_count").alias("bucket_count"), inner_name,
                         "doc_count", "other_count")


def extended_stats(df: DataFrame, c, sigma: float = 2.0) -> DataFrame:
    """Count, extremes, mean, sum, sum of squares, variances, deviations and bounds.

    Unqualified variance and deviation are the population ones; the bounds are the mean
    plus or minus ``sigma`` deviations, in population and sample forms.  Squares are
    summed in double, so they cannot overflow.
    """
    x = col_of(c).cast("double")
    stats = df.agg(
        F.count(x).alias("count"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.avg(x).alias("avg"), F.sum(x).alias("sum"), F.sum(x * x).alias("sum_of_squares"),
        F.var_pop(x).alias("variance_population"), F.var_samp(x).alias("variance_sampling"),
        F.stddev_pop(x).alias("std_deviation_population"),
        F.stddev_samp(x).alias("std_deviation_sampling"))
    return stats.select(
        "count", "min", "max", "avg", "sum", "sum_of_squares",
        F.col("variance_population").alias("variance"), "variance_population",
        "variance_sampling", F.col("std_deviation_population").alias("std_deviation"),
        "std_deviation_population", "std_deviation_sampling",
        (F.col("avg") + sigma * F.col("std_deviation_population")).alias("upper"),
        (F.col("avg") - sigma * F.col("std_deviation_population")).alias("lower"),
        (F.col("avg") + sigma * F.col("std_deviation_sampling")).alias("upper_sampling"),
        (F.col("avg") - sigma * F.col("std_deviation_sampling")).alias("lower_sampling"))


def percentiles(df: DataFrame, requests: Mapping[str, Sequence[int]],
                accuracy: int | None = None) -> DataFrame:
    """Percentiles per column, one row per ``(column_name, percent)``.

    Exact by default (linear interpolation between closest ranks); with ``accuracy`` a
    Greenwald-Khanna sketch (``percentile_approx``) returns actual values within a rank
    error of ``1 / accuracy``.  The exact form keeps one count per distinct value and
    merges them in one task, which suits columns of few distinct values (ratings, ages);
    use the sketch for high-cardinality columns.
    """
    aggs, rows = [], []
    for i, (name, pcts) in enumerate(requests.items()):
        fr = [p / 100.0 for p in pcts]
        if accuracy is None:
            aggs.append(F.percentile(F.col(name).cast("double"), F.array(*map(F.lit, fr))).alias(f"_p{i}"))
        else:
            aggs.append(F.percentile_approx(F.col(name), list(fr), accuracy).alias(f"_p{i}"))
        for j, p in enumerate(pcts):
            rows.append((name, p, F.get(F.col(f"_p{i}"), j)))
    one = df.agg(*aggs)
    value_type = "double" if accuracy is None else None
    structs = [F.struct(F.lit(n).alias("column_name"), F.lit(p).cast("int").alias("percent"),
                        (v.cast(value_type) if value_type else v).alias("value"))
               for n, p, v in rows]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def hll_log_k(rsd: float) -> int:
    """Sketch size (log2 of the number of buckets) whose relative standard error,
    about 1.04 / sqrt(2^k), is at most ``rsd``; an error below 0.00072 is out of reach."""
    k = math.ceil(math.log2((1.04 / rsd) ** 2))
    if k > 21:
        raise ValueError(f"sketches can't reach a relative error of {rsd}; count exactly instead")
    return max(4, k)


def _sketchable(c: str) -> Column:
    """A hash of each non-null value: sketches pass over empty strings themselves."""
    return F.when(F.col(c).isNotNull(), F.xxhash64(c))


def cardinality(df: DataFrame, cols: Sequence[str], rsd: float | None = None,
                value_name: str = "distinct_values") -> DataFrame:
    """Distinct non-null values per column, exact or, with ``rsd``, estimated.

    The estimate uses HyperLogLog sketches (``hll_sketch_agg``) sized so that the relative
    standard error is at most ``rsd``: each task builds a fixed-size sketch, sketches are
    merged, and no value is shuffled.
    """
    if rsd is None:
        aggs = [F.count_distinct(F.col(c)).alias(c) for c in cols]
    else:
        k = hll_log_k(rsd)
        aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(c), k)).alias(c) for c in cols]
    return _unpivot(df.agg(*aggs), cols, value_name)


def missing_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where each column is NULL, for many columns in one pass (``''`` is a value)."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot(one, cols, "missing")


def counts(df: DataFrame, predicates: Mapping[str, Column], total_name: str = "total") -> DataFrame:
    """All rows and the rows matching each predicate, in one pass (NULL tests fail)."""
    return df.agg(F.count(F.lit(1)).alias(total_name),
                  *[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()])


def _unpivot(one_row: DataFrame, cols: Sequence[str], value_name: str) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias(value_name))
               for c in cols]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of a small result.

    Both sides are tiny (a top-k cut and a global aggregate); the one row is unioned in
    and spread with a window over the combined handful of rows, so no join is needed.
    """
    extra = [c for c in one_row.columns]
    u = (df.withColumn(_TOTAL_FLAG, F.lit(False))
         .unionByName(one_row.withColumn(_TOTAL_FLAG, F.lit(True)), allowMissingColumns=True))
    w = Window.partitionBy(F.lit(0))
    for c in extra:
        u = u.withColumn(c, F.max(F.when(F.col(_TOTAL_FLAG), F.col(c))).over(w))
    return u.where(~F.col(_TOTAL_FLAG)).drop(_TOTAL_FLAG)
