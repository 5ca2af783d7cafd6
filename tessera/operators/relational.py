"""Relational reports: many-to-many joins, per-label counts and means, n-th related
values, and comparisons of rows with their group's mean or a cumulative mean.

Bridges may hold duplicate pairs and counts are per link, so bridges are never
de-duplicated or turned into semi-joins here.  Group means are aggregated first and
joined back (a small table after map-side aggregation) instead of a window partitioned
by the group, which would pile a hot group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType



def count_by_label(bridge: DataFrame, dim: DataFrame, on: str | Sequence[str], label: str,
                   count_name: str = "count") -> DataFrame:
    """Inner join of a bridge to a dimension, links counted per label, largest first.

    Links are counted per key first (combined map-side), so a key holding a large share
    of the bridge reaches the join as one row per task, not as all its rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    per_key = bridge.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (per_key.join(dim, keys, "inner").groupBy(label)
            .agg(F.sum("_n").cast("bigint").alias(count_name))
            .orderBy(F.desc(count_name), F.asc(label)))


def mean_by_label(entity: DataFrame, bridge: DataFrame, dim: DataFrame, entity_on: str,
                  dim_on: str, label: str, value: str, avg_name: str = "avg") -> DataFrame:
    """Mean of an entity's measure per dimension label, over bridge links (a pair stored
    twice weighs twice).  Sums and counts are formed per dimension key before the
    dimension join, so a hot key is reduced map-side."""
    links = bridge.join(entity.select(entity_on, value), entity_on, "inner")
    per_key = links.groupBy(dim_on).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
    return (per_key.join(dim, dim_on, "inner").groupBy(label)
            .agg(F.try_divide(F.sum("_s"), F.sum("_c")).cast("double").alias(avg_name)))


def avg_by_label(joined: DataFrame, label: str, value: str, avg_name: str = "avg") -> DataFrame:
    """Mean of a measure per label over already-joined link rows (one row per link)."""
    return joined.groupBy(label).agg(F.avg(value).cast("double").alias(avg_name))


def through(entity: DataFrame, bridge: DataFrame, dim: DataFrame, entity_on: str | Sequence[str],
            dim_on: str | Sequence[str]) -> DataFrame:
    """Entity rows joined through a many-to-many bridge to a dimension (one row per link)."""
    return bridge.join(dim, dim_on, "inner").join(entity, entity_on, "inner")


def nth_related(entity: DataFrame, links: DataFrame, on: str, order: Sequence[str],
                value: str, names: Sequence[str]) -> DataFrame:
    """The first, second, ... related value of each entity by ``order``; NULL if absent.

    Positions use ``row_number`` (a duplicate link fills two positions); entities with no
    link are kept.  ``names`` gives the output column of each position.
    """
    n = len(names)
    w = Window.partitionBy(on).orderBy(*order)
    ranked = links.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    wide = ranked.groupBy(on).agg(*[
        F.max(F.when(F.col("_rn") == i + 1, F.col(value))).alias(name)
        for i, name in enumerate(names)])
    return entity.join(wide, on, "left")


def _exact(df: DataFrame, value: str) -> bool:
    dt = df.schema[value].dataType
    return isinstance(dt, (IntegralType, DecimalType))


def group_means(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, _sum, _n`` per non-null group."""
    return (df.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.sum(value).alias("_sum"), F.count(value).alias("_n")))


def _above(v: Column, s: Column, n: Column, strict: bool) -> Column:
    # v > s / n, written as v * n > s so that integer data compares exactly.
    lhs = v * n
    return lhs > s if strict else lhs >= s


def above_group_avg(df: DataFrame, group: str, value: str, strict: bool = True) -> DataFrame:
    """Rows whose value is above the mean of their own group (strictly by default).

    The comparison ``value * n > sum`` is exact for integer and decimal data.  Rows with
    a NULL group or value match nothing.
    """
    means = group_means(df, group, value)
    return (df.join(means, group, "inner")
            .where(_above(F.col(value), F.col("_sum"), F.col("_n"), strict))
            .drop("_sum", "_n"))


def cumulative_means(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: its own sum and count and the running sum and count over every group at
    or before it (``_sum, _n, _csum, _cn``).  The running totals are taken over the
    aggregated group table, one row per group."""
    g = group_means(df, group, value)
    w = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("_csum", F.sum("_sum").over(w)).withColumn("_cn", F.sum("_n").over(w))


def cumulative_avg(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, group_avg, cumulative_avg, rows``: the mean over every row whose group is at
    or before this one weighs rows, not groups."""
    c = cumulative_means(df, group, value)
    return c.select(group, F.try_divide(F.col("_sum"), F.col("_n")).cast("double").alias("group_avg"),
                    F.try_divide(F.col("_csum"), F.col("_cn")).cast("double").alias("cumulative_avg"),
                    F.col("_cn").cast("bigint").alias("rows"))


def label_vs_avg(df: DataFrame, group: str, value: str, high: str = "high", low: str = "low",
                 label_name: str = "label") -> DataFrame:
    """Label rows ``high`` when at or above their group mean, else ``low`` when below the
    cumulative mean up to their group, else NULL (there is no ELSE branch).  Rows with a
    NULL group get NULL."""
    c = cumulative_means(df, group, value)
    v = F.col(value)
    lab = (F.when(_above(v, F.col("_sum"), F.col("_n"), strict=False), F.lit(high))
           .when(v * F.col("_cn") < F.col("_csum"), F.lit(low)))
    return df.join(c, group, "left").withColumn(label_name, lab).drop("_sum", "_n", "_csum", "_cn")
