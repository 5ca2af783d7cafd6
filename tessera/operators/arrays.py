"""Aggregations over array columns: positions, elements, lengths and pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrays import array_length, element
from tessera.functions.common import col_of


def position_sets(df: DataFrame, arr: str, positions: Sequence[int],
                  value_name: str = "value") -> DataFrame:
    """Distinct values found at each given zero-based position, one row per
    ``(position, value)``.  Shorter arrays and NULL elements give nothing; ``''`` and
    letter case are kept."""
    pos_structs = F.array(*[F.struct(F.lit(p).cast("int").alias("position"),
                                     element(arr, p).alias(value_name)) for p in positions])
    return (df.select(F.explode(pos_structs).alias("s")).select("s.*")
            .where(F.col(value_name).isNotNull()).distinct())


def element_stats(df: DataFrame, arr: str, value: str, element_name: str = "element") -> DataFrame:
    """Unwind an array (empty arrays give nothing; repeats count) and aggregate a measure
    per element: ``max, min, sum, n_values, count``."""
    x = F.col(value)
    return (df.select(F.explode(arr).alias(element_name), x)
            .groupBy(element_name)
            .agg(F.max(x).alias("max"), F.min(x).alias("min"), F.sum(x).alias("sum"),
                 F.count(x).alias("n_values"), F.count(F.lit(1)).alias("count")))


def length_distribution(df: DataFrame, arr: str, length_name: str = "length",
                        count_name: str = "count") -> DataFrame:
    """Rows per array length, zero included; a NULL array has NULL length."""
    return df.groupBy(array_length(arr).alias(length_name)).agg(
        F.count(F.lit(1)).alias(count_name))


def position_frequency(df: DataFrame, arr: str, k: int = 20, value_name: str = "value",
                       count_name: str = "occurrences") -> DataFrame:
    """The ``k`` most frequent (element, zero-based position) pairs, NULL and ``''`` removed;
    ties by element then position ascending."""
    pairs = (df.select(F.posexplode(arr).alias("position", value_name))
             .where(F.col(value_name).isNotNull() & (F.col(value_name) != "")))
    return (pairs.groupBy(value_name, F.col("position").cast("int").alias("position"))
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(value_name), F.asc("position")).limit(k))


def top_groups(df: DataFrame, key, k: int, key_name: str = "key",
               count_name: str = "count") -> DataFrame:
    """The ``k`` largest groups of a computed key; the NULL group competes, and ties go to
    the smaller key with NULL first."""
    return (df.groupBy(col_of(key).alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc_nulls_first(key_name)).limit(k))

