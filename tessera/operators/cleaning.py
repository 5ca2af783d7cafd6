"""Cleaning and normalization jobs: string rules, column splits, entity merges,
dimension extraction and schema conformance."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.strings import trim_ws
from tessera.operators.keys import assign_keys


def clean_strings(df: DataFrame, rules: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply a Column rule to each named column, keeping column order."""
    return df.select(*[rules[c](F.col(c)).alias(c) if c in rules else F.col(c) for c in df.columns])


def split_column(df: DataFrame, c: str, sep: str, names: Sequence[str],
                 ok_name: str = "ok", parts_name: str = "parts") -> DataFrame:
    """Split ``c`` on every ``sep`` into ``names`` (each part trimmed).

    With exactly ``len(names)`` parts they fill the columns in order and ``ok`` is true;
    otherwise the columns are NULL and ``ok`` is false.  A NULL input gives NULL in every
    output column.
    """
    parts = F.transform(F.split(F.col(c), re.escape(sep)), lambda p: trim_ws(p))
    n = F.size(parts)
    good = n == len(names)
    cols = [F.when(good, F.get(parts, i)).alias(name) for i, name in enumerate(names)]
    is_null = F.col(c).isNull()
    return df.select("*", *cols,
                     F.when(~is_null, n).cast("int").alias(parts_name),
                     F.when(~is_null, good).alias(ok_name))


def merge_entities(df: DataFrame, keys: Sequence[str], order: str,
                   carry: Sequence[str]) -> DataFrame:
    """Collapse the rows of one entity into a single survivor.

    Per key: ``rows`` (how many were merged), ``survivor_<order>`` (the greatest ``order``
    value) and the ``carry`` columns copied from that survivor row.  An aggregate with
    ``max_by``: a frequent key is reduced map-side, never gathered in one task.
    """
    surv = F.max_by(F.struct(*[F.col(c) for c in carry]), F.col(order))
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.max(order).alias(f"survivor_{order}"),
                 surv.alias("_s"))
            .select(*keys, "rows", f"survivor_{order}", *[F.col(f"_s.{c}").alias(c) for c in carry]))


def extract_dimension(df: DataFrame, cols: Sequence[str], key: str,
                      order: Sequence[Column | str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Move repeated attributes to a keyed dimension.

    Distinct non-all-NULL combinations of ``cols`` get consecutive keys from 1 (in
    ``order``, default the columns ascending with NULL first).  Returns ``(fact, dim)``:
    ``fact`` is ``df`` with ``key`` replacing ``cols`` (NULL when all are NULL), joined
    null-safely so NULL parts still match.
    """
    any_set = F.lit(False)
    for c in cols:
        any_set = any_set | F.col(c).isNotNull()
    distinct = df.select(*cols).where(any_set).distinct()
    order = order or [F.col(c).asc_nulls_first() for c in cols]
    dim = assign_keys(distinct, order, key)
    cond = None
    d = dim.select(*[F.col(c).alias(f"_d_{c}") for c in cols], key)
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_d_{c}"))
        cond = e if cond is None else cond & e
    # Rows whose attributes are all NULL skip the join (their equal keys would meet in
    # one task) and get a NULL key.
    matched = df.where(any_set).join(d, cond, "left").drop(*[f"_d_{c}" for c in cols])
    unmatched = df.where(~any_set).withColumn(key, F.lit(None).cast("bigint"))
    fact = matched.unionByName(unmatched).drop(*cols)
    return fact, dim


def extract_bridge(df: DataFrame, id_col: str, arr: str, value_name: str) -> tuple[DataFrame, DataFrame]:
    """Turn a multi-valued attribute into ``(dimension, bridge)``: the distinct values,
    and the distinct (id, value) pairs.  NULL and ``''`` elements are dropped; values are
    kept as written."""
    bridge = (df.select(id_col, F.explode(arr).alias(value_name))
              .where(F.col(value_name).isNotNull() & (F.col(value_name) != "")).distinct())
    return bridge.select(value_name).distinct(), bridge


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Move rows to a new schema: keep, order and cast the schema's columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
