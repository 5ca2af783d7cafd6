"""Integrity checks as jobs: keys, required columns, references, row rules, cascades.

Parquet tables enforce no constraint, so each rule is an explicit aggregate or anti-join
that reports the rows that break it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def check_key(df: DataFrame, keys: Sequence[str], copies_name: str = "copies") -> DataFrame:
    """Keys (simple or composite) that occur more than once or have a NULL part, with the
    number of rows carrying each."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies_name))
            .where((F.col(copies_name) > 1) | _any_null(keys)))


def count_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``violations``: every row of a repeated or incomplete key."""
    return check_key(df, keys).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("violations"))


def count_not_null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row, ``violations``: rows with a NULL in any required column."""
    return df.agg(F.count_if(_any_null(required)).cast("bigint").alias("violations"))


def key_and_required_violations(df: DataFrame, keys: Sequence[str], required: Sequence[str]) -> DataFrame:
    """``rule, violations`` for ``primary_key`` (every row of a repeated or incomplete
    key) and ``not_null`` (rows missing a required value), in one aggregation pass."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    F.count_if(_any_null(required)).alias("_nulls"))
    bad_key = (F.col("_n") > 1) | _any_null(keys)
    one = per_key.agg(F.coalesce(F.sum(F.when(bad_key, F.col("_n"))), F.lit(0)).cast("bigint").alias("pk"),
                      F.coalesce(F.sum("_nulls"), F.lit(0)).cast("bigint").alias("nn"))
    return one.select(F.explode(F.array(
        F.struct(F.lit("primary_key").alias("rule"), F.col("pk").alias("violations")),
        F.struct(F.lit("not_null").alias("rule"), F.col("nn").alias("violations")))).alias("r")).select("r.*")


def orphans(child: DataFrame, parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Child rows whose non-null reference has no parent row.

    ``on`` maps child columns to parent columns.  The parent side is reduced to its
    distinct keys before the anti-join.
    """
    pkeys = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).distinct()
    refs = child.where(~_any_null(list(on)))
    return refs.join(pkeys, list(on), "left_anti")


def flag_orphans(child: DataFrame, refs: Sequence[tuple[DataFrame, Mapping[str, str]]],
                 flag: str = "_orphan") -> DataFrame:
    """Add a boolean ``flag``: the row breaks at least one of the references."""
    out = child
    conds = []
    for i, (parent, on) in enumerate(refs):
        mark = f"_has_parent_{i}"
        pkeys = (parent.select(*[F.col(p).alias(c) for c, p in on.items()]).distinct()
                 .withColumn(mark, F.lit(True)))
        out = out.join(pkeys, list(on), "left")
        conds.append(~_any_null(list(on)) & F.col(mark).isNull())
        out = out.withColumn(f"_broken_{i}", conds[-1]).drop(mark)
    broken = F.lit(False)
    for i in range(len(refs)):
        broken = broken | F.col(f"_broken_{i}")
    return out.withColumn(flag, broken).drop(*[f"_broken_{i}" for i in range(len(refs))])


def check_rows(df: DataFrame, id_cols: Sequence[str], rules: Mapping[str, Column],
               rule_name: str = "rule") -> DataFrame:
    """One row per (row id, broken rule); a rule is a boolean Column that is true when the
    row breaks it (NULL counts as not broken)."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                      for name, cond in rules.items()])
    return (df.select(*id_cols, F.explode(F.array_compact(flags)).alias(rule_name)))


def delete_cascade(parent: DataFrame, doomed: Column, key: str,
                   children: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove the parent rows matching ``doomed`` and every child row that points at them.

    Returns the new parent table and the new child tables (duplicates in children are
    removed with their parent's key like any other row).
    """
    gone = parent.where(F.coalesce(doomed, F.lit(False))).select(key).distinct()
    kept_parent = parent.where(~F.coalesce(doomed, F.lit(False)))
    kept_children = {n: c.join(gone, key, "left_anti") for n, c in children.items()}
    return kept_parent, kept_children
