"""Table sinks: replace, append, insert-if-new and JSON export, all as Parquet/JSON folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tessera.operators.keys import assign_keys


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def replace_table(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Drop the table at ``path`` if present and recreate it from ``df``, conformed to
    ``schema`` (column order, names and types).  Returns the stored table."""
    out = df.to(schema) if schema is not None else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Make an empty table with the given columns."""
    spark.createDataFrame([], schema).write.parquet(path)


def append_rows(df: DataFrame, path: str, schema: StructType | None = None, defaults: dict | None = None,
                serial: str | None = None, order: Sequence[Column | str] = ()) -> None:
    """Append rows to the table at ``path``; with ``schema``, columns are aligned by name,
    and columns missing from ``df`` take their value from ``defaults`` (else NULL).

    ``serial`` names a column that numbers the rows on from the greatest stored number, in
    the given total ``order``, without gaps.  Stored rows are never rewritten.  Assumes a
    single writer.
    """
    out = df
    defaults = defaults or {}
    if serial:
        last = df.sparkSession.read.parquet(path).agg(F.max(serial)).first()[0] if path_exists(df.sparkSession, path) else None
        out = assign_keys(df, order, serial, (last or 0) + 1)
    if schema is not None:
        out = out.select(*[(F.col(f.name) if f.name in out.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
                           for f in schema.fields])
    out.write.mode("append").parquet(path)


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, for each key, the row that comes first in ``order`` (an aggregate, not a window,
    so a hot key is reduced map-side)."""
    others = [c for c in df.columns if c not in keys]
    ordk = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), ordk).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def insert_ignore(df: DataFrame, path: str, keys: Sequence[str],
                  order: Sequence[Column | str] | None = None) -> None:
    """Insert only rows whose key is not stored yet (ON CONFLICT DO NOTHING).

    Stored rows always win; within ``df`` the first row per key in ``order`` is taken.
    The stored table is only appended to, never rewritten, so running the same insert
    twice leaves it unchanged.  Assumes a single writer.
    """
    spark = df.sparkSession
    incoming = one_per_key(df, keys, order) if order is not None else df.dropDuplicates(list(keys))
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(*keys)
        if len(keys) == 1 and isinstance(df.schema[keys[0]].dataType, NumericType):
            # Only stored keys inside the incoming key range can collide: the range (two
            # scalars) becomes a filter that Parquet statistics use to skip row groups.
            lo, hi = df.agg(F.min(keys[0]), F.max(keys[0])).first()
            if lo is not None:
                stored = stored.where(F.col(keys[0]).between(lo, hi))
        new = incoming.join(stored, list(keys), "left_anti")
        cols = spark.read.parquet(path).columns
        new = new.select(*cols)
    else:
        new = incoming
    new.write.mode("append").parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Save a result as JSON lines, replacing earlier output.  NULL fields are written
    as explicit nulls so that an absent key and ``''`` stay distinct on reading back."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_tables(tables: dict[str, tuple[DataFrame, StructType | None]], parallel: int = 4) -> None:
    """Replace several tables at once: ``{path: (df, schema)}``.  The writes are
    independent jobs, submitted ``parallel`` at a time so small ones share the cluster."""
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        path, (df, schema) = item
        (df.to(schema) if schema is not None else df).write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, tables.items()))
