"""Database text dumps (the COPY text format): one row per line, columns separated by a
tab, NULL written as ``\\N``, booleans as ``t``/``f``, and backslash, tab, newline and
carriage return inside text escaped as ``\\\\``, ``\\t``, ``\\n``, ``\\r``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from tessera.functions.common import col_of

_HOLD = "\u0000"  # stands for an escaped backslash while the other escapes are undone


def copy_unescape(c: Column) -> Column:
    """Undo COPY text escapes; any other backslashed character stands for itself."""
    x = F.regexp_replace(c, r"\\\\", _HOLD)
    for code, ch in (("t", "\t"), ("n", "\n"), ("r", "\r"), ("b", "\b"), ("f", "\f"), ("v", "\v")):
        x = F.regexp_replace(x, r"\\" + code, ch)
    x = F.regexp_replace(x, r"\\(.)", "$1")
    return F.regexp_replace(x, _HOLD, r"\\")


def copy_escape(c: Column) -> Column:
    """The COPY text form of a string value (NULL handling is the caller's)."""
    x = F.regexp_replace(c, r"\\", r"\\\\")
    for code, ch in (("t", "\t"), ("n", "\n"), ("r", "\r")):
        x = F.regexp_replace(x, ch, "\\\\" + code)
    return x


def copy_values(line) -> Column:
    """The fields of a COPY text line as text, with escapes undone and NULL for ``\\N``."""
    return F.transform(F.split(col_of(line), "\t", -1), lambda raw: F.when(raw != r"\N", copy_unescape(raw)))


def typed_value(text: Column, dtype: DataType) -> Column:
    """A field's text as a value of its declared type."""
    if isinstance(dtype, BooleanType):
        return F.when(text == "t", F.lit(True)).when(text == "f", F.lit(False))
    return text if isinstance(dtype, StringType) else text.cast(dtype)


def parse_copy_lines(lines: DataFrame, schema: StructType, value: str = "value") -> DataFrame:
    """Typed rows from COPY text lines held in column ``value``."""
    rows = lines.select(copy_values(value).alias("fields"))
    return rows.select(*[typed_value(F.get("fields", i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def read_copy_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a COPY text dump (one or more files) against ``schema``; the line that ends a
    block of rows in a database dump is passed over."""
    return parse_copy_lines(spark.read.text(path).where(F.col("value") != r"\."), schema)


def render_copy_text(df: DataFrame) -> DataFrame:
    """One ``value`` line per row in COPY text form (the inverse of ``parse_copy_lines``)."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            s = F.when(c, F.lit("t")).otherwise(F.lit("f"))
        elif isinstance(f.dataType, StringType):
            s = copy_escape(c)
        else:
            s = c.cast("string")
        parts.append(F.coalesce(F.when(c.isNotNull(), s), F.lit(r"\N")))
    return df.select(F.concat_ws("\t", *parts).alias("value"))
