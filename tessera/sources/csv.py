"""CSV: whole files through Spark's reader, and single CSV lines already held in a
column (for example lines landed in a table), split and typed by expressions.

Fields are separated by commas; a field in double quotes may hold commas, and a doubled
quote inside it stands for one quote.  An empty field is the empty string, not NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, StringType, StructType

from tessera.functions.common import col_of
from tessera.functions.strings import trim_ws

# One field: fully quoted (inner quotes doubled) or free of quotes and commas.  The
# quantifiers are possessive, so matching is linear in the line length.
_FIELD = r'"(?:[^"]|"")*+"|[^,"]*+'
_QUOTED = r'(?s)^".*"$'


def _prefixed(line) -> Column:
    # With a comma in front, every field is "comma + field": no match is ever empty.
    return F.concat(F.lit(","), col_of(line))


def csv_fields(line) -> Column:
    """The raw (still quoted) fields of a CSV line, in one left-to-right pass."""
    return F.regexp_extract_all(_prefixed(line), F.lit(f",({_FIELD})"), 1)


def csv_well_formed(line) -> Column:
    """True when the whole line is a sequence of well-formed fields (no stray quote)."""
    return _prefixed(line).rlike(f"^(?:,(?:{_FIELD}))*+$")


def csv_unquote(f: Column) -> Column:
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(f.rlike(_QUOTED), F.regexp_replace(inner, '""', '"')).otherwise(f)


def csv_values(line) -> Column:
    """The field values of a CSV line (quotes removed, doubled quotes undone)."""
    return F.transform(csv_fields(line), csv_unquote)


def parse_int(text: Column, dtype: str = "int") -> tuple[Column, Column]:
    """``(value, bad)`` for an integer field: blank is NULL, ``4`` and ``4.0`` are 4,
    anything else (or out of range) is bad."""
    t = trim_ws(text)
    blank = t == ""
    shape = t.rlike(r"^[+-]?[0-9]+(\.0*)?$")
    value = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast(dtype)
    bad = ~blank & (~shape | value.isNull())
    return F.when(~blank & ~bad, value), F.coalesce(bad, F.lit(False))


def parse_flag(text: Column) -> tuple[Column, Column]:
    """``(value, bad)`` for a 0/1 flag: blank is NULL, any integer n gives n != 0."""
    n, bad = parse_int(text, "bigint")
    return n != 0, bad


def type_fields(values: Column, schema: StructType) -> tuple[list[Column], Column]:
    """Typed columns from an array of field values, by position, and one ``bad`` flag
    that is true when any integer or boolean field cannot be typed."""
    cols, bads = [], []
    for i, f in enumerate(schema.fields):
        v = F.get(values, i)
        if isinstance(f.dataType, IntegralType):
            val, bad = parse_int(v, f.dataType.simpleString())
            cols.append(val.alias(f.name))
            bads.append(bad)
        elif isinstance(f.dataType, BooleanType):
            val, bad = parse_flag(v)
            cols.append(val.alias(f.name))
            bads.append(bad)
        elif isinstance(f.dataType, StringType):
            cols.append(v.alias(f.name))
        else:
            val = trim_ws(v)
            cols.append(F.when(val != "", val.try_cast(f.dataType)).alias(f.name))
    bad = F.lit(False)
    for b in bads:
        bad = bad | b
    return cols, bad


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Load CSV files with a header line.

    Without ``schema`` every field stays a string and empty fields read as ``''``.  With
    ``schema`` fields are read as text, then typed as in ``type_fields``: blank numbers
    and flags become NULL, ``0``/``1`` flags become booleans, and malformed numbers fail
    the load.  ``multiline`` allows line breaks inside quoted fields but makes each file
    one split.
    """
    reader = (spark.read.option("header", "true").option("escape", '"')
              .option("multiLine", str(multiline).lower()).option("mode", "FAILFAST"))
    raw = reader.csv(path)
    raw = raw.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])
    if schema is None:
        return raw
    values = F.array(*[F.col(f"`{c}`") for c in raw.columns])
    cols, bad = type_fields(values, schema)
    typed = raw.select(*cols, bad.alias("_bad"))
    # A malformed number stops the load: the filter raises on the first bad row.
    check = F.when(F.col("_bad"), F.raise_error(F.lit("malformed number in CSV input"))).otherwise(F.lit(True))
    return typed.where(check).drop("_bad")
