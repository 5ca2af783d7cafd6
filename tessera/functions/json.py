"""JSON tests and typed fields on raw text.

Objects may repeat a name; its last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from tessera.functions.common import col_of

# The standard's own form only: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(c) -> Column:
    """True when the text is one well-formed JSON object and nothing else (not an array, a
    scalar, or an object with text or another object behind it)."""
    x = col_of(c)
    # Text behind the object breaks at least one of the two brackets put around it.
    listed = F.from_json(F.concat(F.lit("["), x, F.lit("]")), "array<struct<>>", STRICT)
    held = F.from_json(F.concat(F.lit('{"x":'), x, F.lit("}")), "struct<x: struct<>>", STRICT)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, 0).isNotNull() & held["x"].isNotNull(), F.lit(False))


def _open(t: DataType) -> DataType:
    """``t`` with every text field open to any JSON type."""
    if isinstance(t, StringType):
        return VariantType()
    if isinstance(t, ArrayType):
        return ArrayType(_open(t.elementType))
    if isinstance(t, StructType):
        return StructType([StructField(f.name, _open(f.dataType)) for f in t.fields])
    return t


def _closed(c: Column, t: DataType) -> Column:
    """The inverse: text fields keep only JSON strings."""
    if isinstance(t, StringType):
        return F.when(F.schema_of_variant(c) == "STRING", F.variant_get(c, "$", "string"))
    if isinstance(t, ArrayType):
        return F.transform(c, lambda x: _closed(x, t.elementType))
    if isinstance(t, StructType):
        return F.when(c.isNotNull(), F.struct(*[_closed(c[f.name], f.dataType).alias(f.name) for f in t.fields]))
    return c


def json_fields(c, schema: StructType | str) -> tuple[Column, Column]:
    """``(parsed, corrupt)`` for a column of JSON lines.

    ``parsed`` is a struct whose fields are NULL when their JSON type does not fit (a number
    does not fit a text field), the rest of the row being kept.  Lines that are not JSON
    objects give a NULL ``parsed`` and carry their text in ``corrupt``.
    """
    x = col_of(c)
    ok = is_json_object(x)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return F.when(ok, _closed(F.from_json(x, _open(schema), STRICT), schema)), F.when(~ok, x)
