"""Nested documents stored as JSON lines (one object per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# ISO timestamps without a zone, with optional fractional seconds.
ISO_NTZ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_documents(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON-lines documents.  With ``schema`` fields are typed and pruned as given and
    absent fields read as NULL; without it Spark infers a schema (an extra pass)."""
    reader = spark.read.option("timestampNTZFormat", ISO_NTZ).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("prefersDecimal", "false")
    return reader.json(path)


def write_documents(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, NULL fields omitted, timestamps as ISO text without zone."""
    df.write.mode("overwrite").option("timestampNTZFormat", ISO_NTZ).json(path)
