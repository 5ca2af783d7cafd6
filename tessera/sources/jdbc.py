"""Relational database tables over JDBC, read in parallel ranges of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              num_partitions: int, lower: int | None = None, upper: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Scan ``table`` with ``num_partitions`` parallel range queries on ``partition_column``.

    Without bounds, the key's minimum and maximum are fetched first with one aggregate
    query pushed to the database.  Bounds only shape the ranges; rows outside them are
    still read by the first and last range.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = (spark.read.format("jdbc").options(url=url, **props)
                  .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
                  .load().first())
        lower = bounds[0] if lower is None else lower
        upper = bounds[1] if upper is None else upper
    if lower is None or upper is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    return (spark.read.format("jdbc").options(url=url, dbtable=table, **props)
            .option("partitionColumn", partition_column).option("lowerBound", str(lower))
            .option("upperBound", str(upper + 1)).option("numPartitions", str(num_partitions)).load())
