"""Reports over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.selection import exact_percentiles
from tessera.sources.tables import read_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def line_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact percentiles of the price of an order line."""
    return exact_percentiles(read_table(spark, root, "lineitem"), "l_extendedprice", PERCENTS)


LINE_PRICE_PERCENTILES_SQL = " UNION ALL ".join(
    f"SELECT {p}::INTEGER AS percent, QUANTILE_CONT(l_extendedprice::DOUBLE, {p / 100}) AS value FROM lineitem" for p in PERCENTS)
