"""How packed rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def buckets(df: DataFrame) -> int:
    """Number of groups that packed rows are dealt to: twice the shuffle width, which the
    session sets in proportion to its data, so that one group fits a task's memory."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
