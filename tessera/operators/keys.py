"""Consecutive surrogate keys without funnelling the table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def assign_keys(df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` with no gaps, in the given total order.

    A global ``row_number`` would pull every row into one partition.  Instead the rows are
    range-partitioned and sorted by ``order``; the sorted result is checkpointed to the
    shared checkpoint folder so that the sampled range bounds, and so every row's
    partition and offset, stay fixed even if tasks are re-run; then each partition's row
    count gives its starting offset (a table of one row per partition) and every row adds
    its position inside its partition.  ``order`` must be a total order for the keys to
    be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(w), F.lit(0)))
    # One row per partition: a bounded broadcast.
    keyed = tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return keyed.withColumn(name, (F.col("_off") + pos + F.lit(start)).cast("bigint")).drop(
        "_pid", "_mid", "_off")
