"""Checkpointed stream sinks that deliver to queryable Parquet tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.sinks import path_exists


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def _create(table: str, rows: DataFrame) -> None:
    """Make an empty table with the columns of ``rows`` where there is none yet, so that it
    can be queried before anything arrives."""
    if not path_exists(rows.sparkSession, table):
        rows.write.parquet(table)


def append_batches(stream: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]], checkpoint: str,
                   available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append to each Parquet table (by path) what its function makes of every micro-batch.

    Each batch has a folder of its own, which a repeated run of the same batch replaces, and
    the source offsets lie in ``checkpoint``.  So a stop and restart neither duplicates nor
    loses rows.  ``delivered`` reads such a table.
    """
    nothing = stream.sparkSession.createDataFrame([], stream.schema)
    for table, shape in tables.items():
        _create(f"{table}/batch=-1", shape(nothing))

    def write(batch: DataFrame, batch_id: int) -> None:
        if len(tables) > 1:
            batch.persist(StorageLevel.MEMORY_AND_DISK)
        for table, shape in tables.items():
            shape(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        batch.unpersist()

    return _trigger(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now, interval).start()


def delivered(spark: SparkSession, table: str) -> DataFrame:
    """The rows that ``append_batches`` has written so far."""
    return spark.read.parquet(table).drop("batch")


def replace_with_totals(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None,
                        shape: Callable[[DataFrame], DataFrame] = lambda totals: totals) -> StreamingQuery:
    """Keep the table at ``table`` equal to the running aggregate of a streaming
    aggregation, or to what ``shape`` makes of it: complete mode, each batch's full result
    replaces the table.

    The aggregation state lives in ``checkpoint``; a restart resumes from it, so no line
    is lost or counted twice.  Rewriting the same batch twice gives the same table.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(table)

    _create(table, shape(stream.sparkSession.createDataFrame([], stream.schema)))
    w = (stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(write))
    return _trigger(w, available_now, interval).start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
