"""Tables that a job keeps between its steps, in the shared folder of the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_dir

#: Tables of the innermost ``step_tables`` block.
_noted: ContextVar[list[Versions] | None] = ContextVar("noted", default=None)


@contextmanager
def step_tables() -> Iterator[list[Versions]]:
    """A list of the tables that this thread's steps write inside the block.

    Drop them once nothing reads them any more: a result that is still to be computed does.
    """
    tables: list[Versions] = []
    before = _noted.set(tables)
    try:
        yield tables
    finally:
        _noted.reset(before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later steps then start from files that survive the loss of an executor, and Spark
    knows the table's size when it plans joins.
    """
    return Versions(label).next(df)


class Versions:
    """A table that the steps of a loop write anew, each from the one before, which is
    deleted once the new one is complete.  ``drop`` deletes the last one, when nothing reads
    it any more."""

    def __init__(self, label: str):
        self.label, self.path, self.spark = label, None, None
        if (tables := _noted.get()) is not None:
            tables.append(self)

    def next(self, df: DataFrame) -> DataFrame:
        path, self.spark = fresh_dir(df.sparkSession, self.label), df.sparkSession
        df.write.parquet(path)
        self.drop()
        self.path = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        if self.path:
            delete_folder(self.spark, self.path)
        self.path = None


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made, on any file system that Spark writes to."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
