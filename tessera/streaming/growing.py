"""Lines of one file that is still being written to.

Each run takes up what was added since the last one: it cuts the new bytes into ranges, which
tasks read on their own, and delivers the lines that are complete.  A line belongs to the
range that its first byte lies in.  The new ranges are read twice, once to count their lines
and once to deliver them with their numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tessera
from tessera.sources.sinks import path_exists

# Tasks carry the code of this package, so executors need not have it installed.
cloudpickle.register_pickle_by_value(tessera)

#: Bytes that a task holds at a time (or one longer line).
RANGE = 16 << 20
CHUNK = 1 << 20


def file_size(spark: SparkSession, path: str) -> int:
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).getLen()


def complete_lines(file, start: int, end: int, first: int, size: int) -> tuple[int, list[bytes]]:
    """Where the first line that begins in ``start`` to ``end`` lies, and all complete lines
    that begin there.  ``first`` begins a line; nothing from ``size`` on is read."""
    at = start if start == first else start - 1
    file.seek(at)
    body = file.read(min(end, size) - at)
    if start != first:
        skipped = body.find(b"\n") + 1
        if not skipped:
            return end, []
        at, body = at + skipped, body[skipped:]
    while body and not body.endswith(b"\n"):
        more = file.read(min(CHUNK, size - file.tell()))
        if not more:
            break
        stop = more.find(b"\n") + 1
        body += more[:stop] if stop else more
        if stop:
            break
    return at, body.split(b"\n")[:-1]


def range_lines(ranges: DataFrame, path: str, first: int, size: int, count_only: bool) -> DataFrame:
    """For each of ``ranges`` (``start``, ``before``): its number of lines, or the lines
    themselves, numbered on from ``before``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
        for batch in batches:
            for start, before in zip(*(batch.column(c).to_pylist() for c in ("start", "before"))):
                with system.open_input_file(inner) as file:
                    at, lines = complete_lines(file, start, start + RANGE, first, size)
                if count_only:
                    yield pa.RecordBatch.from_pydict({"start": [start], "n": [len(lines)], "end": [at + sum(map(len, lines)) + len(lines)]})
                    continue
                rows = []
                for i, line in enumerate(lines, before + 1):
                    rows.append((i, at, line.decode("utf-8", "replace")))
                    at += len(line) + 1
                    if len(rows) == 10_000 or i == before + len(lines):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))], ["line_no", "byte_offset", "line"])
                        rows = []

    return ranges.mapInArrow(read, "start long, n long, end long" if count_only else "line_no long, byte_offset long, line string")


def follow_file(spark: SparkSession, path: str, dest: str) -> None:
    """Append the lines added to the file at ``path`` since the last run to ``dest/lines``.

    A line is complete with its LF, the only character that ends one; an unfinished last
    line waits for a later run.  Each run's lines have a folder of their own, named by the
    byte that it began at, and only then is the run's end noted in ``dest/progress``.  A run
    that fails is repeated from the same byte and replaces its own folder.  Assumes one run
    at a time, a file that is only ever appended to, and a store that PyArrow can open.
    """
    progress, done, before = f"{dest}/progress", 0, 0
    if path_exists(spark, progress):
        done, before = spark.read.parquet(progress).agg(F.max("bytes"), F.max("lines")).first()
    size = file_size(spark, path)
    starts = spark.range(done, max(size, done + 1), RANGE).select(F.col("id").alias("start"), F.lit(0).cast("long").alias("before"))
    starts = starts.repartition(max(1, -(-(size - done) // RANGE)), "start")
    numbered, lines, end = [], before, done
    for start, n, stop in sorted(range_lines(starts, path, done, size, True).collect()):
        numbered.append((start, lines))
        lines += n
        end = stop if n else end
    ranges = spark.createDataFrame(numbered, "start long, before long").repartition(len(numbered), "start")
    range_lines(ranges, path, done, size, False).write.mode("overwrite").parquet(f"{dest}/lines/from={done}")
    if lines > before:
        spark.createDataFrame([(end, lines)], "bytes long, lines long").coalesce(1).write.mode("append").parquet(progress)


def followed_lines(spark: SparkSession, dest: str) -> DataFrame:
    """``line_no, byte_offset, line`` of everything delivered so far."""
    return spark.read.parquet(f"{dest}/lines").select("line_no", "byte_offset", "line")
