"""Session helpers: where jobs keep their intermediate and output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir`` (a folder every executor can reach on a
    cluster), or else the folder given to ``setCheckpointDir``.  Only when neither is set
    and Spark runs in local mode, where all tasks share one machine, is a fresh local
    folder made; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root, unique per call."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# Settings for large inputs: adaptive execution re-plans joins from measured sizes
# (broadcasting a side only when it proves small), splits skewed shuffle partitions and
# coalesces small ones; scans cut files into 256 MB splits.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def configure_for_scale(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply ``SCALE_SETTINGS`` to a session; ``shuffle_partitions`` sets the initial
    shuffle width (adaptive execution coalesces it down to what the data needs), for
    example a few times the cluster's cores."""
    for k, v in SCALE_SETTINGS.items():
        spark.conf.set(k, v)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the work root if needed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python code can open a local path."""
    return path[5:] if path.startswith("file:") else path

