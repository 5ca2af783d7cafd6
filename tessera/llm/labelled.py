"""Labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, of: int):
    """A stable fold of a document: the CRC-32 of its id as text, modulo ``of``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of


def training_rows(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """``text, label`` of labelled documents outside the held-out fold.

    Beyond ``most`` labelled rows, those first in a hashed order are taken: a model needs
    no more, while labels may grow with the corpus.  Rows without an id or a label of 0 or
    1 are left out; of repeated labels for a document the largest counts.  The chosen ids
    are at most ``most``, so they are sent to every task and texts stay where they are.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & (remainder("doc_id", folds) != held_out))
              .groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", "label")


def scored(docs: DataFrame, score, folds: int, held_out: int, threshold: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; ``score`` maps
    record batches with ``doc_id`` and ``text`` to ones with ``doc_id`` and ``score``."""
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
            .select("doc_id", F.coalesce(remainder("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                    "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
