"""From raw documents to token ids: the stages of preparing a training corpus.

``run`` applies the stages to the documents of a folder.  Each stage's result is written to
the session's shared folder and read again as the next one's input.  Write a stage's result
before you call the next one, which deletes the tables that the last one worked with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixture import mixed, source_quotas
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.piece_codec import encode_pieces
from tessera.llm.quality import good_documents
from tessera.llm.queries import tokenizer_file
from tessera.llm.repeated_lines import without_repeated_lines
from tessera.sources.steps import Versions, step_tables, stored
from tessera.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Tables that the last stage worked with.
_left: list[Versions] = []


def in_turn(work: Stage) -> Stage:
    """``work`` as a stage, which first deletes the tables left by the one before."""

    @wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        while _left:
            _left.pop().drop()
        with step_tables() as tables:
            result = work(spark, docs, root)
        _left.extend(tables)
        return result

    return stage


@in_turn
def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, root, "labels"))


@in_turn
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that stand elsewhere, and documents with nothing left."""
    rest = without_repeated_lines(docs).where("n_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@in_turn
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: the one with the smallest
    ``doc_id``, null last.  Documents are told apart by id and text, so others under a
    repeated id stay."""
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = keyed.select("doc_id", "row_key").join(groups, "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


@in_turn
def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents so that sources come to their target sizes."""
    taken = mixed(docs, F.array("source"), source_quotas(docs)[1]).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


@in_turn
def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return encode_pieces(docs.select("doc_id", "source", "text"), tokenizer_file("piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, source, piece_ids`` of the corpus made from ``documents`` in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
