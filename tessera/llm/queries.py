"""The operators applied to whole tables of a folder, one function for each.

Each takes the session and the folder that holds ``documents.parquet``, ``labels.parquet``,
``benchmark.parquet`` and ``embeddings.parquet``, and returns its result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.benchmark_leaks import benchmark_leaks
from tessera.llm.centroids import clustered
from tessera.llm.mixture import mix_report
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.neighbours import nearest
from tessera.llm.outliers import judged
from tessera.llm.piece_codec import decode_pieces, encode_pieces
from tessera.llm.quality import score_quality
from tessera.llm.repeated_lines import without_repeated_lines
from tessera.llm.repeated_passages import without_repeats
from tessera.llm.token_files import read_tokens, write_tokens
from tessera.llm.toxicity import score_toxicity
from tessera.llm.vector_codes import compressed
from tessera.session import fresh_dir
from tessera.sources.steps import stored
from tessera.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie after writing all documents to token files and
    reading them back, with the ids' checksum."""
    files = write_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), fresh_dir(spark, "tokens"))
    return read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source takes, and its source's target."""
    return mix_report(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return near_duplicates(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def text_rules(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text statistics and whether rules and outlier test keep it."""
    return judged(read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")).drop("lang", "source")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that stand elsewhere already."""
    return without_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of SentencePiece ids, their checksum, and whether decoding
    them gives its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = decode_pieces(encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"), model), model)
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), F.xxhash64("piece_ids").alias("ids_hash"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0)).select("query_id", "rank", "vec_id", "score")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a hash of the rest."""
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's cluster among eight, its distance to the centroid and their sums."""
    return clustered(read_table(spark, root, "embeddings"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's code, a byte for each quarter, what the code loses, and the loss over
    all vectors of the same label."""
    coded = stored(compressed(read_table(spark, root, "embeddings")), "codes")
    # Written first, so that Spark knows how small it is and leaves the vectors in place.
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    code = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", code.alias("code"), "error", "label_error", "codebooks_sha256")


def leaked_questions(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document come from test questions, and from which."""
    found = benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end_word - s.word)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
