"""Corpus term statistics: term tables, stemming and top terms per group.

The analyzer is a chain of array expressions (``tessera.functions.text``), so texts are
tokenized inside the JVM.  Stemming is the only Python step.  For a vocabulary it runs
once per distinct term.  For document counts it maps each document's term array inside
the task (Arrow batches, a per-worker memo so each distinct word is stemmed once), then
the stems are de-duplicated per document and counted with a map-side combined
aggregate: no per-token shuffle and no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from tessera.functions import porter
from tessera.functions.text import STOP_WORDS, analyzed_terms
from tessera.operators.facets import _top_children
from tessera.session import fresh_dir

import tessera

# Ship this package's code with the stemming task, so executors need not have it installed.
cloudpickle.register_pickle_by_value(tessera)


def term_table(df: DataFrame, id_col: str, text: str, stop_words: Iterable[str] = STOP_WORDS,
               keep: Sequence[str] = ()) -> DataFrame:
    """``id, position, term``: one row per kept token, positions 0-based among kept
    tokens.  NULL or empty texts give no row.  ``keep`` carries extra columns along."""
    terms = analyzed_terms(text, stop_words)
    df = df.select(id_col, *keep, text)
    return df.select(id_col, *keep, F.posexplode(terms).alias("position", "term")).select(
        id_col, *keep, F.col("position").cast("int").alias("position"), "term")


@pandas_udf(StringType())
def _porter_stem(words: pd.Series) -> pd.Series:
    return words.map(porter.stem)


_MEMO_LIMIT = 1 << 20


@pandas_udf(ArrayType(StringType()))
def _porter_stem_arrays(docs: pd.Series) -> pd.Series:
    memo: dict[str, str] = {}

    def one(word: str) -> str:
        s = memo.get(word)
        if s is None:
            if len(memo) >= _MEMO_LIMIT:
                memo.clear()
            s = memo[word] = porter.stem(word)
        return s

    return docs.map(lambda terms: None if terms is None else [one(t) for t in terms])


def stem_vocabulary(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """``term, stem`` for every distinct term (the distinct step shrinks the Python work
    to the vocabulary size)."""
    vocab = terms.select(term_col).where(F.col(term_col).isNotNull()).distinct()
    return vocab.select(F.col(term_col).alias("term"), _porter_stem(F.col(term_col)).alias("stem"))


def stemmed_terms(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Replace ``term`` by its stem (column ``stem``).  The vocabulary join is left to
    adaptive execution, which broadcasts it when its measured size allows and otherwise
    shuffles both sides, splitting skewed (very frequent) terms."""
    vocab = stem_vocabulary(terms, term_col)
    return terms.join(vocab.withColumnRenamed("term", term_col), term_col, "inner")


def top_terms(df: DataFrame, id_col: str, text: str, group: str, size: int = 20,
              stem: bool = True, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Per group: the ``size`` terms found in the most documents.

    A document counts a term once (de-duplicated after stemming).  Returns
    ``group, term, doc_count, other_count``; ``other_count`` sums the doc counts of the
    cut terms, so it can exceed the number of documents.  NULL groups are skipped.
    ``id_col`` names the document key; each row is one document.
    """
    base = df.where(F.col(group).isNotNull()).select(group, text)
    terms = analyzed_terms(text, stop_words, distinct=True)
    if stem:
        terms = _porter_stem_arrays(terms)
    toks = base.select(group, F.explode(F.array_distinct(terms)).alias("term"))
    pairs = toks.groupBy(group, "term").agg(F.count(F.lit(1)).alias("doc_count"))
    pairs = pairs.withColumn("parent_count", F.lit(None).cast("bigint"))
    ranked = _top_children(pairs, group, "term", size)
    return ranked.select(group, "term", "doc_count", "other_count")


def relevance(df: DataFrame, id_col: str, text: str, query: str, stop_words: Iterable[str] = STOP_WORDS,
              saturation: float = 1.2, length_weight: float = 0.75) -> DataFrame:
    """``id, score`` of every text that holds a stem of ``query``, by the BM25 formula.

    A stem scores higher the fewer texts hold it, the more often this one does, and the
    shorter this one is against the mean.  Texts are analysed once, to their length and the
    count of each query stem, which are written to the session's shared folder.  A query of
    stop words alone finds nothing.
    """
    spark = df.sparkSession
    asked = spark.range(1).select(_porter_stem_arrays(analyzed_terms(F.lit(query), stop_words)).alias("stems")).first().stems
    asked = sorted(set(asked))
    if not asked:
        return df.select(id_col, F.lit(0.0).alias("score")).where("false")
    texts = df.where(text + " <> ''").select(id_col, _porter_stem_arrays(analyzed_terms(text, stop_words)).alias("stems"))
    counts = [(F.size("stems") - F.size(F.array_remove("stems", q))).alias(f"n{i}") for i, q in enumerate(asked)]
    path = fresh_dir(spark, "term_counts")
    texts.select(F.col(id_col).alias("id"), F.size("stems").alias("length"), *counts).where("length > 0").write.parquet(path)
    rows = spark.read.parquet(path)
    n, mean, *holding = rows.agg(F.count(F.lit(1)), F.avg("length"), *[F.count_if(F.col(f"n{i}") > 0) for i in range(len(asked))]).first()
    score = F.lit(0.0)
    for i, texts_with in enumerate(holding):
        f = F.col(f"n{i}")
        rarity = math.log(1 + (n - texts_with + 0.5) / (texts_with + 0.5))
        score += rarity * (saturation + 1) * f / (f + saturation * (1 - length_weight + length_weight * F.col("length") / (mean or 1.0)))
    return rows.where(F.greatest(*[F.col(f"n{i}") for i in range(len(asked))], F.lit(0)) > 0).select(F.col("id").alias(id_col), score.alias("score"))


def distinctive_terms(df: DataFrame, text: str, group: str, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """``group, stem, doc_count, total_count, score`` of the stems that a larger share of a
    group's texts holds than of all texts.

    ``doc_count`` and ``total_count`` are the texts of the group and of all groups that hold
    the stem.  The score is the gain in share times the ratio of the shares.  NULL groups and
    texts without terms are left out.  Counts are combined before any shuffle, so a group or
    stem that most texts have costs no more than others.
    """
    stems = F.array_distinct(_porter_stem_arrays(analyzed_terms(text, stop_words, distinct=True)))
    texts = df.where(F.col(group).isNotNull()).select(group, stems.alias("stems")).where("size(stems) > 0")
    # The stem NULL stands for the text itself, so that one pass counts both.
    counts = (texts.select(group, F.explode(F.array_append("stems", F.lit(None))).alias("stem"))
              .groupBy(group, "stem").agg(F.count(F.lit(1)).alias("doc_count"))
              .withColumn("total_count", F.sum("doc_count").over(Window.partitionBy("stem"))))
    sizes = counts.where("stem is null").select(group, F.col("doc_count").alias("group_size"), F.col("total_count").alias("size"))
    # Exact products, so that an equally common stem never seems more common.
    r, n, size, total = (F.col(c).cast("decimal(19,0)") for c in ("doc_count", "total_count", "group_size", "size"))
    gain = r * total - n * size
    share = F.col("doc_count") / (F.col("total_count") * F.col("group_size").cast("double") * F.col("group_size"))
    return (counts.where("stem is not null").join(sizes, group).where(gain > 0)
            .select(group, "stem", "doc_count", "total_count", (gain.cast("double") * share).alias("score")))
