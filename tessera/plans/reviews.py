"""Garment review facets: top terms with remainders, nested terms, statistics,
percentiles, histograms, distinct counts, missing counts and text term statistics.

The empty string is a value throughout: it forms a bucket, is a distinct value and is
not missing.  One clothing item holds a large share of the rows, so every per-key
result is produced by aggregations that combine map-side before shuffling.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.predicates import not_blank
from tessera.functions.text import STOP_WORDS, TOKEN_PATTERN, keyword
from tessera.operators import facets, text
from tessera.operators.ordering import top_k
from tessera.session import fresh_dir
from tessera.sources.sinks import write_json
from tessera.sources.tables import read_table

REVIEW_FIELDS = ["clothing_id", "age", "title", "review_text", "rating", "recommended",
                 "positive_feedback", "division_name", "department_name", "class_name"]
FACET_FIELDS = ["division_name", "department_name", "class_name", "clothing_id"]


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "garment_reviews")


def _terms_sql(key: str, source: str = "garment_reviews", where: str = "", size: int = 10,
               metrics: str = "", keep: str = "") -> str:
    cond = f"{key} IS NOT NULL" + (f" AND {where}" if where else "")
    mcols = "".join(f", {m.split(' AS ')[-1]}" for m in metrics.split(",") if m.strip()) if metrics else ""
    return f"""
WITH b AS (SELECT {key} AS key, COUNT(*) AS doc_count{(', ' + metrics) if metrics else ''}
           FROM {source} WHERE {cond} GROUP BY {key}),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY doc_count DESC, key) AS rn FROM b)
SELECT key, doc_count::BIGINT AS doc_count{mcols},
       (SELECT COALESCE(SUM(doc_count), 0) FROM r WHERE rn > {size})::BIGINT AS other_count
FROM r WHERE rn <= {size}{(' AND ' + keep) if keep else ''}
"""


def review_missing_counts_of(rev: DataFrame) -> DataFrame:
    """Rows with no value, per review field, in one pass ('' is a value)."""
    return facets.missing_counts(rev, REVIEW_FIELDS)


def review_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows with no value, per review field, in one pass ('' is a value)."""
    return review_missing_counts_of(_reviews(spark, root))


REVIEW_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing FROM garment_reviews"
    for c in REVIEW_FIELDS)


def review_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values of each facet field."""
    return facets.cardinality(_reviews(spark, root), FACET_FIELDS)


REVIEW_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c})::BIGINT AS distinct_values FROM garment_reviews"
    for c in FACET_FIELDS)

APPROX_FIELDS = ["clothing_id", "review_text", "title", "age"]


def review_cardinality_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct counts (relative standard error ``rsd``) for fields too large to
    count exactly: HyperLogLog sketches, one fixed-size sketch per task, merged without a
    shuffle of the values."""
    return facets.cardinality(_reviews(spark, root), APPROX_FIELDS, rsd=rsd, value_name="estimate")


def rating_extended_stats_of(rev: DataFrame) -> DataFrame:
    """Extended statistics of the rating."""
    return facets.extended_stats(rev, "rating")


def rating_extended_stats(spark: SparkSession, root: str) -> DataFrame:
    """Extended statistics of the rating."""
    return rating_extended_stats_of(_reviews(spark, root))


RATING_EXTENDED_STATS_SQL = """
SELECT COUNT(rating)::BIGINT AS count, MIN(rating)::DOUBLE AS min, MAX(rating)::DOUBLE AS max,
       AVG(rating)::DOUBLE AS avg, SUM(rating)::DOUBLE AS sum,
       SUM(rating::DOUBLE * rating)::DOUBLE AS sum_of_squares,
       VAR_POP(rating) AS variance, VAR_POP(rating) AS variance_population,
       VAR_SAMP(rating) AS variance_sampling, STDDEV_POP(rating) AS std_deviation,
       STDDEV_POP(rating) AS std_deviation_population, STDDEV_SAMP(rating) AS std_deviation_sampling,
       AVG(rating) + 2 * STDDEV_POP(rating) AS upper, AVG(rating) - 2 * STDDEV_POP(rating) AS lower,
       AVG(rating) + 2 * STDDEV_SAMP(rating) AS upper_sampling,
       AVG(rating) - 2 * STDDEV_SAMP(rating) AS lower_sampling
FROM garment_reviews
"""


def review_percentiles_of(rev: DataFrame) -> DataFrame:
    """Exact median rating and exact age quartiles (linear interpolation)."""
    return facets.percentiles(rev, {"rating": [50], "age": [25, 50, 75]})


def review_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median rating and exact age quartiles (linear interpolation)."""
    return review_percentiles_of(_reviews(spark, root))


REVIEW_PERCENTILES_SQL = """
SELECT 'rating' AS column_name, 50 AS percent, QUANTILE_CONT(rating, 0.5)::DOUBLE AS value FROM garment_reviews
UNION ALL SELECT 'age', 25, QUANTILE_CONT(age, 0.25)::DOUBLE FROM garment_reviews
UNION ALL SELECT 'age', 50, QUANTILE_CONT(age, 0.5)::DOUBLE FROM garment_reviews
UNION ALL SELECT 'age', 75, QUANTILE_CONT(age, 0.75)::DOUBLE FROM garment_reviews
"""

APPROX_PERCENTS = [1, 5, 25, 50, 75, 95, 99]


def age_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Age percentiles from a mergeable quantile sketch (rank error 1 / accuracy); the
    values are ages present in the data and do not decrease with the percent."""
    out = facets.percentiles(_reviews(spark, root), {"age": APPROX_PERCENTS}, accuracy=accuracy)
    return out.select("percent", F.col("value").cast("int").alias("value"))


def department_terms_of(rev: DataFrame, size: int = 10) -> DataFrame:
    """The most frequent department names with the remainder of cut buckets."""
    return facets.terms(rev, "department_name", size)


def department_terms(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """The most frequent department names with the remainder of cut buckets."""
    return department_terms_of(_reviews(spark, root), size)


DEPARTMENT_TERMS_SQL = _terms_sql("department_name")


def division_department_terms_of(rev: DataFrame) -> DataFrame:
    """Top departments inside each top division, remainders at both levels."""
    return facets.nested_terms(rev, "division_name", "department_name", (10, 10))


def division_department_terms(spark: SparkSession, root: str) -> DataFrame:
    """Top departments inside each top division, remainders at both levels."""
    return division_department_terms_of(_reviews(spark, root))


DIVISION_DEPARTMENT_TERMS_SQL = """
WITH p AS (SELECT division_name AS parent, COUNT(*) AS parent_count FROM garment_reviews
           WHERE division_name IS NOT NULL GROUP BY 1),
tp AS (SELECT * FROM p ORDER BY parent_count DESC, parent LIMIT 10),
c AS (SELECT division_name AS parent, department_name AS key, COUNT(*) AS doc_count
      FROM garment_reviews WHERE division_name IN (SELECT parent FROM tp) AND department_name IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY parent ORDER BY doc_count DESC, key) AS rn FROM c)
SELECT r.parent, tp.parent_count::BIGINT AS parent_count, r.key, r.doc_count::BIGINT AS doc_count,
       (SELECT COALESCE(SUM(r2.doc_count), 0) FROM r r2 WHERE r2.parent = r.parent AND r2.rn > 10)::BIGINT AS other_count
FROM r JOIN tp ON r.parent = tp.parent WHERE r.rn <= 10
"""


def class_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Top classes with count, min, max, mean and sum of the rating."""
    return class_rating_stats_of(_reviews(spark, root))


def class_rating_stats_of(rev: DataFrame) -> DataFrame:
    """Top classes with count, min, max, mean and sum of the rating."""
    r = F.col("rating").cast("double")
    return facets.terms(rev, "class_name", 10, metrics={
        "rating_count": F.count(r), "rating_min": F.min(r), "rating_max": F.max(r),
        "rating_avg": F.avg(r), "rating_sum": F.sum(r)})


CLASS_RATING_STATS_SQL = _terms_sql(
    "class_name", metrics="COUNT(rating)::BIGINT AS rating_count, MIN(rating)::DOUBLE AS rating_min, "
    "MAX(rating)::DOUBLE AS rating_max, AVG(rating)::DOUBLE AS rating_avg, SUM(rating)::DOUBLE AS rating_sum")


def high_rating_feedback_terms(spark: SparkSession, root: str) -> DataFrame:
    """Among reviews rated 4 or more, top classes and how many carry a feedback count."""
    return high_rating_feedback_terms_of(_reviews(spark, root))


def high_rating_feedback_terms_of(rev: DataFrame) -> DataFrame:
    """Among reviews rated 4 or more, top classes and how many carry a feedback count."""
    return facets.terms(rev.where(F.col("rating") >= 4), "class_name", 10,
                        metrics={"feedback_count": F.count("positive_feedback")})


HIGH_RATING_FEEDBACK_TERMS_SQL = _terms_sql(
    "class_name", where="rating >= 4", metrics="COUNT(positive_feedback)::BIGINT AS feedback_count")


def class_bucket_selector(spark: SparkSession, root: str, threshold: float = 4.2) -> DataFrame:
    """Top-10 classes kept only when their mean rating reaches ``threshold``; the
    selector runs after the cut, so the remainder ignores it."""
    return class_bucket_selector_of(_reviews(spark, root), threshold)


def class_bucket_selector_of(rev: DataFrame, threshold: float = 4.2) -> DataFrame:
    """Top-10 classes kept only when their mean rating reaches ``threshold``."""
    return facets.terms(rev, "class_name", 10,
                        metrics={"rating_avg": F.avg(F.col("rating").cast("double"))},
                        keep=F.col("rating_avg") >= threshold)


CLASS_BUCKET_SELECTOR_SQL = _terms_sql(
    "class_name", metrics="AVG(rating)::DOUBLE AS rating_avg", keep="rating_avg >= 4.2")


def repeated_review_texts(spark: SparkSession, root: str, ignore_above: int = 256) -> DataFrame:
    """Most frequent whole texts as keyword facet values; long texts count as missing."""
    rev = _reviews(spark, root).select(keyword("review_text", ignore_above).alias("keyword"))
    top = facets.terms(rev, "keyword", 10, key_name="keyword")
    # The missing count is one more bucket-free aggregate over the same rows.
    missing = rev.agg(F.count_if(F.col("keyword").isNull()).alias("missing"))
    return facets.attach_row(top, missing).select("keyword", "doc_count", "other_count", "missing")


REPEATED_REVIEW_TEXTS_SQL = """
WITH k AS (SELECT CASE WHEN LENGTH(review_text) <= 256 THEN review_text END AS keyword FROM garment_reviews),
b AS (SELECT keyword, COUNT(*) AS doc_count FROM k WHERE keyword IS NOT NULL GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY doc_count DESC, keyword) AS rn FROM b)
SELECT keyword, doc_count::BIGINT AS doc_count,
       (SELECT COALESCE(SUM(doc_count), 0) FROM r WHERE rn > 10)::BIGINT AS other_count,
       (SELECT COUNT(*) FROM k WHERE keyword IS NULL)::BIGINT AS missing
FROM r WHERE rn <= 10
"""


def titled_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose title is neither NULL nor ''."""
    return _reviews(spark, root).where(not_blank("title")).select("review_id", "title")


TITLED_REVIEWS_SQL = """
SELECT review_id, title FROM garment_reviews WHERE title IS NOT NULL AND title <> ''
"""


def clothing_item_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per clothing item: reviews, mean rating, share recommended, total feedback."""
    rec = F.col("recommended")
    return _reviews(spark, root).groupBy("clothing_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("rating").cast("double")).alias("rating_avg"),
        F.try_divide(F.count_if(rec), F.count(rec)).cast("double").alias("recommended_share"),
        F.coalesce(F.sum("positive_feedback"), F.lit(0)).cast("bigint").alias("feedback_total"))


CLOTHING_ITEM_PROFILE_SQL = """
SELECT clothing_id, COUNT(*)::BIGINT AS reviews, AVG(rating)::DOUBLE AS rating_avg,
       (COUNT(*) FILTER (WHERE recommended) / NULLIF(COUNT(recommended), 0))::DOUBLE AS recommended_share,
       COALESCE(SUM(positive_feedback), 0)::BIGINT AS feedback_total
FROM garment_reviews GROUP BY clothing_id
"""


def rating_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """All reviews and those matching rating and recommendation predicates, one pass."""
    r = F.col("rating")
    return facets.counts(_reviews(spark, root), {
        "rated_1": r == 1, "rated_4_or_more": r >= 4,
        "recommended_low": (r <= 2) & F.col("recommended")})


RATING_ROW_COUNTS_SQL = """
SELECT COUNT(*)::BIGINT AS total, COUNT(*) FILTER (WHERE rating = 1)::BIGINT AS rated_1,
       COUNT(*) FILTER (WHERE rating >= 4)::BIGINT AS rated_4_or_more,
       COUNT(*) FILTER (WHERE rating <= 2 AND recommended)::BIGINT AS recommended_low
FROM garment_reviews
"""


def first_review_rows_of(rev: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` reviews by id, all columns (a top-k, not a full sort)."""
    return top_k(rev, ["review_id"], n)


def first_review_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` reviews by id, all columns (a top-k, not a full sort)."""
    return first_review_rows_of(_reviews(spark, root), n)


FIRST_REVIEW_ROWS_SQL = "SELECT * FROM garment_reviews ORDER BY review_id LIMIT 10"


def age_histogram_of(rev: DataFrame, interval: int = 10) -> DataFrame:
    """Reviewer counts per ten-year bucket, empty inner buckets filled with zero."""
    return facets.histogram(rev, "age", interval).orderBy("key")


def age_histogram(spark: SparkSession, root: str, interval: int = 10) -> DataFrame:
    """Reviewer counts per ten-year bucket, empty inner buckets filled with zero."""
    return age_histogram_of(_reviews(spark, root), interval)


AGE_HISTOGRAM_SQL = """
WITH b AS (SELECT FLOOR(age / 10)::BIGINT AS b, COUNT(*) AS n FROM garment_reviews WHERE age IS NOT NULL GROUP BY 1),
g AS (SELECT UNNEST(GENERATE_SERIES((SELECT MIN(b) FROM b), (SELECT MAX(b) FROM b))) AS b)
SELECT (g.b * 10)::DOUBLE AS key, COALESCE(b.n, 0)::BIGINT AS doc_count
FROM g LEFT JOIN b ON g.b = b.b ORDER BY key
"""


def age_histogram_class_terms_of(rev: DataFrame, interval: int = 10, size: int = 3) -> DataFrame:
    """Top classes inside each occupied ten-year age bucket."""
    return facets.histogram_terms(rev, "age", interval, "class_name", size, inner_name="class_name")


def age_histogram_class_terms(spark: SparkSession, root: str, interval: int = 10,
                              size: int = 3) -> DataFrame:
    """Top classes inside each occupied ten-year age bucket."""
    return age_histogram_class_terms_of(_reviews(spark, root), interval, size)


AGE_HISTOGRAM_CLASS_TERMS_SQL = """
WITH rows AS (SELECT FLOOR(age / 10)::BIGINT AS b, class_name FROM garment_reviews WHERE age IS NOT NULL),
bc AS (SELECT b, COUNT(*) AS bucket_count FROM rows GROUP BY b),
c AS (SELECT b, class_name, COUNT(*) AS doc_count FROM rows WHERE class_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY b ORDER BY doc_count DESC, class_name) AS rn FROM c)
SELECT (r.b * 10)::DOUBLE AS key, bc.bucket_count::BIGINT AS bucket_count, r.class_name,
       r.doc_count::BIGINT AS doc_count,
       (SELECT COALESCE(SUM(r2.doc_count), 0) FROM r r2 WHERE r2.b = r.b AND r2.rn > 3)::BIGINT AS other_count
FROM r JOIN bc ON r.b = bc.b WHERE r.rn <= 3
"""


def department_terms_json_export(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Save the department facet as JSON lines, then read the folder back."""
    dest = dest or fresh_dir(spark, "department_terms_json")
    result = department_terms(spark, root)
    write_json(result, dest)
    return spark.read.schema(result.schema).json(dest)


DEPARTMENT_TERMS_JSON_EXPORT_SQL = DEPARTMENT_TERMS_SQL


def review_term_table(spark: SparkSession, root: str) -> DataFrame:
    """Analyzed terms of every review text with their positions (no stemming)."""
    return text.term_table(_reviews(spark, root), "review_id", "review_text")


_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)
REVIEW_TERM_TABLE_SQL = f"""
WITH t AS (
  SELECT review_id,
         LIST_FILTER(LIST_TRANSFORM(REGEXP_EXTRACT_ALL(LOWER(review_text), '{TOKEN_PATTERN.replace("'", "''")}'),
                                    lambda x: REGEXP_REPLACE(x, '[''’]s$', '')),
                     lambda x: NOT LIST_CONTAINS([{_STOP_LIST}], x)) AS terms
  FROM garment_reviews WHERE review_text IS NOT NULL)
SELECT review_id, (GENERATE_SUBSCRIPTS(terms, 1) - 1)::INTEGER AS position, UNNEST(terms) AS term FROM t
"""


def review_stem_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct analyzed term of the review texts with its Porter stem."""
    terms = text.term_table(_reviews(spark, root), "review_id", "review_text")
    return text.stem_vocabulary(terms)


def review_relevance_search(spark: SparkSession, root: str, phrase: str = "The fabric shrank in the wash") -> DataFrame:
    """Every review whose text holds a word of ``phrase``, in any form, with its relevance."""
    return text.relevance(_reviews(spark, root), "review_id", "review_text", phrase)


def review_distinctive_terms(spark: SparkSession, root: str) -> DataFrame:
    """The stems found more often in the reviews of one rating than in all."""
    return text.distinctive_terms(_reviews(spark, root), "review_text", "rating")


def review_top_terms_by_rating_of(rev: DataFrame, size: int = 20) -> DataFrame:
    """Per rating, the stems found in the most reviews, with the cut-off remainder."""
    out = text.top_terms(rev, "review_id", "review_text", "rating", size)
    return out.select("rating", F.col("term").alias("stem"), "doc_count", "other_count")


def review_top_terms_by_rating(spark: SparkSession, root: str, size: int = 20) -> DataFrame:
    """Per rating, the stems found in the most reviews, with the cut-off remainder."""
    return review_top_terms_by_rating_of(_reviews(spark, root), size)


def _rating_summary(rev: DataFrame) -> DataFrame:
    """Extended statistics of the rating, with its median."""
    return facets.attach_row(rating_extended_stats_of(rev), rev.agg(F.percentile("rating", F.lit(0.5)).alias("median")))


def _poorly_rated_classes(rev: DataFrame) -> DataFrame:
    """Of the ten most frequent classes, those with a mean below 1.5 over more than 100 ratings."""
    return facets.terms(rev, "class_name", 10, keep=(F.col("rating_avg") < 1.5) & (F.col("rating_count") > 100),
                        metrics={"rating_avg": F.avg(F.col("rating").cast("double")), "rating_count": F.count("rating")})


def _facet_requests() -> dict:
    """The saved requests over the review table: number -> (request, job of the reviews that
    pass the request's filter).  ``equal`` and ``at_least`` filter by rating."""
    def distinct(c: str):
        return {"cardinality": c}, lambda rev: facets.cardinality(rev, [c])

    def top_words(rating: int):
        return {"equal": {"rating": rating}, "terms": "review_text", "size": 20}, review_top_terms_by_rating_of

    return {
        "1-2": ({"sort": "review_id", "size": 10}, first_review_rows_of),
        "2-1": distinct("division_name"), "2-2": distinct("department_name"), "2-3": distinct("class_name"), "2-4": distinct("clothing_id"),
        "2-5": ({"terms": "division_name", "inner": "department_name"}, division_department_terms_of),
        "2-6": ({"terms": "department_name", "size": 10}, department_terms_of),
        "3-0": ({"missing": REVIEW_FIELDS}, review_missing_counts_of),
        "4-1": ({"histogram": "age", "interval": 20}, lambda rev: age_histogram_of(rev, 20)),
        "4-2": ({"extended_stats": "rating", "percentiles": [50]}, _rating_summary),
        "4-3": ({"terms": "class_name", "stats": "rating"}, class_rating_stats_of),
        "4-4": ({"histogram": "age", "interval": 20, "terms": "class_name", "size": 3}, lambda rev: age_histogram_class_terms_of(rev, 20)),
        "5-1": top_words(5), "5-2": top_words(1),
        "5-3": ({"at_least": {"rating": 4}, "terms": "class_name", "value_count": "positive_feedback"}, high_rating_feedback_terms_of),
        "5-4": ({"terms": "class_name", "bucket_selector": "rating_avg < 1.5 and rating_count > 100"}, _poorly_rated_classes),
    }


def _matches(request: dict) -> Column:
    """True for the reviews that pass a request's filter."""
    for word, test in (("equal", Column.__eq__), ("at_least", Column.__ge__)):
        for column, value in request.get(word, {}).items():
            return F.coalesce(test(F.col(column), value), F.lit(False))
    return F.lit(True)


def write_facet_report(reviews: DataFrame, dest: str, parallel: int = 4) -> dict[str, StructType]:
    """Run every saved facet request and write it and its result as JSON to
    ``q_<number>_request.json`` and ``q_<number>_response.json`` in ``dest``, replacing an
    earlier report.  Returns the columns of each result.

    The review table is read once: its rows are kept (memory, spilling to disk) for the
    whole report, so the requests do not each scan the table again; a lost block is
    recomputed from the table.  The requests are independent jobs, submitted ``parallel``
    at a time so that small ones share the cluster.
    """
    spark, rev = reviews.sparkSession, reviews.persist(StorageLevel.MEMORY_AND_DISK)

    def run(item):
        number, (request, job) = item
        spark.createDataFrame([(json.dumps(request, sort_keys=True),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{dest}/q_{number}_request.json")
        result = job(rev.where(_matches(request)) if "equal" in request or "at_least" in request else rev)
        write_json(result, f"{dest}/q_{number}_response.json")
        return number, result.schema

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            return dict(pool.map(run, _facet_requests().items()))
    finally:
        rev.unpersist()


def review_facet_report(spark: SparkSession, root: str, dest: str | None = None,
                        parallel: int = 4) -> DataFrame:
    """Write the facet report; one row per request: number, result rows and the result's path."""
    dest = dest or fresh_dir(spark, "review_facets")
    summary = None
    for number, schema in write_facet_report(_reviews(spark, root), dest, parallel).items():
        path = f"{dest}/q_{number}_response.json"
        n = spark.read.schema(schema).json(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(number).alias("request"), "rows", F.lit(path).alias("path"))
        summary = n if summary is None else summary.unionByName(n)
    return summary


def review_facet_report_layout(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the facet report; per request the files it wrote, relative to the report's
    folder, and how many reviews pass its filter."""
    reviews = _reviews(spark, root)
    write_facet_report(reviews, dest or fresh_dir(spark, "review_facets"))
    requests = {number: request for number, (request, _) in _facet_requests().items()}
    counts = reviews.agg(*[F.count_if(_matches(r)).alias(n) for n, r in requests.items()])
    rows = [F.struct(F.lit(n).alias("request"), F.lit(f"q_{n}_request.json").alias("request_path"),
                     F.lit(f"q_{n}_response.json").alias("response_path"), F.col(n).alias("matched")) for n in requests]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


REVIEW_FACET_REPORT_LAYOUT_SQL = """
WITH r AS (SELECT UNNEST(['1-2', '2-1', '2-2', '2-3', '2-4', '2-5', '2-6', '3-0', '4-1', '4-2', '4-3', '4-4', '5-1', '5-2', '5-3', '5-4']) AS request)
SELECT request, 'q_' || request || '_request.json' AS request_path, 'q_' || request || '_response.json' AS response_path,
       CASE request WHEN '5-1' THEN (SELECT COUNT(*) FROM garment_reviews WHERE rating = 5)
                    WHEN '5-2' THEN (SELECT COUNT(*) FROM garment_reviews WHERE rating = 1)
                    WHEN '5-3' THEN (SELECT COUNT(*) FROM garment_reviews WHERE rating >= 4)
                    ELSE (SELECT COUNT(*) FROM garment_reviews) END::BIGINT AS matched FROM r
"""
