"""Review facet jobs against DuckDB over the same tables."""

import pytest

from tessera.plans import reviews as r
from tests.conftest import sf_dir
from tests.sqlcheck import assert_same

CASES = [
    (r.review_missing_counts, r.REVIEW_MISSING_COUNTS_SQL, False),
    (r.review_cardinality, r.REVIEW_CARDINALITY_SQL, False),
    (r.rating_extended_stats, r.RATING_EXTENDED_STATS_SQL, False),
    (r.review_percentiles, r.REVIEW_PERCENTILES_SQL, False),
    (r.department_terms, r.DEPARTMENT_TERMS_SQL, False),
    (r.division_department_terms, r.DIVISION_DEPARTMENT_TERMS_SQL, False),
    (r.class_rating_stats, r.CLASS_RATING_STATS_SQL, False),
    (r.high_rating_feedback_terms, r.HIGH_RATING_FEEDBACK_TERMS_SQL, False),
    (r.class_bucket_selector, r.CLASS_BUCKET_SELECTOR_SQL, False),
    (r.repeated_review_texts, r.REPEATED_REVIEW_TEXTS_SQL, False),
    (r.titled_reviews, r.TITLED_REVIEWS_SQL, False),
    (r.clothing_item_profile, r.CLOTHING_ITEM_PROFILE_SQL, False),
    (r.rating_row_counts, r.RATING_ROW_COUNTS_SQL, False),
    (r.first_review_rows, r.FIRST_REVIEW_ROWS_SQL, True),
    (r.age_histogram, r.AGE_HISTOGRAM_SQL, True),
    (r.age_histogram_class_terms, r.AGE_HISTOGRAM_CLASS_TERMS_SQL, False),
    (r.department_terms_json_export, r.DEPARTMENT_TERMS_JSON_EXPORT_SQL, False),
    (r.review_term_table, r.REVIEW_TERM_TABLE_SQL, False),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[f.__name__ for f, _, _ in CASES])
def test_matches_sql(spark, job, sql, ordered, scale):
    root = sf_dir(scale)
    assert_same(job(spark, root), sql, root, ordered=ordered)
