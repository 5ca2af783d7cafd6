"""Landed-line batch jobs against DuckDB over the same tables."""

import pytest

from tessera.plans import landed as ld
from tessera.plans import sales
from tests.conftest import sf_dir
from tests.sqlcheck import assert_same

CASES = [
    (ld.landed_file_inventory, ld.LANDED_FILE_INVENTORY_SQL),
    (ld.review_csv_typed_load, ld.REVIEW_CSV_TYPED_LOAD_SQL),
    (ld.review_csv_strings_load, ld.REVIEW_CSV_STRINGS_LOAD_SQL),
    (ld.log_archive_by_day, ld.LOG_ARCHIVE_BY_DAY_SQL),
    (sales.line_price_percentiles, sales.LINE_PRICE_PERCENTILES_SQL),
    (ld.order_items_unwind, ld.ORDER_ITEMS_UNWIND_SQL),
    (ld.order_country_revenue, ld.ORDER_COUNTRY_REVENUE_SQL),
    (ld.log_program_error_share, ld.LOG_PROGRAM_ERROR_SHARE_SQL),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, job, sql, scale):
    root = sf_dir(scale)
    assert_same(job(spark, root), sql, root)
