"""Kennel ledger jobs against DuckDB over the same tables."""

import pytest

from tessera.plans import kennel as k
from tests.conftest import sf_dir
from tests.sqlcheck import assert_same

CASES = [
    (k.kennel_clean_strings, k.KENNEL_CLEAN_STRINGS_SQL),
    (k.kennel_recode_flags, k.KENNEL_RECODE_FLAGS_SQL),
    (k.kennel_breed_canonical, k.KENNEL_BREED_CANONICAL_SQL),
    (k.kennel_address_split, k.KENNEL_ADDRESS_SPLIT_SQL),
    (k.kennel_sold_date_parse, k.KENNEL_SOLD_DATE_PARSE_SQL),
    (k.kennel_client_merge, k.KENNEL_CLIENT_MERGE_SQL),
    (k.kennel_client_dimension, k.KENNEL_CLIENT_DIMENSION_SQL),
    (k.kennel_row_checks, k.KENNEL_ROW_CHECKS_SQL),
    (k.kennel_schema_migrate, k.KENNEL_SCHEMA_MIGRATE_SQL),
    (k.kennel_breed_sales, k.KENNEL_BREED_SALES_SQL),
    (k.kennel_dog_register, k.KENNEL_DOG_REGISTER_SQL),
    (k.kennel_cleanup_migration_counts, k.KENNEL_CLEANUP_MIGRATION_COUNTS_SQL),
    (k.kennel_client_history, k.KENNEL_CLIENT_HISTORY_SQL),
    (k.kennel_duplicate_sales, k.KENNEL_DUPLICATE_SALES_SQL),
]


@pytest.mark.parametrize("scale", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, job, sql, scale):
    root = sf_dir(scale)
    assert_same(job(spark, root), sql, root)
