import pytest

from larder.plans import exploration as ex
from tests.oracle import assert_same, duck

CASES = [
    ("verify_primary_key", ex.verify_primary_key, ex.VERIFY_PRIMARY_KEY_SQL, False),
    ("duplicate_row_count", ex.duplicate_row_count, ex.DUPLICATE_ROW_COUNT_SQL, False),
    ("null_profile", ex.null_profile, ex.NULL_PROFILE_SQL, False),
    ("high_null_columns", ex.high_null_columns, ex.HIGH_NULL_COLUMNS_SQL, True),
    ("describe_strings", ex.describe_strings, ex.DESCRIBE_STRINGS_SQL, False),
    ("country_coverage", ex.country_coverage, ex.COUNTRY_COVERAGE_SQL, False),
    ("core_columns", ex.core_columns, ex.CORE_COLUMNS_SQL, False),
    ("canadian_core_products", ex.canadian_core_products, ex.CANADIAN_CORE_PRODUCTS_SQL, False),
    ("nutrient_name_frequency", ex.nutrient_name_frequency, ex.NUTRIENT_NAME_FREQUENCY_SQL, True),
    ("hash_sample", ex.hash_sample, ex.HASH_SAMPLE_SQL, False),
    ("tag_dimension", ex.tag_dimension, ex.TAG_DIMENSION_SQL, False),
    ("category_dimension", ex.category_dimension, ex.CATEGORY_DIMENSION_SQL, False),
    ("packaging_dimension", ex.packaging_dimension, ex.PACKAGING_DIMENSION_SQL, False),
    ("nutriments_long", ex.nutriments_long, ex.NUTRIMENTS_LONG_SQL, False),
    ("flatten_nutriments", ex.flatten_nutriments, ex.FLATTEN_NUTRIMENTS_SQL, False),
    ("main_language_name", ex.main_language_name, ex.MAIN_LANGUAGE_NAME_SQL, False),
    ("flatten_nutrient_levels", ex.flatten_nutrient_levels, ex.FLATTEN_NUTRIENT_LEVELS_SQL, False),
    ("strip_tag_prefix", ex.strip_tag_prefix, ex.STRIP_TAG_PREFIX_SQL, False),
    ("fill_missing_counts", ex.fill_missing_counts, ex.FILL_MISSING_COUNTS_SQL, False),
    ("null_sentinels", ex.null_sentinels, ex.NULL_SENTINELS_SQL, False),
    ("clean_core_dump", ex.clean_core_dump, ex.CLEAN_CORE_DUMP_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_export_job_matches_reference_sql(spark, request, which, name, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), ordered=ordered)
