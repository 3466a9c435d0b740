"""Exploration jobs over the nested catalogue export: profiles and reshapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import cleaning
from larder.functions.cleaning import COUNT_COLUMNS, EXPORT_SENTINELS, null_if_in
from larder.functions.cleaning import strip_tag_prefix as strip_prefix
from larder.operators import dimensions, profiling, sampling
from larder.sources.files import read_table, scan_parquet_head as head, write_version
from larder.sources.sinks import materialize_table


# Reference SQL (DuckDB) for the export jobs.
_CORE = ", ".join(dimensions.CORE_COLUMNS)

# The export's columns, in table order, and its text columns.
EXPORT_COLUMNS = (
    "code", "lang", "product_name", "brands", "quantity", "serving_size", "categories", "categories_tags",
    "categories_properties", "nutriscore_grade", "nutriscore_score", "ecoscore_grade", "ecoscore_data", "nova_group",
    "additives_n", "ingredients_n", "ingredients_from_palm_oil_n", "ingredients", "countries_tags",
    "food_groups_tags", "nutrient_levels_tags", "allergens_tags", "traces_tags", "additives_tags",
    "ingredients_analysis_tags", "ingredients_tags", "packaging_tags", "origins_tags", "origins", "packagings",
    "nutriments", "compared_to_category", "creator", "created_t", "last_modified_t", "popularity_key", "scans_n",
    "unique_scans_n", "obsolete",
)
EXPORT_TEXT_COLUMNS = ("code", "lang", "brands", "quantity", "serving_size", "categories", "nutriscore_grade",
                       "ecoscore_grade", "ecoscore_data", "ingredients", "origins", "compared_to_category", "creator")

VERIFY_PRIMARY_KEY_SQL = """
SELECT count(*) AS row_count,
       count(DISTINCT code) + CASE WHEN count(*) > count(code) THEN 1 ELSE 0 END AS distinct_codes,
       count(DISTINCT code) + CASE WHEN count(*) > count(code) THEN 1 ELSE 0 END = count(*) AS is_unique,
       count(*) > count(code) AS has_nulls
FROM product_dump
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM product_dump GROUP BY ALL HAVING count(*) > 1)
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(EXPORT_COLUMNS))

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM product_dump"
    for i, c in enumerate(EXPORT_COLUMNS)
)

HIGH_NULL_COLUMNS_SQL = f"""
SELECT column_name, null_count, null_pct FROM ({NULL_PROFILE_SQL}) WHERE null_pct > 80
ORDER BY null_pct DESC, column_name
"""

DESCRIBE_STRINGS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS null_count, min({c}) AS min, "
    f"max({c}) AS max FROM product_dump"
    for c in EXPORT_TEXT_COLUMNS
)

COUNTRY_COVERAGE_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE coalesce(list_contains(countries_tags, 'en:canada'), false)) AS tagged_rows,
       round(100.0 * tagged_rows / nullif(total_rows, 0), 1) AS tagged_pct
FROM product_dump
"""

CORE_COLUMNS_SQL = f"SELECT {_CORE} FROM product_dump"

CANADIAN_CORE_PRODUCTS_SQL = """
SELECT code, brands, nutriscore_grade, nova_group, countries_tags FROM product_dump
WHERE coalesce(list_contains(countries_tags, 'en:canada'), false)
"""

NUTRIENT_NAME_FREQUENCY_SQL = """
SELECT name, count(*) AS entry_count
FROM (SELECT unnest(nutriments).name AS name FROM product_dump) WHERE name IS NOT NULL
GROUP BY name ORDER BY entry_count DESC, name LIMIT 20
"""

HASH_SAMPLE_SQL = """
SELECT code, md5(code) AS code_hash, brands, nutriscore_grade FROM product_dump
ORDER BY code_hash NULLS LAST, code LIMIT 50000
"""

TAG_DIMENSION_SQL = " UNION ".join(
    f"SELECT code, '{c[:-5]}' AS tag_type, tag FROM (SELECT code, unnest({c}) AS tag FROM product_dump "
    f"WHERE code IS NOT NULL) WHERE tag IS NOT NULL"
    for c in dimensions.TAG_LISTS
)

_DISTINCT_ROWS = "(SELECT DISTINCT * FROM product_dump WHERE code IS NOT NULL)"

CATEGORY_DIMENSION_SQL = f"""
SELECT code, CAST(i AS INTEGER) AS position, categories_tags[i + 1] AS category_tag,
       categories_properties.agribalyse_food_code AS agribalyse_food_code,
       categories_properties.ciqual_food_code AS ciqual_food_code, categories_properties.group_code AS group_code
FROM {_DISTINCT_ROWS} d, unnest(range(len(d.categories_tags))) AS r(i)
WHERE categories_tags[i + 1] IS NOT NULL
"""

PACKAGING_DIMENSION_SQL = f"""
SELECT code, CAST(i AS INTEGER) AS position, packagings[i + 1].material AS material, packagings[i + 1].shape AS shape,
       packagings[i + 1].number_of_units AS number_of_units, packagings[i + 1].recycling AS recycling
FROM {_DISTINCT_ROWS} d, unnest(range(len(d.packagings))) AS r(i)
WHERE packagings[i + 1] IS NOT NULL
"""

NUTRIMENTS_LONG_SQL = f"""
SELECT code, CAST(i AS INTEGER) AS position, nutriments[i + 1].name AS name, nutriments[i + 1].value AS value,
       nutriments[i + 1]."100g" AS per_100g, nutriments[i + 1].serving AS serving, nutriments[i + 1].unit AS unit
FROM {_DISTINCT_ROWS} d, unnest(range(len(d.nutriments))) AS r(i)
WHERE nutriments[i + 1] IS NOT NULL AND nutriments[i + 1].name IS NOT NULL
"""

FLATTEN_NUTRIMENTS_SQL = "SELECT code, " + ", ".join(
    f"list_filter(nutriments, lambda x: x.name = '{n}')[1].\"100g\" AS {n.replace('-', '_')}_100g"
    for n in dimensions.FLAT_NUTRIENTS
) + " FROM product_dump"

_MAIN_NAME = """coalesce(list_filter(product_name, lambda x: x.lang = 'main')[1],
                list_filter(product_name, lambda x: x.lang = lang)[1], product_name[1]).text"""

MAIN_LANGUAGE_NAME_SQL = f"SELECT code, {_MAIN_NAME} AS product_name FROM product_dump"

_LEVELS = "array_to_string(list_sort(list_filter(nutrient_levels_tags, lambda x: x IS NOT NULL)), ',')"

FLATTEN_NUTRIENT_LEVELS_SQL = f"SELECT code, {_LEVELS} AS nutrient_levels FROM product_dump"

_STRIP = """CASE WHEN compared_to_category = 'en:null' THEN NULL
                 WHEN starts_with(compared_to_category, 'en:') THEN substr(compared_to_category, 4)
                 ELSE compared_to_category END"""

STRIP_TAG_PREFIX_SQL = f"SELECT code, {_STRIP} AS compared_to_category FROM product_dump"

FILL_MISSING_COUNTS_SQL = """
SELECT code, coalesce(additives_n, 0) AS additives_n, coalesce(ingredients_n, 0) AS ingredients_n,
       coalesce(ingredients_from_palm_oil_n, 0) AS ingredients_from_palm_oil_n, coalesce(scans_n, 0) AS scans_n,
       coalesce(unique_scans_n, 0) AS unique_scans_n, nova_group, nutriscore_score
FROM product_dump
"""

NULL_SENTINELS_SQL = """
SELECT code, nullif(brands, '') AS brands, nullif(quantity, '') AS quantity, nullif(origins, '') AS origins,
       CASE WHEN nutriscore_grade IN ('unknown', 'not-applicable') THEN NULL ELSE nutriscore_grade END
           AS nutriscore_grade,
       nullif(ecoscore_grade, 'unknown') AS ecoscore_grade
FROM product_dump
"""

CLEAN_CORE_DUMP_SQL = f"""
SELECT code, {_MAIN_NAME} AS product_name, nullif(brands, '') AS brands, nullif(quantity, '') AS quantity,
       CASE WHEN nutriscore_grade IN ('unknown', 'not-applicable') THEN NULL ELSE nutriscore_grade END
           AS nutriscore_grade,
       nullif(ecoscore_grade, 'unknown') AS ecoscore_grade, {_STRIP} AS compared_to_category,
       coalesce(additives_n, 0) AS additives_n, coalesce(ingredients_n, 0) AS ingredients_n, nova_group,
       to_timestamp(created_t) AS created_at, to_timestamp(last_modified_t) AS last_modified_at,
       {_LEVELS} AS nutrient_levels,
       list_filter(nutriments, lambda x: x.name = 'energy-kcal')[1]."100g" AS energy_kcal_100g,
       list_filter(nutriments, lambda x: x.name = 'fat')[1]."100g" AS fat_100g,
       list_filter(nutriments, lambda x: x.name = 'sugars')[1]."100g" AS sugars_100g,
       list_filter(nutriments, lambda x: x.name = 'proteins')[1]."100g" AS proteins_100g,
       list_filter(nutriments, lambda x: x.name = 'salt')[1]."100g" AS salt_100g,
       coalesce(list_contains(countries_tags, 'en:canada'), false) AS is_canadian
FROM {_DISTINCT_ROWS}
"""


EXPORT_NUMERIC_COLUMNS = ("nutriscore_score", "nova_group", "additives_n", "ingredients_n",
                          "ingredients_from_palm_oil_n", "created_t", "last_modified_t", "popularity_key", "scans_n",
                          "unique_scans_n")


def _quartile_sql(column: str, p: str) -> str:
    values = f"list_sort(list(CAST({column} AS DOUBLE)) FILTER (WHERE {column} IS NOT NULL))"
    return f"{values}[CAST(ceil({p} * count({column})) AS BIGINT)]"


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS null_count, "
    f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS std, min(CAST({c} AS DOUBLE)) AS min, "
    f"{_quartile_sql(c, '0.25')} AS q25, {_quartile_sql(c, '0.5')} AS q50, {_quartile_sql(c, '0.75')} AS q75, "
    f"max(CAST({c} AS DOUBLE)) AS max FROM product_dump"
    for c in EXPORT_NUMERIC_COLUMNS
)

PARSE_ECOSCORE_DATA_SQL = """
SELECT code,
       CASE WHEN json_type(d, '$.status') = 'VARCHAR' THEN d->>'$.status' END AS ecoscore_status,
       CASE WHEN json_type(d, '$.score') IN ('BIGINT', 'UBIGINT') THEN CAST(d->>'$.score' AS BIGINT) END
           AS ecoscore_score,
       CASE WHEN json_type(d, '$.agribalyse.co2_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(d->>'$.agribalyse.co2_total' AS DOUBLE) END AS co2_total,
       CASE WHEN json_type(d, '$.adjustments.origins_of_ingredients.epi_score') IN ('BIGINT', 'UBIGINT')
            THEN CAST(d->>'$.adjustments.origins_of_ingredients.epi_score' AS BIGINT) END AS epi_score
FROM (SELECT code, CASE WHEN coalesce(try(json_valid(ecoscore_data) AND json_type(ecoscore_data) = 'OBJECT'), false)
                        THEN ecoscore_data END AS d FROM product_dump)
"""

SELECT_BY_TYPE_SQL = """
SELECT product_name, categories_tags, countries_tags, food_groups_tags, nutrient_levels_tags, allergens_tags,
       traces_tags, additives_tags, ingredients_analysis_tags, ingredients_tags, packaging_tags, origins_tags,
       packagings, nutriments
FROM product_dump
"""

# Spark type names of the export's columns, in table order.
EXPORT_TYPES = {
    "categories_properties": "struct<agribalyse_food_code:string,ciqual_food_code:string,group_code:string>",
    "product_name": "array<struct<lang:string,text:string>>",
    "packagings": "array<struct<material:string,shape:string,number_of_units:bigint,recycling:string>>",
    "nutriments": "array<struct<name:string,value:double,100g:double,serving:double,unit:string,"
                  "prepared_value:double,prepared_100g:double,prepared_serving:double,prepared_unit:string>>",
    "obsolete": "boolean",
}


def _export_type(column: str) -> str:
    if column in EXPORT_TYPES:
        return EXPORT_TYPES[column]
    if column.endswith("_tags"):
        return "array<string>"
    return "bigint" if column in EXPORT_NUMERIC_COLUMNS else "string"


DESCRIBE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{_export_type(c)}' AS data_type, "
    f"count(*) AS row_count, CAST({len(EXPORT_COLUMNS)} AS INTEGER) AS column_count, "
    f"count(*) - count({c}) AS null_count, count({c}) AS non_null_count FROM product_dump"
    for i, c in enumerate(EXPORT_COLUMNS)
)


def _in_list(names: tuple[str, ...]) -> str:
    return ", ".join(f"'{n}'" for n in names)


PRUNE_COLUMNS_SQL = f"""
SELECT column_name, reason IS NULL AS kept, reason FROM (
  SELECT column_name, position,
         CASE WHEN column_name IN ({_in_list(profiling.ADMINISTRATIVE)})
                   OR (starts_with(column_name, 'data_quality_') AND ends_with(column_name, '_tags'))
              THEN 'administrative'
              WHEN column_name IN ({_in_list(profiling.DUPLICATE)}) THEN 'duplicate'
              WHEN column_name IN ({_in_list(profiling.LOW_VALUE)}) THEN 'low_value'
              WHEN null_pct > 80 THEN 'high_null' END AS reason
  FROM ({NULL_PROFILE_SQL}))
ORDER BY position
"""


def _dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_dump")


def verify_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.verify_primary_key(_dump(spark, folder))


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_row_count(_dump(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(_dump(spark, folder))


def high_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.high_null_columns(_dump(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric(_dump(spark, folder), exact=True)


def approx_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric(_dump(spark, folder), exact=False)


def describe_strings(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_strings(_dump(spark, folder))


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_table(_dump(spark, folder))


def nutrient_name_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.nutrient_name_frequency(_dump(spark, folder))


def country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.country_coverage(_dump(spark, folder))


def core_columns(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.core_columns(_dump(spark, folder))


def canadian_core_products(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.canadian_core_products(_dump(spark, folder))


def select_by_type(spark: SparkSession, folder: str, kind: str = "list") -> DataFrame:
    return profiling.select_by_type(_dump(spark, folder), kind)


def prune_columns(spark: SparkSession, folder: str, max_null_pct: float = 80) -> DataFrame:
    """Decide which export columns to drop and write the export without them."""
    dump = _dump(spark, folder)
    decisions = profiling.prune_decisions(dump, max_null_pct)
    kept = [r["column_name"] for r in decisions.where(F.col("kept")).orderBy("position").collect()]
    write_version(dump.select(*[F.col(f"`{c}`") for c in kept]), "product_dump_pruned")
    return decisions.orderBy("position").select("column_name", "kept", "reason")


def hash_sample(spark: SparkSession, folder: str, n: int = 50000) -> DataFrame:
    return sampling.hash_sample(_dump(spark, folder), "code", n).select(
        "code", "code_hash", "brands", "nutriscore_grade")


def scan_parquet_head(spark: SparkSession, folder: str, n: int = 50000) -> DataFrame:
    return head(spark, f"{folder.rstrip('/')}/product_dump.parquet", n).select(
        "code", "brands", "nutriscore_grade", "created_t")


def tag_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.tag_dimension(_dump(spark, folder))


def category_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.category_dimension(_dump(spark, folder))


def packaging_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.packaging_dimension(_dump(spark, folder))


def nutriments_long(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.nutriments_long(_dump(spark, folder))


def flatten_nutriments(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.flatten_nutriments(_dump(spark, folder))


def main_language_name(spark: SparkSession, folder: str) -> DataFrame:
    dump = _dump(spark, folder)
    return dump.select("code", dimensions.main_language_name(F.col("product_name"), F.col("lang"))
                       .alias("product_name"))


def flatten_nutrient_levels(spark: SparkSession, folder: str) -> DataFrame:
    return _dump(spark, folder).select("code", dimensions.nutrient_levels(F.col("nutrient_levels_tags"))
                                       .alias("nutrient_levels"))


def strip_tag_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return _dump(spark, folder).select("code", strip_prefix("compared_to_category").alias("compared_to_category"))


def fill_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    filled = cleaning.fill_missing_counts(_dump(spark, folder), COUNT_COLUMNS)
    return filled.select("code", *COUNT_COLUMNS, "nova_group", "nutriscore_score")


def parse_ecoscore_data(spark: SparkSession, folder: str) -> DataFrame:
    return _dump(spark, folder).select("code", *dimensions.parse_ecoscore(F.col("ecoscore_data")))


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    dump = _dump(spark, folder)
    return dump.select("code", *[null_if_in(c, EXPORT_SENTINELS[c]).alias(c) for c in
                                 ("brands", "quantity", "origins", "nutriscore_grade", "ecoscore_grade")])


def clean_core_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild ``silver.clean_core_dump`` from the export."""
    return materialize_table(dimensions.clean_core_dump(_dump(spark, folder)), "silver", "clean_core_dump")
