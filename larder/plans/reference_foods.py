"""Jobs over the second food catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import reference_foods as foods_ops
from larder.operators.silver import nutrient_columns, silver_filter, silver_products
from larder.plans.reference_sql import SILVER_NUTRIMENTS_SQL, SILVER_PRODUCTS_SQL
from larder.sources.files import read_table

BACKFILL_BRANDS_SQL = f"""
WITH s AS ({SILVER_PRODUCTS_SQL}),
lookup AS (SELECT gtin_upc, arg_min(brand_owner, fdc_id) AS owner FROM reference_foods
           WHERE data_type = 'Branded' AND gtin_upc IS NOT NULL AND brand_owner IS NOT NULL GROUP BY gtin_upc)
SELECT s.code,
       CASE WHEN s.brands IS NOT NULL AND s.brands <> '' THEN s.brands ELSE coalesce(l.owner, s.brands) END AS brands,
       CASE WHEN s.brands IS NOT NULL AND s.brands <> '' THEN 'catalog'
            WHEN l.owner IS NOT NULL THEN 'reference' END AS brand_source
FROM s LEFT JOIN lookup l ON s.code = l.gtin_upc
"""


SEARCH_REFERENCE_FOODS_SQL = r"""
WITH t AS (
  SELECT fdc_id, description, data_type, brand_owner,
         list_filter(regexp_split_to_array(lower(description), '[^\pL\pN]+'), lambda x: x <> '') AS words
  FROM reference_foods WHERE data_type IN ('Foundation', 'SR Legacy', 'Branded')),
m AS (SELECT *, CAST(len(list_filter(['milk'], lambda q: list_contains(words, q))) AS INTEGER) AS matched FROM t)
SELECT CAST(row_number() OVER (ORDER BY matched DESC, fdc_id) AS INTEGER) AS rank, fdc_id, description, data_type,
       brand_owner, matched
FROM m WHERE matched >= 1 ORDER BY matched DESC, fdc_id LIMIT 25
"""

LOOKUP_FOOD_DETAILS_SQL = f"""
SELECT s.fdc_id, f.data_type, f.description, f.brand_owner, f.gtin_upc, f.ingredients, f.published_date,
       f.food_nutrients, CAST(len(f.food_nutrients) AS INTEGER) AS nutrient_count
FROM ({SEARCH_REFERENCE_FOODS_SQL}) s LEFT JOIN reference_foods f ON s.fdc_id = f.fdc_id
"""


_STATED_SQL = ", ".join(
    f"arg_min(e.amount, fdc_id * 1000 + i) FILTER (e.nutrient_name = '{name}' AND e.unit_name = '{unit}') / {divisor} AS {column}"
    for column, (name, unit, divisor) in foods_ops.FOOD_NUTRIENTS.items())
ENRICH_NUTRITION_SQL = f"""
WITH s AS (SELECT code FROM ({SILVER_PRODUCTS_SQL})), n AS ({SILVER_NUTRIMENTS_SQL}),
entries AS (SELECT gtin_upc, fdc_id, i, food_nutrients[i] AS e FROM reference_foods, unnest(range(1, len(food_nutrients) + 1)) AS r(i)
            WHERE data_type = 'Branded' AND food_nutrients[i].amount IS NOT NULL),
f AS (SELECT gtin_upc, {_STATED_SQL} FROM entries GROUP BY gtin_upc)
SELECT s.code, {", ".join(f"coalesce(n.{c}, f.{c}) AS {c}" for c in foods_ops.FOOD_NUTRIENTS)},
       CAST({" + ".join(f"(n.{c} IS NULL AND f.{c} IS NOT NULL)::INT" for c in foods_ops.FOOD_NUTRIENTS)} AS INTEGER) AS filled_count
FROM s JOIN n ON n.code = s.code LEFT JOIN f ON f.gtin_upc = s.code
"""


def _foods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reference_foods")


def search_reference_foods(spark: SparkSession, folder: str) -> DataFrame:
    return foods_ops.search_reference_foods(_foods(spark, folder))


def lookup_food_details(spark: SparkSession, folder: str) -> DataFrame:
    foods = _foods(spark, folder)
    return foods_ops.lookup_food_details(foods_ops.search_reference_foods(foods), foods)


def backfill_brands(spark: SparkSession, folder: str) -> DataFrame:
    bronze = read_table(spark, folder, "catalog_products")
    return foods_ops.backfill_brands(silver_products(bronze), _foods(spark, folder))


def enrich_nutrition(spark: SparkSession, folder: str) -> DataFrame:
    """Nutrients of Canadian products, with missing values filled from the second catalogue by barcode."""
    bronze = read_table(spark, folder, "catalog_products")
    products = bronze.where(silver_filter()).select("code", *nutrient_columns(bronze["data"]))
    return foods_ops.enrich_nutrition(products, _foods(spark, folder))
