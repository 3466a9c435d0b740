"""Jobs that build the silver and gold tables from the bronze snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import gold, silver
# The silver statements are defined once beside the shared SQL pieces and
# re-exported here, next to the jobs they describe.
from larder.plans.reference_sql import PRODUCTS_WIDE_SQL, SILVER_NUTRIMENTS_SQL, SILVER_PRODUCTS_SQL
from larder.sources.files import read_table
from larder.sources.sinks import materialize_table

ACT_PRODUCTS_SQL = f"""
SELECT code, product_name, brands, quantity, categories, nutriscore_grade, nova_group, additives_n,
       ingredients_n, scans_n, unique_scans_n, created_at, last_modified_at
FROM ({SILVER_PRODUCTS_SQL}) WHERE code IS NOT NULL
"""

FACT_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS product_sk, *
FROM ({ACT_PRODUCTS_SQL})
"""

GRADE_NOVA_SUMMARY_SQL = f"""
SELECT nutriscore_grade, nova_group, count(*) AS product_count,
       avg(ingredients_n) AS avg_ingredients, avg(additives_n) AS avg_additives
FROM ({SILVER_PRODUCTS_SQL}) WHERE nutriscore_grade IS NOT NULL
GROUP BY ALL ORDER BY nutriscore_grade, nova_group NULLS LAST
"""

def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_products")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild ``silver.silver_products`` from the bronze snapshot."""
    return materialize_table(silver.silver_products(bronze(spark, folder)), "silver", "silver_products")


def silver_nutriments(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild ``silver.silver_nutriments`` from the bronze documents."""
    return materialize_table(silver.silver_nutriments(bronze(spark, folder)), "silver", "silver_nutriments")


def products_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide product relation the reports read (not stored)."""
    return silver.products_wide(bronze(spark, folder))


def fact_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild ``gold.fact_products`` with dense keys in code order."""
    facts = gold.fact_products(silver.silver_products(bronze(spark, folder)))
    return materialize_table(facts, "gold", "fact_products")


def act_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild ``gold.act_products``."""
    return materialize_table(gold.act_products(silver.silver_products(bronze(spark, folder))), "gold", "act_products")


def grade_nova_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild ``gold.grade_nova_summary`` and return it in report order."""
    summary = gold.grade_nova_summary(silver.silver_products(bronze(spark, folder)))
    stored = materialize_table(summary, "gold", "grade_nova_summary")
    return stored.orderBy(stored["nutriscore_grade"].asc(), stored["nova_group"].asc_nulls_last())
