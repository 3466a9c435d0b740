"""Monitoring jobs over the bronze snapshot and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import monitoring, silver
from larder.plans.feed import FEED_OBJECTS_SQL
from larder.plans.reference_sql import SILVER_NUTRIMENTS_SQL
from larder.sources import change_feed
from larder.sources.files import read_table

NUTRIENT_OUTLIERS_SQL = f"""
WITH n AS ({SILVER_NUTRIMENTS_SQL}),
l AS (UNPIVOT n ON energy_kcal, sugars_g, fat_g, proteins_g, carbohydrates_g, sodium_g, fiber_g
      INTO NAME nutrient VALUE value)
SELECT code, nutrient, value,
       CASE WHEN value < 0 THEN 'negative'
            WHEN value > CASE WHEN nutrient = 'energy_kcal' THEN 900.0 ELSE 100.0 END THEN 'above_physical_max' END
           AS problem
FROM l WHERE value < 0 OR value > CASE WHEN nutrient = 'energy_kcal' THEN 900.0 ELSE 100.0 END
"""

EDIT_HOTSPOTS_SQL = f"""
WITH f AS (SELECT * FROM ({FEED_OBJECTS_SQL}) WHERE doc_code IS NOT NULL)
SELECT doc_code AS code, count(*) AS lines, round(100.0 * count(*) / (SELECT count(*) FROM f), 2) AS share_pct,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM f GROUP BY doc_code ORDER BY lines DESC, code LIMIT 10
"""

FEED_ARRIVAL_LAG_SQL = f"""
WITH f AS (
  SELECT file_name, strptime(regexp_extract(file_name, '_(\\d{{8}})_', 1), '%Y%m%d')::DATE AS file_day,
         CAST(timezone('UTC', landed_at) AS DATE) AS landed_day,
         CAST(to_timestamp(TRY_CAST(line->>'last_modified_t' AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS edit_day
  FROM ({FEED_OBJECTS_SQL}))
SELECT landed_day, count(DISTINCT file_name) AS files,
       count(DISTINCT CASE WHEN landed_day > file_day THEN file_name END) AS late_files,
       count(*) AS lines, count(*) FILTER (WHERE edit_day < file_day) AS late_edits
FROM f GROUP BY landed_day ORDER BY landed_day
"""


def nutrient_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.nutrient_outliers(silver.silver_nutriments(read_table(spark, folder, "catalog_products")))


def edit_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.edit_hotspots(change_feed.feed_documents(read_table(spark, folder, "product_changes")))


def feed_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.feed_arrival_lag(change_feed.feed_documents(read_table(spark, folder, "product_changes")))
