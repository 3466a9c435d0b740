"""Quality jobs: the declared data tests on bronze and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import quality
from larder.plans.layers import bronze
from larder.plans.reference_sql import SILVER_NUTRIMENTS_SQL, SILVER_PRODUCTS_SQL

SILVER_QUALITY_TESTS_SQL = f"""
WITH s AS ({SILVER_PRODUCTS_SQL}), n AS ({SILVER_NUTRIMENTS_SQL}),
checks AS (
  SELECT 1 AS o, 'raw_code_not_null' AS check_name, (SELECT count(*) FROM catalog_products WHERE code IS NULL) AS f
  UNION ALL SELECT 2, 'raw_code_unique', (SELECT count(*) FROM (SELECT code FROM catalog_products
      WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1))
  UNION ALL SELECT 3, 'silver_code_unique', (SELECT count(*) FROM (SELECT code FROM s WHERE code IS NOT NULL
      GROUP BY code HAVING count(*) > 1))
  UNION ALL SELECT 4, 'silver_code_not_null', (SELECT count(*) FROM s WHERE code IS NULL)
  UNION ALL SELECT 5, 'silver_product_name_not_null', (SELECT count(*) FROM s WHERE product_name IS NULL)
  UNION ALL SELECT 6, 'silver_is_canadian_not_null', (SELECT count(*) FROM s WHERE is_canadian IS NULL)
  UNION ALL SELECT 7, 'silver_is_canadian_accepted', (SELECT count(DISTINCT is_canadian) FROM s
      WHERE is_canadian IS NOT NULL AND NOT is_canadian)
  UNION ALL SELECT 8, 'silver_nutriscore_grade_accepted', (SELECT count(DISTINCT nutriscore_grade) FROM s
      WHERE nutriscore_grade IS NOT NULL AND nutriscore_grade NOT IN ('a', 'b', 'c', 'd', 'e'))
  UNION ALL SELECT 9, 'silver_nova_group_accepted', (SELECT count(DISTINCT nova_group) FROM s
      WHERE nova_group IS NOT NULL AND nova_group NOT IN (1, 2, 3, 4))
  UNION ALL SELECT 10, 'nutriments_code_not_null', (SELECT count(*) FROM n WHERE code IS NULL)
  UNION ALL SELECT 11, 'nutriments_code_relationship', (SELECT count(*) FROM n WHERE code IS NOT NULL
      AND code NOT IN (SELECT code FROM s WHERE code IS NOT NULL))
)
SELECT check_name, CAST(f AS BIGINT) AS failures, CASE WHEN f = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks ORDER BY o
"""


QUALITY_FAILURES_SQL = f"""
WITH s AS ({SILVER_PRODUCTS_SQL}), n AS ({SILVER_NUTRIMENTS_SQL})
SELECT 'raw_code_not_null' AS check_name, CAST(NULL AS VARCHAR) AS value, CAST(1 AS BIGINT) AS n
FROM catalog_products WHERE code IS NULL
UNION ALL SELECT 'raw_code_unique', code, count(*) FROM catalog_products WHERE code IS NOT NULL
    GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'silver_code_unique', code, count(*) FROM s WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'silver_nutriscore_grade_accepted', nutriscore_grade, count(*) FROM s
    WHERE nutriscore_grade IS NOT NULL AND nutriscore_grade NOT IN ('a', 'b', 'c', 'd', 'e') GROUP BY nutriscore_grade
UNION ALL SELECT 'silver_nova_group_accepted', CAST(nova_group AS VARCHAR), count(*) FROM s
    WHERE nova_group IS NOT NULL AND nova_group NOT IN (1, 2, 3, 4) GROUP BY nova_group
UNION ALL SELECT 'nutriments_code_relationship', code, count(*) FROM n
    WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM s WHERE code IS NOT NULL) GROUP BY code
"""


def silver_quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(bronze(spark, folder))


def quality_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_failures(bronze(spark, folder))
