"""Jobs over the edits of products: their version history and the monthly shares of brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import history
from larder.plans.feed import FEED_OBJECTS_SQL
from larder.sources.change_feed import ARRIVAL_ORDER, feed_documents
from larder.sources.files import read_table

_DATED_SQL = "code <> '' AND t BETWEEN 0 AND 253402300799"

PRODUCT_HISTORY_SQL = f"""
WITH edits AS (
  SELECT doc_code AS code, TRY_CAST(line->>'last_modified_t' AS BIGINT) AS t, landed_at, change_id,
         line->>'product_name' AS product_name, line->>'brands' AS brands, line->>'nutriscore_grade' AS nutriscore_grade,
         line->>'nova_group' AS nova_group
  FROM ({FEED_OBJECTS_SQL})
  UNION ALL
  SELECT code, last_modified_t, NULL, NULL, product_name, brands, nutriscore_grade, CAST(nova_group AS VARCHAR)
  FROM catalog_products),
seconds AS (
  SELECT *, row(product_name, brands, nutriscore_grade, nova_group) AS v FROM edits WHERE {_DATED_SQL}
  QUALIFY row_number() OVER (PARTITION BY code, t ORDER BY landed_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1),
marked AS (
  SELECT *, lag(t) OVER w IS NULL OR product_name IS DISTINCT FROM lag(product_name) OVER w
            OR brands IS DISTINCT FROM lag(brands) OVER w OR nutriscore_grade IS DISTINCT FROM lag(nutriscore_grade) OVER w
            OR nova_group IS DISTINCT FROM lag(nova_group) OVER w AS starts
  FROM seconds WINDOW w AS (PARTITION BY code ORDER BY t)),
numbered AS (SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY code ORDER BY t) AS BIGINT) AS version FROM marked),
versions AS (
  SELECT code, version, min(t) AS t, min_by(v, t) AS v, count(*) AS edit_count FROM numbered GROUP BY code, version)
SELECT code, version, to_timestamp(t) AS valid_from, to_timestamp(lead(t) OVER (PARTITION BY code ORDER BY version)) AS valid_to,
       v[1] AS product_name, v[2] AS brands, v[3] AS nutriscore_grade, v[4] AS nova_group, edit_count
FROM versions
"""

BRAND_SHARE_TREND_SQL = f"""
WITH edits AS (
  SELECT doc_code AS code, TRY_CAST(line->>'last_modified_t' AS BIGINT) AS t, landed_at, change_id, line
  FROM ({FEED_OBJECTS_SQL})),
monthly AS (
  SELECT strftime(timezone('UTC', to_timestamp(t)), '%Y-%m') AS month, line->>'brands' AS brands, line->>'product_name' AS name,
         from_json(line->'countries_tags', '["VARCHAR"]') AS tags
  FROM edits WHERE {_DATED_SQL}
  QUALIFY row_number() OVER (PARTITION BY code, month ORDER BY t DESC, landed_at DESC, change_id DESC) = 1),
counted AS (
  SELECT month, brands FROM monthly
  WHERE name IS NOT NULL AND brands <> '' AND len(list_filter(tags, lambda x: contains(lower(x), 'canada'))) > 0),
top AS (SELECT brands FROM counted GROUP BY brands ORDER BY count(*) DESC, brands LIMIT 20),
months AS (SELECT month, count(*) AS n FROM counted GROUP BY month)
SELECT m.month, t.brands, count(c.month) AS product_count, round(100.0 * count(c.month) / any_value(m.n), 2) AS percentage_of_total
FROM months m CROSS JOIN top t LEFT JOIN counted c ON c.month = m.month AND c.brands = t.brands
GROUP BY m.month, t.brands
"""


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which name, brand, nutrition grade and processing group each product had, from when to when.

    The bronze snapshot's row is an edit as well, older than any feed line of the same second.
    """
    fields = ("code", "last_modified_t", *history.TRACKED)
    lines = feed_documents(read_table(spark, folder, "product_changes")).select(*ARRIVAL_ORDER, *fields)
    snapshot = read_table(spark, folder, "catalog_products").select(*fields).withColumn("nova_group", F.col("nova_group").cast("string"))
    return history.version_history(lines.unionByName(snapshot, allowMissingColumns=True), ARRIVAL_ORDER)


def brand_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How the shares of the twenty largest brands among Canadian products move from month to month."""
    return history.brand_shares(feed_documents(read_table(spark, folder, "product_changes")), ARRIVAL_ORDER)
