"""Extraction jobs: landed search-API pages into the bronze snapshot."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import merge
from larder.operators import sync_log as log_ops
from larder.session import new_location
from larder.sources import api_pages
from larder.sources.files import read_table, write_version
from larder.sources.sinks import publish_path
from larder.sources.state import State

EXTRACT_COLUMNS = ("code", "product_name", "brands", "countries_tags", "stores_tags", "ingredients_text",
                   "categories", "data", "imported_at")
REFRESH_COLUMNS = ("code", "product_name", "brands", "countries_tags", "stores_tags", "ingredients_text",
                   "data", "imported_at")


# Reference SQL (DuckDB): products of each run's good leading pages, limited per run.
def _kept_products_sql(limit: int) -> str:
    return f"""
WITH p AS (
  SELECT run_id, page_no, http_status,
         CASE WHEN coalesce(try(json_valid(body) AND json_type(body) = 'OBJECT'), false)
              THEN try(from_json(body->'products', '["JSON"]')) END AS products
  FROM api_pages WHERE page_no BETWEEN 1 AND {limit // 100 + 1}),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page_no) AS page_rank FROM p),
g AS (SELECT *, CASE WHEN http_status = 200 AND products IS NOT NULL AND len(products) > 0 AND page_no = page_rank
                     THEN 0 ELSE 1 END AS bad FROM r),
s AS (SELECT *, max(bad) OVER (PARTITION BY run_id ORDER BY page_no ROWS UNBOUNDED PRECEDING) AS stopped,
             coalesce(sum(len(products)) OVER (PARTITION BY run_id ORDER BY page_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM g),
k AS (SELECT run_id, page_no, i AS position, products[i + 1] AS product
      FROM s, unnest(range(len(products))) AS u(i) WHERE stopped = 0 AND before + i < {limit})
SELECT run_id, page_no, position, product, product->>'code' AS code FROM k
"""


def _winners_sql(limit: int) -> str:
    return f"""
SELECT code, product->>'product_name' AS product_name, product->>'brands' AS brands,
       product->>'ingredients_text' AS ingredients_text,
       CASE WHEN json_exists(product, '$.countries_tags') THEN from_json(product->'countries_tags', '["VARCHAR"]')
            ELSE CAST([] AS VARCHAR[]) END AS countries_tags,
       CASE WHEN json_exists(product, '$.stores_tags') THEN from_json(product->'stores_tags', '["VARCHAR"]')
            ELSE CAST([] AS VARCHAR[]) END AS stores_tags,
       CAST(product AS VARCHAR) AS data, (SELECT max(fetched_at) FROM api_pages) AS imported_at
FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY run_id DESC, page_no DESC, position DESC) AS rn
      FROM ({_kept_products_sql(limit)}) WHERE code IS NOT NULL)
WHERE rn = 1
"""


EXTRACT_PAGES_TO_BRONZE_SQL = f"""
WITH w AS ({_winners_sql(1000)})
SELECT code, product_name, brands, countries_tags, stores_tags, ingredients_text, categories, data, imported_at
FROM catalog_products WHERE code NOT IN (SELECT code FROM w) OR code IS NULL
UNION ALL
SELECT code, product_name, brands, countries_tags, stores_tags, ingredients_text, CAST(NULL AS VARCHAR), data,
       imported_at
FROM w
"""

FULL_REFRESH_SQL = f"""
SELECT code, product_name, brands, countries_tags, stores_tags, ingredients_text, data, imported_at
FROM ({_winners_sql(10000)})
"""


def pages_clock(pages: DataFrame) -> Column:
    """The run time of an extract: when its last page was fetched.

    A scalar subquery, evaluated inside the job that uses it.
    """
    return pages.agg(F.max("fetched_at")).scalar()


def _clock(now: datetime | Column) -> Column:
    return (now if isinstance(now, Column) else F.lit(now)).cast("timestamp")


def _page_docs(pages: DataFrame, limit: int) -> DataFrame:
    return api_pages.page_documents(api_pages.scan_api_pages(pages, limit)).where(F.col("code").isNotNull())


def page_winners(pages: DataFrame, limit: int, now: datetime | Column,
                 docs: DataFrame | None = None) -> DataFrame:
    """Kept products with a code, last per code in (run, page, position) order."""
    docs = docs if docs is not None else _page_docs(pages, limit)
    winners = merge.latest_per_key(docs, "code", api_pages.PRODUCT_ORDER)
    return winners.select(
        "code", "product_name", "brands", "ingredients_text", "countries_tags", "stores_tags",
        F.col("product").alias("data"), _clock(now).alias("imported_at"),
    )


def saved_count(pages: DataFrame, limit: int) -> int:
    """Kept products with a code, repeats included."""
    return _page_docs(pages, limit).count()


@dataclass
class ExtractResult:
    bronze_path: str
    saved: int


def run_extract(bronze: DataFrame, pages: DataFrame, now: datetime | Column, limit: int = 1000) -> ExtractResult:
    """Upsert each run's first ``limit`` products into bronze (new version)."""
    docs = _page_docs(pages, limit).persist()
    try:
        merged = merge.upsert_replace(bronze, page_winners(pages, limit, now, docs), "code")
        path = write_version(merged, "bronze")
        saved = docs.count()
    finally:
        docs.unpersist()
    return ExtractResult(path, saved)


def extract_pages_to_bronze(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    pages = read_table(spark, folder, "api_pages")
    result = run_extract(read_table(spark, folder, "catalog_products"), pages, pages_clock(pages), limit)
    return publish_path(spark, "bronze", result.bronze_path).select(*EXTRACT_COLUMNS)


class EmptyRefreshError(RuntimeError):
    """A full refresh found no product; the current table is kept."""


def run_full_refresh(pages: DataFrame, log: DataFrame, now: datetime | Column, limit: int = 10000,
                     log_path: str | None = None, allow_empty: bool = False,
                     bronze_path: str | None = None) -> tuple[str, str]:
    """Replace bronze with the kept products; write first, then switch.

    Refuses an empty replacement unless ``allow_empty``. The run's row, with
    processed = inserted = kept products and updated NULL, is added to
    ``log``: in the folder that already holds it if ``log_path`` names one,
    else in a new version of the log.
    """
    spark = pages.sparkSession
    docs = _page_docs(pages, limit).persist()
    saved = docs.count()
    if saved == 0 and not allow_empty:
        docs.unpersist()
        raise EmptyRefreshError("full refresh found no product; the current bronze stays in place")
    path = write_version(page_winners(pages, limit, now, docs), "bronze", bronze_path)
    docs.unpersist()
    if log_path is None:
        log_path = new_location(spark, "sync_log")
        log_ops.append_runs(log, log_path)
    rid = int(log.agg(F.coalesce(F.max("sync_id"), F.lit(0))).first()[0]) + 1
    counts = spark.range(1).select(F.lit(saved).alias("records_processed"), F.lit(saved).alias("records_inserted"),
                                   F.lit(None).cast("bigint").alias("records_updated"))
    row = log_ops.success_row(counts, F.lit(rid), _clock(now), "full_refresh")
    log_ops.append_runs(row, log_path)
    publish_path(spark, "bronze", path)
    return path, log_path


def full_refresh(spark: SparkSession, folder: str, limit: int = 10000, state: str | None = None) -> DataFrame:
    """Replace bronze with the landed pages' products and add the run to the run log.

    With a ``state`` folder the log is the one that the last run left there, and the next run finds both tables.
    """
    pages, log = read_table(spark, folder, "api_pages"), read_table(spark, folder, "sync_runs")
    if state is None:
        path, _ = run_full_refresh(pages, log, pages_clock(pages), limit)
        return spark.read.parquet(path).select(*REFRESH_COLUMNS)
    kept = State(spark, state)
    log, log_path = kept.table("sync_runs", log), kept.location("sync_runs")
    log_ops.append_runs(log, log_path)
    path, _ = run_full_refresh(pages, log, pages_clock(pages), limit, log_path, bronze_path=kept.location("bronze"))
    kept.switch("bronze", path)
    kept.switch("sync_runs", log_path)
    return spark.read.parquet(path).select(*REFRESH_COLUMNS)
