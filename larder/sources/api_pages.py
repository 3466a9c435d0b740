"""Landed responses of the country-filtered product search, 100 products per page.

Pages of one extraction run are read from page 1 until the first page that
is missing, failed, unparsable or empty, up to ``limit // 100 + 1`` pages,
and their products are cut to the first ``limit`` of the run. Windows run
per extraction run over at most that many pages, so no task holds more than
one run's bounded page list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.json_values import has_key, is_object, parse_object

PAGE_SIZE = 100

_BODY = T.StructType([T.StructField("products", T.ArrayType(T.StringType()))])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("brands", T.StringType()),
    T.StructField("ingredients_text", T.StringType()),
    T.StructField("countries_tags", T.ArrayType(T.StringType())),
    T.StructField("stores_tags", T.ArrayType(T.StringType())),
])

PRODUCT_ORDER = ("run_id", "page_no", "position")


def scan_api_pages(pages: DataFrame, limit: int = 1000) -> DataFrame:
    """Products of each run's good leading pages: run_id, page_no, position, product.

    ``product`` is the raw JSON text of one product document.
    """
    max_pages = limit // PAGE_SIZE + 1
    body = parse_object(F.col("body"), _BODY)
    candidates = pages.where((F.col("page_no") >= 1) & (F.col("page_no") <= max_pages)).select(
        "run_id", "page_no", "http_status", body.alias("parsed"), is_object(body).alias("is_object"),
    )
    products = F.col("parsed")["products"]
    order = Window.partitionBy("run_id").orderBy("page_no")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    numbered = candidates.withColumn("page_rank", F.row_number().over(order))
    good = (
        (F.col("http_status") == 200) & F.col("is_object") & products.isNotNull() & (F.size(products) > 0)
        & (F.col("page_no") == F.col("page_rank"))
    )
    flagged = numbered.select(
        "run_id", "page_no", products.alias("products"),
        F.max(F.when(good, 0).otherwise(1)).over(running).alias("stopped"),
    ).where(F.col("stopped") == 0)
    counted = flagged.select(
        "run_id", "page_no", "products",
        F.coalesce(F.sum(F.size("products")).over(earlier), F.lit(0)).alias("before"),
    ).where(F.col("before") < limit)
    exploded = counted.select(
        "run_id", "page_no", "before", F.posexplode("products").alias("position", "product"),
    )
    return exploded.where(F.col("before") + F.col("position") < limit).select(
        "run_id", "page_no", F.col("position").cast("bigint").alias("position"), "product")


def page_documents(products: DataFrame) -> DataFrame:
    """Fields of each product; absent tag lists read [] and null ones NULL."""
    doc = F.from_json(F.col("product"), PRODUCT_SCHEMA)
    empty = F.array().cast("array<string>")

    def tags(name: str):
        return F.when(has_key(F.col("product"), name), doc[name]).otherwise(empty).alias(name)

    return products.select(
        "run_id", "page_no", "position", "product",
        doc["code"].alias("code"), doc["product_name"].alias("product_name"), doc["brands"].alias("brands"),
        doc["ingredients_text"].alias("ingredients_text"), tags("countries_tags"), tags("stores_tags"),
    )
