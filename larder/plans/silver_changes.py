"""Keeping the stored table of Canadian products up to date with the change feed, and telling others what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.cleaning import GRADE_SENTINELS, null_if_in
from larder.operators.silver import silver_filter
from larder.plans.feed import LOAD_DELTA_PRODUCTS_SQL, delta_winners
from larder.session import new_location
from larder.sources.change_feed import feed_documents
from larder.sources.files import read_table
from larder.sources.keyed_table import KeyedTable
from larder.sources.state import State

TABLE = "silver_products"
FIELDS = ("product_name", "brands", "categories", "ingredients_text", "nutriscore_grade", "nova_group", "last_modified_t")
COLUMNS = "code string, " + ", ".join(f"{name} {'bigint' if name == 'last_modified_t' else 'string'}" for name in FIELDS)

_SILVER_SQL = """
SELECT code, product_name, brands, categories, ingredients_text,
       CASE WHEN nutriscore_grade NOT IN ('unknown', 'not-applicable') THEN nutriscore_grade END AS nutriscore_grade,
       CAST(nova_group AS VARCHAR) AS nova_group, last_modified_t
FROM {products}
WHERE code IS NOT NULL AND product_name IS NOT NULL AND len(list_filter(countries_tags, lambda t: lower(t) LIKE '%canada%')) > 0
"""

SYNC_SILVER_CHANGES_SQL = f"""
WITH loaded AS ({LOAD_DELTA_PRODUCTS_SQL}), old AS ({_SILVER_SQL.format(products='catalog_products')}),
new AS ({_SILVER_SQL.format(products='loaded')}),
pairs AS (
  SELECT coalesce(n.code, o.code) AS code, o.code IS NULL AS inserted, n.code IS NULL AS removed, n.* EXCLUDE (code),
         list_filter([{', '.join(f"CASE WHEN n.{f} IS DISTINCT FROM o.{f} THEN '{f}' END" for f in FIELDS)}],
                     lambda f: f IS NOT NULL) AS differing
  FROM old o FULL JOIN new n ON o.code = n.code)
SELECT code, CASE WHEN inserted THEN 'inserted' WHEN removed THEN 'removed' ELSE 'updated' END AS change,
       CASE WHEN NOT inserted AND NOT removed THEN differing END AS changed_fields, {', '.join(FIELDS)}
FROM pairs WHERE inserted OR removed OR len(differing) > 0
"""


def _cleaned() -> list:
    """The table's fields, from products as bronze or the feed has them."""
    return [(null_if_in(name, GRADE_SENTINELS) if name == "nutriscore_grade" else F.col(name))
            .cast("bigint" if name == "last_modified_t" else "string").alias(name) for name in FIELDS]


def silver_changes(stored: DataFrame, products: DataFrame) -> DataFrame:
    """How the latest state of some products differs from the stored table: one row per product that does.

    A product that lost its name or its Canadian tag is removed. ``stored`` needs only the rows of these products.
    """
    new = products.select("code", F.when(silver_filter(), F.struct(*_cleaned())).alias("new"))
    old = stored.select("code", F.struct(*FIELDS).alias("old"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")), F.lit(name)) for name in FIELDS]))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed").otherwise("updated")
    return new.join(old, "code", "left").where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "code", change.alias("change"), F.when(change == "updated", differing).alias("changed_fields"), "new.*")


def sync_table(state: State, bronze: DataFrame, changes: DataFrame, parts: int) -> str:
    """Apply change lines to the stored table and return the folder of its new version, with the list of changes in it.

    The table starts from ``bronze``. Table and list become current in one step: after a stop before it, the next run finds
    the same changes again.
    """
    spark, before = state.spark, state.current(TABLE)
    if before:
        table = KeyedTable(spark, before, "code", COLUMNS)
    else:
        first = bronze.where(silver_filter()).select("code", *_cleaned())
        table = KeyedTable.create(first, state.location(TABLE), "code", COLUMNS, parts)
    path = state.location(TABLE)
    winners = delta_winners(feed_documents(changes), ("landed_at", "change_id", "countries_tags", *FIELDS)).persist()
    try:
        silver_changes(table.rows(table.touched(winners)), winners).write.parquet(f"{path}/changes")
    finally:
        winners.unpersist()
    found = spark.read.parquet(f"{path}/changes")
    table.replace(found, found.where("change <> 'removed'").select("code", *FIELDS), path)
    state.switch(TABLE, path)
    return path


def sync_silver_changes(spark: SparkSession, folder: str, state: str | None = None, parts: int = 64) -> DataFrame:
    """Bring the stored table of Canadian products up to date with the feed and return what changed in it.

    Only files with a changed product are written anew. With a ``state`` folder the table of the last run is brought up to
    date, else one made from the bronze snapshot. ``parts`` counts only when the table is first written.
    """
    kept = State(spark, state or new_location(spark, TABLE))
    path = sync_table(kept, read_table(spark, folder, "catalog_products"), read_table(spark, folder, "product_changes"), parts)
    return spark.read.parquet(f"{path}/changes")
