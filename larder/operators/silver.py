"""Bronze to silver: named Canadian products and typed per-100 g nutrients.

Both silver relations are row-wise projections of the keyed bronze snapshot,
so each is one scan with pushed-down filters and no shuffle. ``products_wide``
(the relation every report reads) is built from the same single scan rather
than by joining the two silver tables: bronze is unique on ``code``, so the
join would only add a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.cleaning import GRADE_SENTINELS, epoch_seconds, null_if_in
from larder.functions.json_values import decimal_or_null, strip_ws
from larder.functions.tags import mentions_country

SILVER_COLUMNS = (
    "row_id", "code", "product_name", "brands", "quantity", "categories", "allergens", "traces",
    "ingredients_text", "nutriscore_grade", "nova_group", "additives_n", "ingredients_n", "scans_n",
    "unique_scans_n", "created_at", "last_modified_at", "is_canadian",
)

# Keys of the document's nutriments object and the silver column each feeds.
NUTRIENT_KEYS = {
    "energy-kcal_100g": "energy_kcal",
    "sugars_100g": "sugars_g",
    "fat_100g": "fat_g",
    "proteins_100g": "proteins_g",
    "carbohydrates_100g": "carbohydrates_g",
    "sodium_100g": "sodium_g",
    "fiber_100g": "fiber_g",
}

# Silver nutrient columns as the reports name them.
WIDE_NAMES = {
    "energy_kcal": "energy_kcal_100g",
    "sugars_g": "sugars_100g",
    "fat_g": "fat_100g",
    "proteins_g": "proteins_100g",
    "carbohydrates_g": "carbohydrates_100g",
    "sodium_g": "sodium_100g",
    "fiber_g": "fiber_100g",
}

_NUTRIMENTS_SCHEMA = T.StructType([
    T.StructField("nutriments", T.StructType([T.StructField(k, T.StringType()) for k in NUTRIENT_KEYS]))
])


def silver_filter(country: str = "canada") -> Column:
    """Rows kept in silver: keyed, named ('' is a name) and of the country."""
    return (
        F.col("code").isNotNull()
        & F.col("product_name").isNotNull()
        & mentions_country("countries_tags", country)
    )


def _silver_projection() -> list[Column]:
    return [
        F.col("row_id"), F.col("code"), F.col("product_name"), F.col("brands"), F.col("quantity"),
        F.col("categories"), F.col("allergens"), F.col("traces"), F.col("ingredients_text"),
        null_if_in("nutriscore_grade", GRADE_SENTINELS).alias("nutriscore_grade"),
        F.col("nova_group"), F.col("additives_n"), F.col("ingredients_n"), F.col("scans_n"),
        F.col("unique_scans_n"),
        epoch_seconds("created_t").alias("created_at"),
        epoch_seconds("last_modified_t").alias("last_modified_at"),
        F.lit(True).alias("is_canadian"),
    ]


def silver_products(bronze: DataFrame, country: str = "canada") -> DataFrame:
    """Named products of one country, with grade placeholders and epochs cleaned.

    No trimming, zero filling or deduplication: bronze values are copied
    unchanged except ``nutriscore_grade`` ('unknown' and 'not-applicable'
    become NULL) and the two epochs (seconds, read as UTC instants).
    """
    return bronze.where(silver_filter(country)).select(*_silver_projection())


def nutrient_columns(data: Column) -> list[Column]:
    """The seven typed nutrient values of a product document, one parse."""
    parsed = F.from_json(data, _NUTRIMENTS_SCHEMA).getField("nutriments")
    return [decimal_or_null(parsed.getField(key)).alias(name) for key, name in NUTRIENT_KEYS.items()]


def silver_nutriments(bronze: DataFrame) -> DataFrame:
    """Per-100 g nutrients of every keyed bronze product (country not checked)."""
    return bronze.where(F.col("code").isNotNull()).select(F.col("code"), *nutrient_columns(F.col("data")))


def main_category(categories: Column) -> Column:
    """Text before the first comma, trimmed; NULL when empty or missing."""
    first = strip_ws(F.split_part(categories, F.lit(","), F.lit(1)))
    return F.when(first != F.lit(""), first)


WIDE_COLUMNS = (
    "code", "product_name", "brands", "categories", "nutriscore_grade", "nova_group", "main_category",
    "energy_kcal_100g", "sugars_100g", "fat_100g", "proteins_100g", "carbohydrates_100g",
    "sodium_100g", "fiber_100g",
)


def products_wide(bronze: DataFrame, country: str = "canada") -> DataFrame:
    """Silver products with their main category and per-100 g nutrients.

    Equal to joining ``silver_products`` with ``silver_nutriments`` on the
    bronze key, computed in one pass over bronze.
    """
    nutrients = [c.alias(WIDE_NAMES[name]) for c, name in
                 zip(nutrient_columns(F.col("data")), NUTRIENT_KEYS.values())]
    return bronze.where(silver_filter(country)).select(
        F.col("code"), F.col("product_name"), F.col("brands"), F.col("categories"),
        null_if_in("nutriscore_grade", GRADE_SENTINELS).alias("nutriscore_grade"),
        F.col("nova_group"), main_category(F.col("categories")).alias("main_category"),
        *nutrients,
    ).select(*WIDE_COLUMNS)


def join_wide(silver: DataFrame, nutriments: DataFrame) -> DataFrame:
    """``products_wide`` from separately stored silver tables.

    Used when the two silver tables are already written (bucketed on
    ``code`` by the nightly run, so the join needs no shuffle).
    """
    renamed = nutriments.select("code", *[F.col(k).alias(v) for k, v in WIDE_NAMES.items()])
    return silver.join(renamed, "code", "left").select(
        "code", "product_name", "brands", "categories", "nutriscore_grade", "nova_group",
        main_category(F.col("categories")).alias("main_category"),
        *WIDE_NAMES.values(),
    )
