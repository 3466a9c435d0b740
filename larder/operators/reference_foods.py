"""The second food catalogue: keyword search, detail lookup, brand backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import distinct_tokens, tokens

SEARCH_TYPES = ("Foundation", "SR Legacy", "Branded")

DETAIL_COLUMNS = ("fdc_id", "data_type", "description", "brand_owner", "gtin_upc", "ingredients", "published_date",
                  "food_nutrients", "nutrient_count")


def search_reference_foods(foods: DataFrame, query: str = "milk", page_size: int = 25,
                           data_types: tuple[str, ...] = SEARCH_TYPES) -> DataFrame:
    """One result page: foods of the accepted types ranked by matched query terms.

    ``matched`` counts distinct query tokens present in the description;
    ties go to the smaller id. The page is a top-k (per-task top-k, then a
    merge of ``page_size`` rows per task), and ranks are numbered on that
    bounded page only.
    """
    terms = distinct_tokens(F.lit(query))
    matched = F.size(F.array_intersect(terms, tokens(F.col("description"))))
    hits = foods.where(F.col("data_type").isin(*data_types)).select(
        "fdc_id", "description", "data_type", "brand_owner", matched.cast("int").alias("matched"),
    ).where(F.col("matched") >= 1)
    page = hits.orderBy(F.col("matched").desc(), F.col("fdc_id").asc()).limit(page_size)
    rank = F.row_number().over(Window.orderBy(F.col("matched").desc(), F.col("fdc_id").asc()))
    return page.select(rank.cast("int").alias("rank"), "fdc_id", "description", "data_type", "brand_owner", "matched")


def lookup_food_details(ids: DataFrame, foods: DataFrame) -> DataFrame:
    """One detail row per requested id; unknown ids give NULL details.

    The catalogue is first cut to the requested ids. Those are the side that
    Spark may broadcast, so a result page leaves the catalogue unshuffled.
    """
    wanted = ids.select("fdc_id").distinct()
    details = foods.select(*DETAIL_COLUMNS[:-1], F.size("food_nutrients").cast("int").alias("nutrient_count"))
    joined = wanted.join(details.join(wanted, "fdc_id", "left_semi"), "fdc_id", "left")
    return joined.select(
        *DETAIL_COLUMNS[:-1],
        F.when(F.col("food_nutrients").isNotNull(), F.col("nutrient_count")).alias("nutrient_count"),
    )


def brand_lookup(foods: DataFrame) -> DataFrame:
    """Per barcode, the owner of the branded food with the smallest id."""
    branded = foods.where((F.col("data_type") == "Branded") & F.col("gtin_upc").isNotNull()
                          & F.col("brand_owner").isNotNull())
    return branded.groupBy("gtin_upc").agg(F.min_by("brand_owner", "fdc_id").alias("lookup_brand"))


def backfill_brands(silver: DataFrame, foods: DataFrame) -> DataFrame:
    """Fill missing brands by exact barcode match; present brands stay.

    Only rows that lack a brand take part in the join, so products that
    already have one are never shuffled for it.
    """
    missing = F.col("brands").isNull() | (F.col("brands") == "")
    have = silver.where(~missing).select("code", "brands", F.lit("catalog").alias("brand_source"))
    lack = silver.where(missing).select("code", "brands")
    filled = lack.join(brand_lookup(foods), lack["code"] == F.col("gtin_upc"), "left").select(
        "code",
        F.coalesce(F.col("lookup_brand"), F.col("brands")).alias("brands"),
        F.when(F.col("lookup_brand").isNotNull(), F.lit("reference")).alias("brand_source"),
    )
    return have.unionByName(filled)


# Nutrients as the second catalogue names them, their unit, and what divides an amount to give grams (or kcal).
FOOD_NUTRIENTS = {
    "energy_kcal": ("Energy", "KCAL", 1),
    "sugars_g": ("Sugars, total", "G", 1),
    "fat_g": ("Total lipid (fat)", "G", 1),
    "proteins_g": ("Protein", "G", 1),
    "carbohydrates_g": ("Carbohydrate, by difference", "G", 1),
    "sodium_g": ("Sodium, Na", "MG", 1000),
    "fiber_g": ("Fiber, total dietary", "G", 1),
}


def nutrient_lookup(foods: DataFrame) -> DataFrame:
    """Per barcode, each nutrient as the branded food with the smallest id that states it has it; its first entry counts.

    One aggregation finds all nutrients, each from a food of its own.
    """
    branded = foods.where((F.col("data_type") == "Branded") & F.col("gtin_upc").isNotNull())
    stated = branded.select("gtin_upc", "fdc_id", F.posexplode("food_nutrients").alias("place", "entry")).where("entry.amount IS NOT NULL")

    def first(name: str, unit: str, divisor: int) -> Column:
        fits = (F.col("entry.nutrient_name") == name) & (F.col("entry.unit_name") == unit)
        amount = F.min(F.when(fits, F.struct("fdc_id", "place", "entry.amount")))["amount"]
        return amount / divisor if divisor != 1 else amount

    return stated.groupBy("gtin_upc").agg(*[first(*spec).alias(f"found_{c}") for c, spec in FOOD_NUTRIENTS.items()])


def enrich_nutrition(products: DataFrame, foods: DataFrame) -> DataFrame:
    """Fill missing nutrient values of ``products`` (code and the seven nutrients) by exact barcode; stated ones stay.

    ``filled_count`` says how many values were filled. Only products that lack a value take part in the join.
    """
    lacks = F.greatest(*[F.col(c).isNull() for c in FOOD_NUTRIENTS])
    whole = products.where(~lacks).select("code", *FOOD_NUTRIENTS, F.lit(0).alias("filled_count"))
    filled = sum((F.col(c).isNull() & F.col(f"found_{c}").isNotNull()).cast("int") for c in FOOD_NUTRIENTS)
    lacking = products.where(lacks).join(nutrient_lookup(foods), F.col("code") == F.col("gtin_upc"), "left").select(
        "code", *[F.coalesce(c, f"found_{c}").alias(c) for c in FOOD_NUTRIENTS], filled.alias("filled_count"))
    return whole.unionByName(lacking)
