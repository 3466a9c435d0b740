"""Reshaping the nested export: long dimension tables and flattened columns.

Long tables explode lists into rows. Exact repeated export rows must give
one set of child rows while rows that merely share a code keep their own;
rather than shuffling whole wide rows for a distinct, each row carries an
md5 fingerprint of its full content and only the narrow child rows are
deduplicated on (fingerprint, position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.cleaning import EXPORT_SENTINELS, null_if_in, strip_tag_prefix
from larder.functions.tags import has_exact_tag

CORE_COLUMNS = (
    "code", "product_name", "brands", "lang", "quantity", "serving_size", "categories", "created_t",
    "last_modified_t", "countries_tags", "nutriscore_grade", "nutriscore_score", "nova_group", "ecoscore_grade",
    "food_groups_tags", "nutrient_levels_tags", "allergens_tags", "traces_tags", "additives_n", "additives_tags",
    "ingredients_analysis_tags", "ingredients_tags", "ingredients", "nutriments", "popularity_key", "obsolete",
)

TAG_LISTS = ("allergens_tags", "ingredients_tags", "countries_tags", "additives_tags", "traces_tags",
             "food_groups_tags", "packaging_tags", "origins_tags")

# Nutrients flattened into per-100 g columns, in column order.
FLAT_NUTRIENTS = ("energy-kcal", "fat", "saturated-fat", "trans-fat", "carbohydrates", "sugars", "proteins",
                  "salt", "sodium", "fiber", "calcium", "iron", "vitamin-c", "vitamin-a")

FINGERPRINT = "_row_fp"


def core_columns(dump: DataFrame) -> DataFrame:
    """The 26 analytical columns, every row kept, values unchanged."""
    return dump.select(*CORE_COLUMNS)


def canadian_core_products(dump: DataFrame, tag: str = "en:canada") -> DataFrame:
    """Core rows tagged exactly ``tag`` (repeats stay), key columns only."""
    return core_columns(dump).where(has_exact_tag("countries_tags", tag)).select(
        "code", "brands", "nutriscore_grade", "nova_group", "countries_tags")


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add an md5 of the row's full content; equal rows get equal values."""
    content = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    return df.withColumn(FINGERPRINT, F.md5(content))


def _children(dump: DataFrame, column: str, fields: list[Column]) -> DataFrame:
    rows = with_fingerprint(dump.where(F.col("code").isNotNull()))
    exploded = rows.select("code", FINGERPRINT, F.posexplode(column).alias("position", "_e")).where(
        F.col("_e").isNotNull())
    return exploded.dropDuplicates([FINGERPRINT, "position"]).select(
        "code", F.col("position").cast("int").alias("position"), *fields)


def category_dimension(dump: DataFrame) -> DataFrame:
    """(code, position, category tag) with the category properties alongside."""
    fp = with_fingerprint(dump.where(F.col("code").isNotNull()))
    exploded = fp.select("code", FINGERPRINT, "categories_properties",
                         F.posexplode("categories_tags").alias("position", "category_tag")).where(
        F.col("category_tag").isNotNull())
    return exploded.dropDuplicates([FINGERPRINT, "position"]).select(
        "code", F.col("position").cast("int").alias("position"), "category_tag",
        F.col("categories_properties.agribalyse_food_code").alias("agribalyse_food_code"),
        F.col("categories_properties.ciqual_food_code").alias("ciqual_food_code"),
        F.col("categories_properties.group_code").alias("group_code"),
    )


def packaging_dimension(dump: DataFrame) -> DataFrame:
    """One row per non-NULL packaging component."""
    return _children(dump, "packagings", [F.col("_e.material").alias("material"), F.col("_e.shape").alias("shape"),
                                          F.col("_e.number_of_units").alias("number_of_units"),
                                          F.col("_e.recycling").alias("recycling")])


def nutriments_long(dump: DataFrame) -> DataFrame:
    """One row per listed nutrient with a name."""
    rows = with_fingerprint(dump.where(F.col("code").isNotNull()))
    exploded = rows.select("code", FINGERPRINT, F.posexplode("nutriments").alias("position", "_e")).where(
        F.col("_e").isNotNull() & F.col("_e.name").isNotNull())
    return exploded.dropDuplicates([FINGERPRINT, "position"]).select(
        "code", F.col("position").cast("int").alias("position"), F.col("_e.name").alias("name"),
        F.col("_e.value").alias("value"), F.col("_e.100g").alias("per_100g"), F.col("_e.serving").alias("serving"),
        F.col("_e.unit").alias("unit"))


def tag_dimension(dump: DataFrame, lists: tuple[str, ...] = TAG_LISTS) -> DataFrame:
    """Distinct (code, tag_type, tag) over the eight tag lists."""
    pairs = F.array(*[F.struct(F.lit(c[: -len("_tags")]).alias("tag_type"), F.col(c).alias("tags")) for c in lists])
    per_list = dump.where(F.col("code").isNotNull()).select("code", F.inline(pairs))
    tags = per_list.select("code", "tag_type", F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    return tags.dropDuplicates(["code", "tag_type", "tag"])


def first_nutrient_100g(nutriments: Column, name: str) -> Column:
    """The 100g value of the first list element named exactly ``name``."""
    return F.get(F.filter(nutriments, lambda x: x["name"] == F.lit(name)), 0)["100g"]


def flat_nutrient_columns(names: tuple[str, ...] = FLAT_NUTRIENTS) -> list[Column]:
    return [first_nutrient_100g(F.col("nutriments"), n).alias(n.replace("-", "_") + "_100g") for n in names]


def flatten_nutriments(dump: DataFrame) -> DataFrame:
    """Fourteen per-100 g columns per row; no shuffle."""
    return dump.select("code", *flat_nutrient_columns())


def main_language_name(names: Column, lang: Column) -> Column:
    """Text of the 'main' entry, else of the row's language, else of the first."""
    chosen = F.coalesce(
        F.get(F.filter(names, lambda x: x["lang"] == F.lit("main")), 0),
        F.get(F.filter(names, lambda x: x["lang"] == lang), 0),
        F.get(names, 0),
    )
    return chosen["text"]


def nutrient_levels(tags: Column) -> Column:
    """Non-NULL elements sorted in binary order and joined by ','."""
    return F.array_join(F.array_sort(F.filter(tags, lambda x: x.isNotNull())), ",")


def _integral(value: Column) -> Column:
    """A bigint from an integer-valued variant number, else NULL."""
    whole = F.try_variant_get(value, "$", "decimal(38,10)") == F.try_variant_get(value, "$", "decimal(38,0)")
    return F.when(whole, F.try_variant_get(value, "$", "bigint"))


def _variant_of_kind(v: Column, path: str, kinds: tuple[str, ...], prefixes: tuple[str, ...] = ()) -> Column:
    value = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(value)
    ok = kind.isin(*kinds)
    for p in prefixes:
        ok = ok | kind.startswith(p)
    return F.when(value.isNotNull() & ok, value)


def parse_ecoscore(text: Column) -> list[Column]:
    """Typed fields of the environmental-score JSON; wrong kinds give NULL."""
    v = F.try_parse_json(text)
    status = _variant_of_kind(v, "$.status", ("STRING",))
    score = _variant_of_kind(v, "$.score", ("BIGINT", "INT", "SMALLINT", "TINYINT"), ("DECIMAL(",))
    co2 = _variant_of_kind(v, "$.agribalyse.co2_total", ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
                           ("DECIMAL(",))
    epi = _variant_of_kind(v, "$.adjustments.origins_of_ingredients.epi_score",
                           ("BIGINT", "INT", "SMALLINT", "TINYINT"), ("DECIMAL(",))
    return [
        F.try_variant_get(status, "$", "string").alias("ecoscore_status"),
        _integral(score).alias("ecoscore_score"),
        F.try_variant_get(co2, "$", "double").alias("co2_total"),
        _integral(epi).alias("epi_score"),
    ]


CLEAN_COLUMNS = ("code", "product_name", "brands", "quantity", "nutriscore_grade", "ecoscore_grade",
                 "compared_to_category", "additives_n", "ingredients_n", "nova_group", "created_at",
                 "last_modified_at", "nutrient_levels", "energy_kcal_100g", "fat_100g", "sugars_100g",
                 "proteins_100g", "salt_100g", "is_canadian")


def clean_core_dump(dump: DataFrame) -> DataFrame:
    """The export cleaned into one analytical product table.

    Drops NULL codes and keeps one copy of exact repeated rows (deduplicated
    on a content fingerprint, so only narrow cleaned rows are shuffled).
    """
    rows = with_fingerprint(dump.where(F.col("code").isNotNull()))
    cleaned = rows.select(
        FINGERPRINT, "code",
        main_language_name(F.col("product_name"), F.col("lang")).alias("product_name"),
        *[null_if_in(c, EXPORT_SENTINELS[c]).alias(c) for c in ("brands", "quantity", "nutriscore_grade",
                                                                 "ecoscore_grade")],
        strip_tag_prefix("compared_to_category").alias("compared_to_category"),
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("additives_n", "ingredients_n")],
        "nova_group",
        F.timestamp_seconds("created_t").alias("created_at"),
        F.timestamp_seconds("last_modified_t").alias("last_modified_at"),
        nutrient_levels(F.col("nutrient_levels_tags")).alias("nutrient_levels"),
        *[first_nutrient_100g(F.col("nutriments"), n).alias(n.replace("-", "_") + "_100g")
          for n in ("energy-kcal", "fat", "sugars", "proteins", "salt")],
        has_exact_tag("countries_tags", "en:canada").alias("is_canadian"),
    )
    return cleaned.dropDuplicates([FINGERPRINT]).select(*CLEAN_COLUMNS)

