"""Shared pieces of the reference SQL (DuckDB dialect) used to test the jobs.

Each job module keeps its own statement as a top-level constant; the pieces
here are the relations several statements start from, written once.
"""

from __future__ import annotations

# A decimal number: optional sign, digits with an optional point, optional exponent.
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def json_number_sql(doc: str, path: str) -> str:
    """DuckDB expression: a JSON number, or a string holding a decimal, as DOUBLE."""
    v = f"json_extract({doc}, '{path}')"
    s = f"trim(json_extract_string({doc}, '{path}'))"
    return (
        f"(CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(CAST({v} AS DOUBLE)) "
        f"THEN CAST({v} AS DOUBLE) "
        f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({s}, '{_DECIMAL}') "
        f"AND isfinite(CAST({s} AS DOUBLE)) THEN CAST({s} AS DOUBLE) END)"
    )


SILVER_PRODUCTS_SQL = """
SELECT row_id, code, product_name, brands, quantity, categories, allergens, traces, ingredients_text,
       CASE WHEN nutriscore_grade IN ('unknown', 'not-applicable') THEN NULL ELSE nutriscore_grade END
           AS nutriscore_grade,
       nova_group, additives_n, ingredients_n, scans_n, unique_scans_n,
       to_timestamp(created_t) AS created_at, to_timestamp(last_modified_t) AS last_modified_at,
       true AS is_canadian
FROM catalog_products
WHERE code IS NOT NULL AND product_name IS NOT NULL
  AND coalesce(len(list_filter(countries_tags, lambda t: lower(t) LIKE '%canada%')) > 0, false)
"""

_NUTRIENTS = [
    ("energy-kcal_100g", "energy_kcal"), ("sugars_100g", "sugars_g"), ("fat_100g", "fat_g"),
    ("proteins_100g", "proteins_g"), ("carbohydrates_100g", "carbohydrates_g"), ("sodium_100g", "sodium_g"),
    ("fiber_100g", "fiber_g"),
]

SILVER_NUTRIMENTS_SQL = (
    "SELECT code, "
    + ", ".join(f"{json_number_sql('data', '$.nutriments.\"' + key + '\"')} AS {name}" for key, name in _NUTRIENTS)
    + " FROM catalog_products WHERE code IS NOT NULL"
)

PRODUCTS_WIDE_SQL = f"""
WITH s AS ({SILVER_PRODUCTS_SQL}), n AS ({SILVER_NUTRIMENTS_SQL})
SELECT s.code, s.product_name, s.brands, s.categories, s.nutriscore_grade, s.nova_group,
       nullif(trim(split_part(s.categories, ',', 1)), '') AS main_category,
       n.energy_kcal AS energy_kcal_100g, n.sugars_g AS sugars_100g, n.fat_g AS fat_100g,
       n.proteins_g AS proteins_100g, n.carbohydrates_g AS carbohydrates_100g, n.sodium_g AS sodium_100g,
       n.fiber_g AS fiber_100g
FROM s LEFT JOIN n ON s.code = n.code
"""
