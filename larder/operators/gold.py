"""Silver to gold: the product fact table, its keyless projection, and the
grade by processing-group summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.ordering import with_positions

ACT_COLUMNS = (
    "code", "product_name", "brands", "quantity", "categories", "nutriscore_grade", "nova_group",
    "additives_n", "ingredients_n", "scans_n", "unique_scans_n", "created_at", "last_modified_at",
)


def act_products(silver: DataFrame) -> DataFrame:
    """The 13-column product projection, keyed rows only."""
    return silver.where(F.col("code").isNotNull()).select(*ACT_COLUMNS)


def fact_products(silver: DataFrame, partitions: int | None = None) -> DataFrame:
    """``act_products`` plus ``product_sk``: 1..n without gaps in binary code order.

    Keys shift when products are added. Numbering uses range partitions and
    per-partition offsets, so the result does not depend on the input's
    partitioning and no single task receives the whole table.
    """
    numbered = with_positions(act_products(silver), [F.col("code")], "product_sk", partitions)
    return numbered.select("product_sk", *ACT_COLUMNS)


def grade_nova_summary(silver: DataFrame) -> DataFrame:
    """Per (grade, NOVA group) of graded products: count and average counters.

    A NULL NOVA group is its own group; junk grades are their own groups.
    Means are unrounded and skip NULLs. Sorted by grade, then group with NULL
    last.
    """
    return (
        silver.where(F.col("nutriscore_grade").isNotNull())
        .groupBy("nutriscore_grade", "nova_group")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.avg("ingredients_n").alias("avg_ingredients"),
            F.avg("additives_n").alias("avg_additives"),
        )
        .orderBy(F.col("nutriscore_grade").asc(), F.col("nova_group").asc_nulls_last())
    )
