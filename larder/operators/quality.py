"""Data tests: generic checks returning offending rows, and the declared suite.

The generic checks (not-null, unique, accepted values, relationships) each
return the offending rows or values; no row means the check passes. The
declared suite over bronze, silver products and silver nutriments is fused:
silver and nutriments are filters of bronze, so every key check (bronze and
silver uniqueness, the nutriments-to-silver relationship) comes from one
aggregation of bronze by code, and the value checks from one aggregation of
silver rows. Two scans of bronze serve all eleven checks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.cleaning import GRADE_SENTINELS, null_if_in
from larder.operators.silver import silver_filter

GRADES = ("a", "b", "c", "d", "e")
NOVA_GROUPS = (1, 2, 3, 4)

CHECKS = (
    "raw_code_not_null", "raw_code_unique", "silver_code_unique", "silver_code_not_null",
    "silver_product_name_not_null", "silver_is_canadian_not_null", "silver_is_canadian_accepted",
    "silver_nutriscore_grade_accepted", "silver_nova_group_accepted", "nutriments_code_not_null",
    "nutriments_code_relationship",
)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Each distinct non-NULL value outside ``values``, with its row count.

    NULL never fails, and a NULL in ``values`` is ignored (it would make a
    NOT IN test unknown for every row).
    """
    allowed = [v for v in values if v is not None]
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*allowed)).groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def _key_stats(bronze: DataFrame, country: str) -> DataFrame:
    """Per bronze code (NULL included): bronze rows and silver rows."""
    return bronze.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(silver_filter(country)).alias("n_silver"),
    )


def _silver_values(bronze: DataFrame, country: str) -> DataFrame:
    return bronze.where(silver_filter(country)).select(
        "code", "product_name", F.lit(True).alias("is_canadian"),
        null_if_in("nutriscore_grade", GRADE_SENTINELS).alias("nutriscore_grade"), "nova_group",
    )


def _bad_grade(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(*GRADES)


def _bad_nova(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(*NOVA_GROUPS)


def quality_report(bronze: DataFrame, country: str = "canada") -> DataFrame:
    """Failures and pass or fail status of each declared check (eleven rows), for silver tables as bronze would give them."""
    keys = _key_stats(bronze, country).withColumn(
        "n_nutriments", F.when(F.col("code").isNotNull(), F.col("n_raw")).otherwise(0))
    return _report(keys, _silver_values(bronze, country))


def stored_quality_report(raw: DataFrame, products: DataFrame, nutriments: DataFrame) -> DataFrame:
    """The same eleven checks on stored tables: bronze, silver products and silver nutriments, each as it was written."""
    counts = ("n_raw", "n_silver", "n_nutriments")
    rows = None
    for name, table in zip(counts, (raw, products, nutriments)):
        part = table.select("code", *[F.lit(int(c == name)).alias(c) for c in counts])
        rows = part if rows is None else rows.unionByName(part)
    return _report(rows.groupBy("code").agg(*[F.sum(c).alias(c) for c in counts]), products)


def _report(keys: DataFrame, silver: DataFrame) -> DataFrame:
    """Run the checks on per-code row counts of the three tables and on the silver products."""
    code = F.col("code")

    def without_code(rows: str) -> Column:
        return F.coalesce(F.sum(F.when(code.isNull(), F.col(rows))), F.lit(0))

    key_checks = keys.agg(
        without_code("n_raw").alias("raw_code_not_null"),
        F.count_if(code.isNotNull() & (F.col("n_raw") > 1)).alias("raw_code_unique"),
        F.count_if(code.isNotNull() & (F.col("n_silver") > 1)).alias("silver_code_unique"),
        without_code("n_silver").alias("silver_code_not_null"),
        without_code("n_nutriments").alias("nutriments_code_not_null"),
        F.coalesce(F.sum(F.when(code.isNotNull() & (F.col("n_silver") == 0), F.col("n_nutriments"))), F.lit(0))
        .alias("nutriments_code_relationship"),
    )
    values = silver.agg(
        F.count_if(F.col("product_name").isNull()).alias("silver_product_name_not_null"),
        F.count_if(F.col("is_canadian").isNull()).alias("silver_is_canadian_not_null"),
        F.count_distinct(F.when(F.col("is_canadian").isNotNull() & ~F.col("is_canadian"), F.col("is_canadian")))
        .alias("silver_is_canadian_accepted"),
        F.count_distinct(F.when(_bad_grade(F.col("nutriscore_grade")), F.col("nutriscore_grade")))
        .alias("silver_nutriscore_grade_accepted"),
        F.count_distinct(F.when(_bad_nova(F.col("nova_group")), F.col("nova_group")))
        .alias("silver_nova_group_accepted"),
    )

    def long(one_row: DataFrame) -> DataFrame:
        names = [c for c in one_row.columns]
        return one_row.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failures")) for n in names])))

    report = long(key_checks).unionByName(long(values))
    order = F.array_position(F.array(*[F.lit(c) for c in CHECKS]), F.col("check_name"))
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return report.select("check_name", "failures", status.alias("status"), order.alias("_o")).orderBy("_o").drop("_o")


def quality_failures(bronze: DataFrame, country: str = "canada") -> DataFrame:
    """The offending rows and values behind each failing check.

    not-null checks give one row per offending row (value NULL, n 1);
    unique and accepted-value checks one row per offending value with its
    row count; the relationship check one row per orphan code.
    """
    code = F.col("code")
    keys = _key_stats(bronze, country)
    # One row per offending row, straight from a filtered scan, so the rows
    # stay spread over the scan's tasks however many there are.
    null_rows = bronze.where(code.isNull()).select(
        F.lit("raw_code_not_null").alias("check_name"), F.lit(None).cast("string").alias("value"),
        F.lit(1).cast("bigint").alias("n"))
    key_rows = keys.where(code.isNotNull()).select(F.inline(F.array(
        F.struct(F.lit("raw_code_unique").alias("check_name"), code.alias("value"),
                 F.col("n_raw").cast("bigint").alias("n"), (F.col("n_raw") > 1).alias("_bad")),
        F.struct(F.lit("silver_code_unique").alias("check_name"), code.alias("value"),
                 F.col("n_silver").cast("bigint").alias("n"), (F.col("n_silver") > 1).alias("_bad")),
        F.struct(F.lit("nutriments_code_relationship").alias("check_name"), code.alias("value"),
                 F.col("n_raw").cast("bigint").alias("n"), (F.col("n_silver") == 0).alias("_bad")),
    ))).where(F.col("_bad")).drop("_bad")
    silver = _silver_values(bronze, country)
    value_rows = silver.select(F.inline(F.array(
        F.struct(F.lit("silver_nutriscore_grade_accepted").alias("check_name"),
                 F.col("nutriscore_grade").alias("value"), _bad_grade(F.col("nutriscore_grade")).alias("_bad")),
        F.struct(F.lit("silver_nova_group_accepted").alias("check_name"),
                 F.col("nova_group").cast("string").alias("value"), _bad_nova(F.col("nova_group")).alias("_bad")),
    ))).where(F.col("_bad")).groupBy("check_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return null_rows.unionByName(key_rows).unionByName(value_rows)
