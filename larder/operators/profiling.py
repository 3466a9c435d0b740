"""Profiling a wide table: keys, duplicates, NULLs and column statistics.

Every statistic over many columns is computed in one aggregation pass with
one output row, then unpivoted; the number of scans does not grow with the
number of columns. Exact quartiles use a distributed rank computation
(range-partitioned value counts with per-partition offsets) instead of a
percentile buffer that would hold every distinct value in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.dimensions import FINGERPRINT, with_fingerprint
from larder.operators.ordering import with_running_total
from larder.session import partitions_for

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

KINDS = {
    "numeric": lambda t: isinstance(t, NUMERIC),
    "string": lambda t: isinstance(t, (T.StringType, T.VarcharType, T.CharType)),
    "list": lambda t: isinstance(t, T.ArrayType),
    "struct": lambda t: isinstance(t, T.StructType),
}


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    test = KINDS[kind]
    return [f.name for f in df.schema.fields if test(f.dataType)]


def select_by_type(df: DataFrame, kind: str = "list") -> DataFrame:
    """The columns of one kind (numeric, string, list or struct), in table order."""
    return df.select(*[_q(c) for c in columns_of_kind(df, kind)])


def _unpivot(one_row: DataFrame, entries: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*entries)))


def verify_primary_key(df: DataFrame, key: str = "code") -> DataFrame:
    """Row count, distinct keys (NULL counted once), uniqueness and NULL presence."""
    k = _q(key)
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(k).alias("_distinct"),
        F.max(k.isNull()).alias("_nulls"),
    )
    has_nulls = F.coalesce(F.col("_nulls"), F.lit(False))
    distinct = (F.col("_distinct") + F.when(has_nulls, 1).otherwise(0)).cast("bigint")
    return stats.select(
        "row_count", distinct.alias("distinct_codes"),
        (distinct == F.col("row_count")).alias("is_unique"), has_nulls.alias("has_nulls"),
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows identical in every column to another row; all copies count. Only fingerprints of rows are shuffled."""
    groups = with_fingerprint(df).groupBy(FINGERPRINT).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                      .cast("bigint").alias("duplicate_rows"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and unrounded percentage of every top-level column."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_q(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)
    ]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
            F.col(f"_null_{i}").cast("bigint").alias("null_count"),
            F.try_divide(F.lit(100.0) * F.col(f"_null_{i}"), F.col("_rows").cast("double")).alias("null_pct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return _unpivot(stats, entries)


def high_null_columns(df: DataFrame, threshold: float = 80) -> DataFrame:
    """Columns strictly above ``threshold`` percent NULL, worst first."""
    return (
        null_profile(df).where(F.col("null_pct") > F.lit(float(threshold)))
        .orderBy(F.col("null_pct").desc(), F.col("column_name").asc())
        .select("column_name", "null_count", "null_pct")
    )


def _base_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        v = _q(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"), F.count_if(v.isNull()).alias(f"z{i}"), F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"z{i}").cast("bigint").alias("null_count"), F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("std"),
            F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _unpivot(stats, entries)


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


QUARTILES = (("q25", 1, 4), ("q50", 1, 2), ("q75", 3, 4))


def exact_quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column, for p in 1/4, 1/2, 3/4: the smallest v with at least p of values <= v."""
    counts = _long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w"))
    ranked = with_running_total(counts, "column_name", "value", "w", "cum", partitions_for(df))
    totals = counts.groupBy("column_name").agg(F.sum("w").alias("total"))
    joined = ranked.join(F.broadcast(totals), "column_name")
    return joined.groupBy("column_name").agg(*[
        F.min(F.when(F.col("cum") * den >= F.col("total") * num, F.col("value"))).alias(name)
        for name, num, den in QUARTILES
    ])


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Observed values within ``count / accuracy`` ranks of the exact quartiles, one pass."""
    stats = df.agg(*[
        F.percentile_approx(_q(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"p{i}")
        for i, c in enumerate(cols)
    ])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}")[0].alias("q25"), F.col(f"p{i}")[1].alias("q50"),
                 F.col(f"p{i}")[2].alias("q75"))
        for i, c in enumerate(cols)
    ]
    return _unpivot(stats, entries)


DESCRIBE_COLUMNS = ("column_name", "count", "null_count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_numeric(df: DataFrame, exact: bool = True) -> DataFrame:
    """Count, NULLs, mean, sample deviation, extremes and quartiles per numeric column."""
    cols = columns_of_kind(df, "numeric")
    base = _base_numeric(df, cols)
    quartiles = exact_quartiles(df, cols) if exact else approx_quartiles(df, cols)
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return base.join(F.broadcast(quartiles), "column_name", "left").orderBy(order).select(*DESCRIBE_COLUMNS)


def describe_strings(df: DataFrame) -> DataFrame:
    """Count, NULLs and binary-order extremes of every string column."""
    cols = columns_of_kind(df, "string")
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(_q(c)).alias(f"n{i}"), F.count_if(_q(c).isNull()).alias(f"z{i}"),
                 F.min(_q(c)).alias(f"lo{i}"), F.max(_q(c)).alias(f"hi{i}")]
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
                 F.col(f"z{i}").cast("bigint").alias("null_count"), F.col(f"lo{i}").alias("min"),
                 F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)
    ]
    return _unpivot(df.agg(*aggs), entries)


def describe_table(df: DataFrame) -> DataFrame:
    """Shape plus each column's position, type and fill, in table order."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(_q(f.name).isNull()).alias(f"_z{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").cast("bigint").alias("row_count"),
            F.lit(len(fields)).alias("column_count"), F.col(f"_z{i}").cast("bigint").alias("null_count"),
            (F.col("_rows") - F.col(f"_z{i}")).cast("bigint").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return _unpivot(stats, entries)


def country_coverage(df: DataFrame, tag: str = "en:canada") -> DataFrame:
    """Total rows, rows tagged exactly ``tag``, and their one-decimal share."""
    from larder.functions.numbers import percent
    from larder.functions.tags import has_exact_tag

    stats = df.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.count_if(has_exact_tag("countries_tags", tag)).alias("tagged_rows"))
    return stats.select(
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("tagged_rows").cast("bigint").alias("tagged_rows"),
        percent(F.col("tagged_rows"), F.col("total_rows"), 1).alias("tagged_pct"),
    )


def nutrient_name_frequency(df: DataFrame, k: int = 20) -> DataFrame:
    """The k most listed nutrient names (entries, not products), ties by name."""
    names = df.select(F.explode("nutriments.name").alias("name")).where(F.col("name").isNotNull())
    return (names.groupBy("name").agg(F.count(F.lit(1)).alias("entry_count"))
            .orderBy(F.col("entry_count").desc(), F.col("name").asc()).limit(k))


# Columns to drop whatever their fill, by reason; checked in this order.
ADMINISTRATIVE = ("checkers_tags", "correctors_tags", "informers_tags", "creator", "last_editor",
                  "last_modified_by", "entry_dates_tags", "last_edit_dates_tags", "rev", "schema_version",
                  "max_imgid", "data_sources_tags", "misc_tags", "states_tags", "complete", "completeness")
ADMINISTRATIVE_PREFIX = "data_quality_"
DUPLICATE = ("brands_tags", "nova_groups_tags", "nova_groups", "main_countries_tags", "languages_tags",
             "product_quantity", "product_quantity_unit", "ingredients_text", "ingredients_original_tags",
             "generic_name")
LOW_VALUE = ("with_sweeteners", "with_non_nutritive_sweeteners", "ecoscore_score", "images", "editors",
             "photographers")


def prune_decisions(df: DataFrame, max_null_pct: float = 80) -> DataFrame:
    """Per column: kept, and the first matching reason to drop it."""
    name = F.col("column_name")
    admin = name.isin(*ADMINISTRATIVE) | (name.startswith(ADMINISTRATIVE_PREFIX) & name.endswith("_tags"))
    reason = (
        F.when(admin, F.lit("administrative"))
        .when(name.isin(*DUPLICATE), F.lit("duplicate"))
        .when(name.isin(*LOW_VALUE), F.lit("low_value"))
        .when(F.col("null_pct") > F.lit(float(max_null_pct)), F.lit("high_null"))
    )
    return null_profile(df).select("column_name", reason.isNull().alias("kept"), reason.alias("reason"), "position")
