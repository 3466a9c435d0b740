"""Monitoring reports: implausible nutrient values and the change feed's health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import percent
from larder.sources.change_feed import file_day as covered_day

# Physical upper limits per 100 g: no gram nutrient exceeds the 100 g it is
# measured in, and no food exceeds pure fat's 900 kcal.
GRAM_NUTRIENTS = ("sugars_g", "fat_g", "proteins_g", "carbohydrates_g", "sodium_g", "fiber_g")
MAX_GRAMS = 100.0
MAX_KCAL = 900.0


def nutrient_outliers(nutriments: DataFrame) -> DataFrame:
    """Nutrient values no food can have: negative, or above the physical limit.

    One row per (code, nutrient) flagged, from the silver nutrient table;
    values are reported as stored (unit slips show up as 1000 times too big).
    """
    limits = {name: MAX_GRAMS for name in GRAM_NUTRIENTS} | {"energy_kcal": MAX_KCAL}
    entries = F.array(*[
        F.struct(F.lit(name).alias("nutrient"), F.col(name).alias("value"), F.lit(limit).alias("limit"))
        for name, limit in limits.items()
    ])
    long = nutriments.select("code", F.inline(entries))
    problem = (F.when(F.col("value") < 0, F.lit("negative"))
               .when(F.col("value") > F.col("limit"), F.lit("above_physical_max")))
    return long.select("code", "nutrient", "value", problem.alias("problem")).where(F.col("problem").isNotNull())


def edit_hotspots(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k most edited barcodes of the feed and their share of all keyed lines.

    Counting is a hash aggregation with map-side partial aggregation, so a
    barcode holding a large share of the feed adds one row per task.
    """
    keyed = docs.where(F.col("code").isNotNull())
    total = keyed.agg(F.count(F.lit(1))).scalar()
    per_code = keyed.groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return (per_code.orderBy(F.col("lines").desc(), F.col("code").asc()).limit(k)
            .select("code", "lines", percent(F.col("lines"), total, 2).alias("share_pct"), "first_landed",
                    "last_landed"))


def feed_arrival_lag(docs: DataFrame) -> DataFrame:
    """Per landing day (UTC): files and lines landed, files landing after their
    day, and edits older than the day their file covers.

    A file's day is the eight-digit date in its name.
    """
    file_day = covered_day(F.col("file_name"))
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int"))
    edit_day = F.date_from_unix_date(F.floor(F.col("last_modified_t") / 86400).cast("int"))
    rows = docs.select("file_name", file_day.alias("file_day"), landed_day.alias("landed_day"),
                       edit_day.alias("edit_day"))
    return rows.groupBy("landed_day").agg(
        F.count_distinct("file_name").alias("files"),
        F.count_distinct(F.when(F.col("landed_day") > F.col("file_day"), F.col("file_name"))).alias("late_files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("edit_day") < F.col("file_day")).alias("late_edits"),
    ).orderBy("landed_day")
