"""Products over time, from edits in the order they were made rather than the order they arrived.

An edit is a row with ``code``, ``last_modified_t`` (epoch seconds), the order in which it arrived, and product fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import percent
from larder.functions.tags import mentions_country

TRACKED = ("product_name", "brands", "nutriscore_grade", "nova_group")
LAST_SECOND = 253402300799  # 9999-12-31 23:59:59 UTC


def dated_edits(edits: DataFrame) -> DataFrame:
    """Edits with a non-empty code and a modification time that a calendar has."""
    return edits.where((F.col("code") != "") & F.col("last_modified_t").between(0, LAST_SECOND))


def last_edits(edits: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """The last edit for each combination of ``keys``, found by partial aggregation so that a hot code stays spread."""
    last = F.max(F.struct(*order, *keep)).alias("_last")
    return edits.groupBy(*keys).agg(last).select("*", *[f"_last.{c}" for c in keep]).drop("_last")


def version_history(edits: DataFrame, order: Sequence[str], tracked: Sequence[str] = TRACKED) -> DataFrame:
    """One row per version of a product: the tracked values and from when to when they held.

    Of several edits in one second the last in ``order`` counts. A version starts at the first edit and wherever a tracked
    value differs from the edit before (NULL equals NULL). Late edits take their place by modification time.

    Edits are compared within each day of a code, at most one per second, and days are then chained by their last values.
    So a product edited constantly is never sorted in one task.
    """
    values = F.struct(*tracked)
    seconds = last_edits(dated_edits(edits), ["code", "last_modified_t"], order, tracked).select(
        "code", F.col("last_modified_t").alias("at"), F.floor(F.col("last_modified_t") / 86400).alias("day"), values.alias("values"))
    in_day = Window.partitionBy("code", "day").orderBy("at")
    compared = seconds.withColumn("before", F.lag("values").over(in_day)).withColumn(
        "change", F.when(F.col("before").isNull(), 0).otherwise((~F.col("values").eqNullSafe(F.col("before"))).cast("int")))

    by_day = Window.partitionBy("code").orderBy("day")
    days = compared.groupBy("code", "day").agg(
        F.min_by("values", "at").alias("first"), F.max_by("values", "at").alias("last"), F.sum("change").alias("changes"))
    last_before = F.lag("last").over(by_day)
    days = days.withColumn("opens", (last_before.isNull() | ~F.col("first").eqNullSafe(last_before)).cast("int")).select(
        "code", "day", "opens",
        F.coalesce(F.sum(F.col("changes") + F.col("opens")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))

    starts = F.when(F.col("before").isNull(), F.col("opens")).otherwise(F.col("change")) == 1
    numbered = compared.join(days, ["code", "day"]).select(
        "code", "at", "values", starts.alias("starts"),
        (F.col("earlier") + F.col("opens") + F.sum("change").over(in_day)).cast("bigint").alias("version"))
    # Each edit counts for its version; one that starts a version also ends the one before.
    own = F.struct("version", F.col("at").alias("since"), F.lit(None).cast("bigint").alias("until"), "values")
    end = F.struct((F.col("version") - 1).alias("version"), F.lit(None).cast("bigint").alias("since"), F.col("at").alias("until"), "values")
    marks = numbered.select("code", F.inline(F.when(F.col("starts") & (F.col("version") > 1), F.array(own, end)).otherwise(F.array(own))))
    return marks.groupBy("code", "version").agg(
        F.timestamp_seconds(F.min("since")).alias("valid_from"), F.timestamp_seconds(F.max("until")).alias("valid_to"),
        F.min_by("values", "since").alias("values"), F.count("since").alias("edit_count"),
    ).select("code", "version", "valid_from", "valid_to", *[F.col("values")[c].alias(c) for c in tracked], "edit_count")


def brand_shares(edits: DataFrame, order: Sequence[str], k: int = 20, country: str = "canada") -> DataFrame:
    """Monthly counts and shares of the ``k`` largest brands among a country's products edited in each month.

    A product counts once a month, as its last edit of the month has it, if it has a name and a brand. The largest brands
    are those with most products over all months. Every one of them has a row for every month, with zero where it has none.
    """
    month = F.date_format(F.timestamp_seconds("last_modified_t"), "yyyy-MM")
    fields = ("product_name", "brands", "countries_tags")
    monthly = last_edits(dated_edits(edits).withColumn("month", month), ["month", "code"], ("last_modified_t", *order), fields)
    branded = monthly.where(F.col("product_name").isNotNull() & (F.col("brands") != "") & mentions_country("countries_tags", country))
    counts = branded.groupBy("month", "brands").agg(F.count(F.lit(1)).alias("product_count"))
    largest = (counts.groupBy("brands").agg(F.sum("product_count").alias("n")).orderBy(F.desc("n"), "brands").limit(k)
               .agg(F.collect_list("brands")).scalar())
    grid = counts.groupBy("month").agg(F.sum("product_count").alias("all_products")).select("*", F.explode(largest).alias("brands"))
    found = F.coalesce("product_count", F.lit(0)).cast("bigint")
    return grid.join(counts, ["month", "brands"], "left").select(
        "month", "brands", found.alias("product_count"), percent(found, F.col("all_products"), 2).alias("percentage_of_total"))
