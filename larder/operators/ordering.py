"""Global order positions without funnelling rows through one task.

A window ``row_number() OVER (ORDER BY k)`` has no partition key, so Spark
moves every row into a single task. Here the rows are range-partitioned and
sorted once, checkpointed so the partitioning is fixed, and numbered in two
cheap passes: each partition's row count gives an offset (a table with one
row per partition, safe to broadcast) and each row adds its offset to its
index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from larder.session import partitions_for, work_root

_PART = "_range_part"
_ROW = "_row_in_part"


def _sorted_checkpoint(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    work_root(spark)
    n = partitions or partitions_for(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias(_ROW),
    )
    return tagged.checkpoint(eager=True)


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n in the given global order (ties in arbitrary order)."""
    staged = _sorted_checkpoint(df, order, partitions)
    sizes = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = staged.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col("_offset") + F.col(_ROW) + 1).cast("bigint")
    )
    return numbered.drop(_PART, _ROW, "_offset")


def with_running_total(df: DataFrame, group: str, order: str, weight: str, name: str = "running_total",
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over rows of the same ``group`` up to
    and including this row, in ``order`` (rows must be unique on group, order).

    Rows are range-partitioned on (group, order); every partition computes local
    running sums and adds the totals of the earlier partitions of the group,
    so no task ever holds a whole group.
    """
    staged = _sorted_checkpoint(df, [F.col(group), F.col(order)], partitions)
    part_totals = staged.groupBy(_PART, group).agg(F.sum(weight).alias("_w"))
    offsets = part_totals.select(
        _PART, group,
        F.coalesce(
            F.sum("_w").over(Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = Window.partitionBy(_PART, group).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, 0)
    summed = staged.withColumn("_local", F.sum(weight).over(local))
    return (
        summed.join(F.broadcast(offsets), [_PART, group])
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop(_PART, _ROW, "_offset", "_local")
    )
