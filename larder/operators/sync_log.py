"""The sync run log: one row per sync run, successes and failures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = (
    "sync_id bigint, last_sync timestamp, records_processed bigint, records_inserted bigint, "
    "records_updated bigint, status string, error_message string, sync_type string"
)
LOG_COLUMNS = ("sync_id", "last_sync", "records_processed", "records_inserted", "records_updated",
               "status", "error_message", "sync_type")


def last_success(log: DataFrame) -> Column:
    """Scalar column: the latest ``last_sync`` of a successful run, or NULL."""
    return log.where(F.col("status") == F.lit("success")).agg(F.max("last_sync")).scalar()


def last_success_time(log: DataFrame) -> DataFrame:
    """One row: the next incremental cursor (NULL when no run succeeded)."""
    return log.where(F.col("status") == F.lit("success")).agg(F.max("last_sync").alias("last_success"))


def latest_run_time(log: DataFrame) -> datetime | None:
    """When the successful run with the greatest id ran; runs over past days may be dated before older ones."""
    return log.where(F.col("status") == F.lit("success")).agg(F.max_by("last_sync", "sync_id")).first()[0]


def sync_history(log: DataFrame, limit: int = 10) -> DataFrame:
    """The most recent runs, failures included, newest first."""
    return log.orderBy(F.col("last_sync").desc(), F.col("sync_id").desc()).limit(limit).select(*LOG_COLUMNS)


def next_run_id(log: DataFrame) -> Column:
    """Scalar column: one more than the largest run id so far (1 for an empty log)."""
    return log.agg(F.coalesce(F.max("sync_id"), F.lit(0)) + 1).scalar()


def success_row(counts: DataFrame, run_id: Column, now: datetime | Column, sync_type: str) -> DataFrame:
    """The log row of a successful run, from a one-row frame of counters."""
    clock = now if isinstance(now, Column) else F.lit(now)
    return counts.select(
        run_id.cast("bigint").alias("sync_id"),
        clock.cast("timestamp").alias("last_sync"),
        F.col("records_processed").cast("bigint").alias("records_processed"),
        F.col("records_inserted").cast("bigint").alias("records_inserted"),
        F.col("records_updated").cast("bigint").alias("records_updated"),
        F.lit("success").alias("status"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(sync_type).alias("sync_type"),
    )


def failure_row(spark: SparkSession, run_id: int, now: datetime, error: str, sync_type: str) -> DataFrame:
    """The log row of a failed run: nothing processed, counters NULL."""
    return spark.createDataFrame([(run_id, now, 0, None, None, "failed", error, sync_type)], LOG_SCHEMA)


def append_runs(rows: DataFrame, log_path: str) -> None:
    """Append rows to the run-log folder."""
    rows.select(*LOG_COLUMNS).write.mode("append").parquet(log_path)
