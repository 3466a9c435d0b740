"""Intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.sources.files import write_version


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once, compressed, below the session's shared folder and read it back.

    This cuts the lineage like a checkpoint, survives lost executors, and computes the result only once.
    """
    return df.sparkSession.read.parquet(write_version(df, name))
