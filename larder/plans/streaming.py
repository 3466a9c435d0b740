"""Streaming job over the landed change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.feed import DELTA_COLUMNS
from larder.sources.files import read_table
from larder.streaming.change_stream import StreamLayout, latest_products, stream_change_merge as run_stream


def stream_change_merge(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream the landed change lines into the products table; return the final version.

    With a ``state`` folder the stream goes on from the checkpoint and the products that the last run left there.
    """
    # A glob naming the one table file: the file stream source reads folders
    # or globs, and a glob keeps ``folder`` as the base path.
    source = f"{folder.rstrip('/')}/{{product_changes.parquet}}"
    initial = read_table(spark, folder, "catalog_products")
    schema = read_table(spark, folder, "product_changes").schema
    layout = run_stream(spark, source, initial, schema, base_path=folder,
                        layout=StreamLayout(f"{state.rstrip('/')}/change_stream") if state else None)
    return latest_products(spark, layout, initial).select(*DELTA_COLUMNS)
