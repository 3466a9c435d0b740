"""Streaming delta load: merge every newly landed change file into products.

The change files are read with the file stream source; each micro-batch is
merged by ``foreachBatch`` into the products version the previous batch
wrote, with the batch load's rules (last line per code in arrival order,
packaging rows replaced per merged product). A line that arrived before the
one a product already holds changes nothing, so files may be read in any
order and any batch size. Every output of batch ``n`` is
written under a folder named by ``n`` and overwritten on replay, so the
at-least-once delivery of ``foreachBatch`` cannot double-apply a batch, and
the checkpoint lets a stopped stream resume where it left off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import merge
from larder.operators import sync_log as log_ops
from larder.plans.feed import DELTA_KEEP, delta_target, empty_packagings, merge_delta
from larder.session import new_location
from larder.sources import change_feed as feed_ops
from larder.sources.files import path_exists


@dataclass
class StreamLayout:
    """Folders of a streaming delta load (all under one root)."""

    root: str

    def products(self, batch_id: int) -> str:
        return f"{self.root}/products/batch={batch_id}"

    def packagings(self, batch_id: int) -> str:
        return f"{self.root}/packagings/batch={batch_id}"

    def quarantine(self, batch_id: int) -> str:
        return f"{self.root}/quarantine/batch={batch_id}"

    def log(self, batch_id: int) -> str:
        return f"{self.root}/log/batch={batch_id}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _merge_batch(spark: SparkSession, layout: StreamLayout, initial: DataFrame):
    def merge_one(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            products, packagings = delta_target(initial), empty_packagings(spark)
        else:
            products = spark.read.parquet(layout.products(batch_id - 1))
            packagings = spark.read.parquet(layout.packagings(batch_id - 1))
        batch = batch.persist()
        per_key = None
        try:
            docs = feed_ops.feed_documents(batch)
            # Read by the products, packagings and counter jobs of this batch.
            per_key = merge.latest_per_key(docs, "code", feed_ops.ARRIVAL_ORDER, keep=DELTA_KEEP,
                                           count_lines=True).persist()
            winners = merge.newer_than_stored(per_key.where(F.col("code").isNotNull()), products, "code",
                                              feed_ops.ARRIVAL_ORDER)
            new_products, new_packagings = merge_delta(products, packagings, winners, f"batch-{batch_id}")
            new_products.write.mode("overwrite").parquet(layout.products(batch_id))
            new_packagings.write.mode("overwrite").parquet(layout.packagings(batch_id))
            feed_ops.validate_change_lines(batch, with_line=True).write.mode("overwrite").parquet(
                layout.quarantine(batch_id))
            counts = merge.sync_counts(per_key, products, "code", skip_empty=False)
            row = log_ops.success_row(counts, F.lit(batch_id), batch.agg(F.max("landed_at")).scalar(), "incremental")
            row.write.mode("overwrite").parquet(layout.log(batch_id))
        finally:
            if per_key is not None:
                per_key.unpersist()
            batch.unpersist()
    return merge_one


def stream_change_merge(spark: SparkSession, source: str, initial: DataFrame, schema,
                        layout: StreamLayout | None = None, max_files_per_trigger: int | None = None,
                        base_path: str | None = None) -> StreamLayout:
    """Run the stream over every file landed so far, then stop.

    ``source`` is a folder of landed files, or a file or glob inside
    ``base_path``. Calling it again with the same layout reads only files
    that landed since; with nothing new it merges nothing and the table is
    unchanged.
    """
    layout = layout or StreamLayout(new_location(spark, "change_stream"))
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (stream.writeStream.foreachBatch(_merge_batch(spark, layout, initial))
             .option("checkpointLocation", layout.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return layout


def latest_products(spark: SparkSession, layout: StreamLayout, initial: DataFrame) -> DataFrame:
    """The products version of the last completed batch (the initial table if none)."""
    versions = spark.read.parquet(f"{layout.root}/log").agg(F.max("sync_id")).first()[0] \
        if path_exists(spark, f"{layout.root}/log") else None
    if versions is None:
        return delta_target(initial)
    return spark.read.parquet(layout.products(int(versions)))

