import tempfile

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.plans.feed import DELTA_COLUMNS, delta_target, delta_winners, merge_delta, empty_packagings
from larder.sources import change_feed
from larder.sources.files import read_table
from larder.streaming.change_stream import StreamLayout, latest_products, stream_change_merge
from tests.oracle import assert_same


def _land(spark, changes, folder, bounds):
    """Write the feed as several files, one per arrival slice (oldest first)."""
    # The test feed is small, so one ordered window over it is fine here.
    ranked = changes.select("*", F.row_number().over(Window.orderBy("landed_at", "change_id")).alias("_n"))
    for i, (lo, hi) in enumerate(bounds):
        part = ranked.where((F.col("_n") > lo) & (F.col("_n") <= hi)).drop("_n")
        part.coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def test_stream_equals_batch_and_restarts(spark, sf_tiny):
    changes = read_table(spark, sf_tiny, "product_changes")
    bronze = read_table(spark, sf_tiny, "catalog_products")
    n = changes.count()
    landing = tempfile.mkdtemp(prefix="landing-")
    layout = StreamLayout(tempfile.mkdtemp(prefix="stream-"))
    cut = n // 3
    _land(spark, changes, landing, [(0, cut), (cut, 2 * cut)])
    source = f"{landing}/*"
    stream_change_merge(spark, source, bronze, changes.schema, layout, max_files_per_trigger=1)
    # More files land after a stop; the restarted stream picks up only those.
    _land(spark, changes, landing + "/later", [(2 * cut, n)])
    stream_change_merge(spark, f"{landing}/{{*,later/*}}", bronze, changes.schema, layout, max_files_per_trigger=1)
    final = latest_products(spark, layout, bronze).select(*DELTA_COLUMNS)

    docs = change_feed.feed_documents(changes)
    batch, _ = merge_delta(delta_target(bronze), empty_packagings(spark), delta_winners(docs), "batch")
    assert_same(final, batch.select(*DELTA_COLUMNS).toPandas())

    log = spark.read.parquet(f"{layout.root}/log")
    assert log.count() == 3
    # A rerun on the same checkpoint reads nothing and leaves the table as it is.
    stream_change_merge(spark, f"{landing}/{{*,later/*}}", bronze, changes.schema, layout, max_files_per_trigger=1)
    assert spark.read.parquet(f"{layout.root}/log").count() == 3
    assert_same(latest_products(spark, layout, bronze).select(*DELTA_COLUMNS), batch.select(*DELTA_COLUMNS).toPandas())
    assert pq.read_table(layout.products(2)).num_rows == final.count()


def test_files_may_be_read_in_any_order(spark, sf_tiny):
    changes = read_table(spark, sf_tiny, "product_changes")
    bronze = read_table(spark, sf_tiny, "catalog_products")
    n = changes.count()
    landing = tempfile.mkdtemp(prefix="landing-")
    layout = StreamLayout(tempfile.mkdtemp(prefix="stream-"))
    for lo, hi in ((n // 2, n), (0, n // 2)):  # the newer half first
        _land(spark, changes, f"{landing}/{lo}", [(lo, hi)])
        stream_change_merge(spark, f"{landing}/*/*", bronze, changes.schema, layout)
    products, packagings = merge_delta(delta_target(bronze), empty_packagings(spark),
                                       delta_winners(change_feed.feed_documents(changes)), "batch")
    assert_same(latest_products(spark, layout, bronze).select(*DELTA_COLUMNS), products.select(*DELTA_COLUMNS).toPandas())
    assert_same(spark.read.parquet(layout.packagings(1)), packagings.toPandas())
