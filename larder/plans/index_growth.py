"""The search index over many daily syncs: who joins when, and which entries have gone stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators import merge, search
from larder.operators import sync_log as log_ops
from larder.plans.feed import replay_daily_syncs, replayed_documents
from larder.plans.search import INDEX_COLUMNS
from larder.session import new_location
from larder.sources.change_feed import ARRIVAL_ORDER
from larder.sources.files import read_table
from larder.sources.state import State

_FIELDS = ("product_name", "brands", "ingredients_text")


def product_states(bronze: DataFrame, docs: DataFrame, first_no) -> DataFrame:
    """For each code, the row with which it first has a name after a sync (``joined``, on day ``day_no``) and its ``last`` row.

    A product's state after a sync is its last line up to that day, or else its row in ``bronze``. So it first has a name
    either before any line of the first sync touches it, or on the first day whose last line names it. Lines are reduced to
    one for each code and day first.
    """
    row = F.struct(*_FIELDS).alias("row")
    daily = docs.where(merge.valid_key("code", skip_empty=True)).groupBy("code", "day_no").agg(
        F.max_by(F.struct(*_FIELDS), F.struct(*ARRIVAL_ORDER)).alias("row"))
    # The given row counts as a day of its own, before all syncs.
    rows = bronze.select("code", F.lit(-1).alias("day_no"), row).unionByName(daily)
    named, synced = F.col("row")["product_name"].isNotNull(), F.col("day_no") >= 0
    found = rows.groupBy("code").agg(
        F.max(F.when(~synced & named, F.col("row"))).alias("given"), F.count_if(F.col("day_no") == first_no).alias("in_first"),
        F.min_by("row", F.when(synced & named, F.col("day_no"))).alias("later"), F.min(F.when(synced & named, F.col("day_no"))).alias("later_day"),
        F.max_by("row", "day_no").alias("last"))
    at_once = F.col("given").isNotNull() & (F.col("in_first") == 0)
    return found.select("code", F.when(at_once, F.col("given")).when(F.col("later_day").isNotNull(), F.col("later")).alias("joined"),
                        F.when(at_once, first_no).otherwise(F.col("later_day")).alias("day_no"), "last")


def grow_search_index(spark: SparkSession, folder: str, first_day: str = "2026-01-01", last_day: str = "2026-06-30",
                      state: str | None = None) -> DataFrame:
    """Run the daily syncs and let new products join the search index after each; return all entries.

    An entry keeps the document it was added with; ``is_stale`` tells whether the product now reads differently (NULL if it
    is gone or has no name). All days are computed at once. The state folder, a fresh one by default, keeps the bronze, the
    run log, the dated index with its vectors, and ``index_runs``: existing, added and total entries of each sync. A later
    call with it goes on with the days and lines since.
    """
    kept = State(spark, state or new_location(spark, "index_growth"))
    changes = read_table(spark, folder, "product_changes")
    given = read_table(spark, folder, "catalog_products")
    bronze, since = kept.table("bronze", given), None
    if kept.current("bronze"):
        since = log_ops.latest_run_time(kept.table("sync_runs", given))
    index = kept.table("dated_index", search.embed_documents(read_table(spark, folder, "indexed_products")))

    first_no = F.unix_date(F.lit(first_day).cast("date"))
    states = product_states(bronze, replayed_documents(changes, first_day, last_day, since), first_no)
    states.write.parquet(states_path := kept.location("product_states"))
    states = spark.read.parquet(states_path)
    syncs = replay_daily_syncs(spark, folder, first_day, last_day, state=kept.folder)

    joining = states.where(F.col("joined").isNotNull()).select("code", F.timestamp_seconds((F.col("day_no") + 1) * 86400).alias("indexed_at"), "joined.*")
    documents = search.search_documents(joining).join(joining.select("code", "indexed_at"), "code")
    new = search.embed_documents(search.unindexed_documents(documents, index))
    columns = [*INDEX_COLUMNS, "indexed_at", "counts", "embedding"]
    path = kept.location("dated_index")
    index.select(*columns).unionByName(new.select(*columns)).write.parquet(path)

    written = spark.read.parquet(path)
    added = written.groupBy(F.col("indexed_at").alias("last_sync")).agg(F.count(F.lit(1)).alias("n"))
    before = index.count()
    # One row for each sync: the window sees a few hundred rows.
    runs = syncs.select("last_sync").join(added, "last_sync", "left").select("last_sync", F.coalesce("n", F.lit(0)).alias("added"))
    total = F.lit(before) + F.sum("added").over(Window.orderBy("last_sync"))
    runs.select("last_sync", (total - F.col("added")).alias("existing"), "added", total.alias("total")).write.parquet(
        runs_path := kept.location("index_runs"))
    kept.switch("dated_index", path)
    kept.switch("index_runs", runs_path)

    now = search.search_documents(states.select("code", "last.*")).select("code", F.col("document").alias("_now"))
    return written.join(now, "code", "left").select(
        *INDEX_COLUMNS, "indexed_at", (F.col("document") != F.col("_now")).alias("is_stale"))
