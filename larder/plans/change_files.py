"""Loading landed change files once each, with a ledger of what every file brought.

A state folder holds the products, their packagings, the rejected lines and the ledger as one version. A load writes all
four to a new folder and then switches to it in one step: if it stops before, none of its files count as loaded, and the
next load takes them again.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import merge
from larder.plans.feed import DELTA_KEEP, FEED_OBJECTS_SQL, delta_target, delta_winners, empty_packagings, merge_delta
from larder.session import new_location
from larder.sources.change_feed import ARRIVAL_ORDER, feed_documents, validate_change_lines
from larder.sources.documents import scan_change_files
from larder.sources.files import read_table
from larder.sources.state import State

TABLE = "change_files"

LOAD_CHANGE_FILES_SQL = f"""
WITH valid AS (SELECT change_id, file_name, landed_at, doc_code FROM ({FEED_OBJECTS_SQL}) WHERE doc_code IS NOT NULL),
current AS (
  SELECT file_name, count(*) AS n FROM (
    SELECT file_name FROM valid QUALIFY row_number() OVER (PARTITION BY doc_code ORDER BY landed_at DESC, change_id DESC) = 1)
  GROUP BY file_name)
SELECT p.file_name, min(p.landed_at) AS first_landed_at, max(p.landed_at) AS last_landed_at, count(*) AS line_count,
       count(*) - count(DISTINCT p.line_no) AS repeated_lines, count(*) - count(v.change_id) AS rejected_lines,
       coalesce(any_value(c.n), 0) AS current_products
FROM product_changes p LEFT JOIN valid v USING (change_id) LEFT JOIN current c ON c.file_name = p.file_name
GROUP BY p.file_name
"""


def file_facts(changes: DataFrame, rejected: DataFrame) -> DataFrame:
    """What each file of change lines holds: when it landed, its lines, repeats of a line number, and rejected lines."""
    lines = changes.groupBy("file_name", "line_no").agg(
        F.min("landed_at").alias("first"), F.max("landed_at").alias("last"), F.count(F.lit(1)).alias("n"))
    files = lines.groupBy("file_name").agg(
        F.min("first").alias("first_landed_at"), F.max("last").alias("last_landed_at"), F.sum("n").alias("line_count"),
        F.sum(F.col("n") - 1).alias("repeated_lines"))
    faults = rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected_lines"))
    return files.join(faults, "file_name", "left").fillna(0, ["rejected_lines"])


def load_files(state: State, bronze: DataFrame, changes: DataFrame) -> str:
    """Merge the files of ``changes`` that the ledger lacks and return the folder of the version then current.

    Products start from ``bronze``. A line that arrived before the one a product holds changes nothing, so files may be
    picked up in any order.
    """
    spark, before = state.spark, state.current(TABLE)
    stored = (lambda name: spark.read.parquet(f"{before}/{name}")) if before else None
    if stored:
        changes = changes.join(stored("ledger").select("file_name"), "file_name", "left_anti")
        if changes.isEmpty():
            return before
    path = state.location(TABLE)
    write = lambda df, name: df.write.parquet(f"{path}/{name}")
    # An empty code is a key of its own here, not a fault.
    faults = validate_change_lines(changes, with_line=True).where("reason <> 'empty_code'")
    load_id = uuid.uuid4().hex
    write(faults.withColumn("load_id", F.lit(load_id)), "new_rejected")
    rejected = spark.read.parquet(f"{path}/new_rejected")

    products = stored("products") if stored else delta_target(bronze).withColumn("file_name", F.lit(None).cast("string"))
    packagings = stored("packagings") if stored else empty_packagings(spark)
    winners = delta_winners(feed_documents(changes), (*DELTA_KEEP, "file_name")).persist()
    try:
        newest = merge.newer_than_stored(winners, products, "code", ARRIVAL_ORDER)
        merged, children = merge_delta(products, packagings, newest, load_id)
        write(merged, "products")
        write(children, "packagings")
    finally:
        winners.unpersist()
    facts = file_facts(changes, rejected).withColumn("load_id", F.lit(load_id))
    write(stored("ledger").unionByName(facts) if stored else facts, "ledger")
    write(stored("rejected").unionByName(rejected) if stored else rejected, "rejected")
    state.switch(TABLE, path)
    return path


def landed_files(spark: SparkSession, landed: str, state: State) -> DataFrame | None:
    """Lines of the JSON-line files below a folder or glob that the ledger lacks, or None; loaded files are not read."""
    before = state.current(TABLE)
    files = spark.createDataFrame([(name,) for name in spark.read.text(landed).inputFiles()], "file_name string")
    ids = F.lit(0)
    if before:
        files = files.join(spark.read.parquet(f"{before}/ledger"), "file_name", "left_anti")
        ids = spark.read.parquet(f"{before}/products").agg(F.coalesce(F.max("change_id"), F.lit(0))).scalar()
    paths = [unquote(row.file_name) for row in files.collect()]
    # Lines are numbered on from the loaded ones, so that of two files landed at once the later loaded one is the later.
    return scan_change_files(spark, paths).withColumn("change_id", F.col("change_id") + ids) if paths else None


def load_change_files(spark: SparkSession, folder: str, landed: str | None = None, state: str | None = None) -> DataFrame:
    """Load every change file not loaded yet into the products table, and return the ledger of all files.

    The files are those that the change table names or, with ``landed``, the JSON-line files of a folder or glob.
    ``current_products`` says how many products still come from a file. Without a ``state`` folder all files are new.
    """
    kept = State(spark, state or new_location(spark, TABLE))
    changes = landed_files(spark, landed, kept) if landed else read_table(spark, folder, "product_changes")
    path = kept.current(TABLE) if changes is None else load_files(kept, read_table(spark, folder, "catalog_products"), changes)
    current = (spark.read.parquet(f"{path}/products").where("file_name IS NOT NULL")
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("current_products")))
    return spark.read.parquet(f"{path}/ledger").join(current, "file_name", "left").select(
        "file_name", "first_landed_at", "last_landed_at", "line_count", "repeated_lines", "rejected_lines",
        F.coalesce("current_products", F.lit(0)).cast("bigint").alias("current_products"))
