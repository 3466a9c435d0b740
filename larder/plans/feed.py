"""Change-feed jobs: validation, schema profiling, delta loads and syncs.

Every job reads the change feed, the bronze snapshot and the run log from
the input folder and writes its outputs (new table versions, quarantine,
log rows) below the session's work root; inputs are never modified.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.json_values import has_key
from larder.operators import merge, nested
from larder.plans.reference_sql import json_number_sql
from larder.operators import sync_log as log_ops
from larder.session import new_location, partitions_for
from larder.sources import change_feed as feed_ops
from larder.sources.documents import scan_change_files
from larder.sources.files import read_table, write_version
from larder.sources.state import State

INCREMENTAL_COLUMNS = ("code", "product_name", "brands", "countries_tags", "stores_tags", "ingredients_text",
                       "categories", "nutriscore_grade", "data", "imported_at")

DELTA_COLUMNS = ("code", "product_name", "brands", "categories", "ingredients_text", "nutriscore_grade",
                 "countries_tags", "stores_tags", "nova_group", "last_modified_t", "change_id")

FEED_NUTRIENT_KEYS = ("energy-kcal_100g", "energy_100g", "fat_100g", "saturated-fat_100g", "carbohydrates_100g",
                      "sugars_100g", "proteins_100g", "salt_100g", "sodium_100g", "fiber_100g")


# Reference SQL (DuckDB) for the feed jobs. Feed lines that are JSON objects:
FEED_OBJECTS_SQL = """
SELECT change_id, file_name, line_no, landed_at, line, line->>'code' AS doc_code
FROM product_changes WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""

_CURSOR_SQL = "SELECT max(last_sync) AS cursor FROM sync_runs WHERE status = 'success'"

_SINCE_CURSOR_SQL = f"""
SELECT f.* FROM ({FEED_OBJECTS_SQL}) f, ({_CURSOR_SQL}) c
WHERE c.cursor IS NULL OR to_timestamp(TRY_CAST(f.line->>'last_modified_t' AS BIGINT)) >= c.cursor
"""

INFER_FEED_SCHEMA_SQL = f"""
WITH f AS (SELECT CAST(line AS JSON) AS j FROM ({FEED_OBJECTS_SQL})),
kv AS (SELECT k AS field,
              CASE json_type(j->k) WHEN 'NULL' THEN 'null' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
                   WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction' WHEN 'BOOLEAN' THEN 'boolean'
                   WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'string' END AS kind
       FROM f, unnest(json_keys(j)) AS u(k))
SELECT field,
       CASE WHEN count(*) FILTER (WHERE kind <> 'null') = 0 THEN 'null'
            WHEN bool_and(kind = 'integer') FILTER (WHERE kind <> 'null') THEN 'bigint'
            WHEN bool_and(kind IN ('integer', 'fraction')) FILTER (WHERE kind <> 'null') THEN 'double'
            WHEN count(DISTINCT kind) FILTER (WHERE kind <> 'null') = 1 THEN min(kind) FILTER (WHERE kind <> 'null')
            ELSE 'string' END AS json_type,
       count(*) AS present_lines, count(*) FILTER (WHERE kind <> 'null') AS non_null_lines
FROM kv GROUP BY field
"""

VALIDATE_CHANGE_LINES_SQL = """
SELECT change_id, file_name, line_no, reason FROM (
  SELECT change_id, file_name, line_no,
         CASE WHEN NOT coalesce(try(json_valid(line) AND json_type(line) = 'OBJECT'), false) THEN 'invalid_json'
              WHEN try(line->>'code') IS NULL THEN 'missing_code'
              WHEN try(line->>'code') = '' THEN 'empty_code' END AS reason
  FROM product_changes)
WHERE reason IS NOT NULL
"""

SELECT_CANADIAN_FEED_SQL = f"""
SELECT change_id, doc_code AS code, line->>'product_name' AS product_name, line->>'brands' AS brands,
       from_json(line->'countries_tags', '["VARCHAR"]') AS countries_tags,
       line->>'ingredients_text' AS ingredients_text, from_json(line->'stores_tags', '["VARCHAR"]') AS stores_tags
FROM ({FEED_OBJECTS_SQL})
WHERE coalesce(list_contains(from_json(line->'countries_tags', '["VARCHAR"]'), 'en:canada'), false)
"""

CHANGED_SINCE_SQL = f"""
SELECT change_id, doc_code AS code, TRY_CAST(line->>'last_modified_t' AS BIGINT) AS last_modified_t
FROM ({_SINCE_CURSOR_SQL})
"""

LAST_SUCCESS_TIME_SQL = "SELECT max(last_sync) AS last_success FROM sync_runs WHERE status = 'success'"

SYNC_HISTORY_SQL = """
SELECT sync_id, last_sync, records_processed, records_inserted, records_updated, status, error_message, sync_type
FROM sync_runs ORDER BY last_sync DESC, sync_id DESC LIMIT 10
"""

SYNC_COUNTS_SQL = f"""
WITH sel AS ({_SINCE_CURSOR_SQL}),
valid AS (SELECT * FROM sel WHERE doc_code IS NOT NULL AND doc_code <> ''),
ins AS (SELECT count(DISTINCT doc_code) AS n FROM valid
        WHERE doc_code NOT IN (SELECT code FROM catalog_products WHERE code IS NOT NULL))
SELECT (SELECT coalesce(max(sync_id), 0) + 1 FROM sync_runs) AS sync_id,
       (SELECT max(landed_at) FROM product_changes) AS last_sync,
       (SELECT count(*) FROM sel) AS records_processed,
       (SELECT n FROM ins) AS records_inserted,
       (SELECT count(*) FROM valid) - (SELECT n FROM ins) AS records_updated,
       'success' AS status, CAST(NULL AS VARCHAR) AS error_message, 'incremental' AS sync_type
"""

INCREMENTAL_SYNC_SQL = f"""
WITH valid AS (SELECT * FROM ({_SINCE_CURSOR_SQL}) WHERE doc_code IS NOT NULL AND doc_code <> ''),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_code ORDER BY landed_at DESC,
                                                       change_id DESC) AS rn FROM valid) WHERE rn = 1),
n AS (SELECT doc_code AS code, line->>'product_name' AS product_name, line->>'brands' AS brands,
             CASE WHEN json_exists(line, '$.countries_tags') THEN from_json(line->'countries_tags', '["VARCHAR"]')
                  ELSE CAST([] AS VARCHAR[]) END AS countries_tags,
             CASE WHEN json_exists(line, '$.stores_tags') THEN from_json(line->'stores_tags', '["VARCHAR"]')
                  ELSE CAST([] AS VARCHAR[]) END AS stores_tags,
             line->>'ingredients_text' AS ingredients_text, line AS data,
             (SELECT max(landed_at) FROM product_changes) AS imported_at
      FROM latest)
SELECT coalesce(n.code, t.code) AS code,
       CASE WHEN n.code IS NULL THEN t.product_name ELSE n.product_name END AS product_name,
       CASE WHEN n.code IS NULL THEN t.brands ELSE n.brands END AS brands,
       CASE WHEN n.code IS NULL THEN t.countries_tags ELSE n.countries_tags END AS countries_tags,
       CASE WHEN n.code IS NULL THEN t.stores_tags ELSE n.stores_tags END AS stores_tags,
       CASE WHEN n.code IS NULL THEN t.ingredients_text ELSE n.ingredients_text END AS ingredients_text,
       t.categories, t.nutriscore_grade,
       CASE WHEN n.code IS NULL THEN t.data ELSE n.data END AS data,
       CASE WHEN n.code IS NULL THEN t.imported_at ELSE n.imported_at END AS imported_at
FROM catalog_products t FULL OUTER JOIN n ON t.code = n.code
"""

REPLAY_DAILY_SYNCS_SQL = f"""
WITH f AS (
  SELECT doc_code, greatest(CAST(timezone('UTC', landed_at) AS DATE), DATE '2026-01-01') AS day
  FROM ({FEED_OBJECTS_SQL}) WHERE landed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
valid AS (SELECT * FROM f WHERE doc_code IS NOT NULL AND doc_code <> ''),
firsts AS (SELECT doc_code, min(day) AS day FROM valid
           WHERE doc_code NOT IN (SELECT code FROM catalog_products WHERE code IS NOT NULL) GROUP BY doc_code),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) AS t(d)),
counts AS (
  SELECT d.day,
         (SELECT count(*) FROM f WHERE f.day = d.day) AS processed,
         (SELECT count(*) FROM valid v WHERE v.day = d.day) AS valid_lines,
         (SELECT count(*) FROM firsts x WHERE x.day = d.day) AS inserted
  FROM days d)
SELECT strftime(day, '%Y-%m-%d') AS sync_day, timezone('UTC', CAST(day + 1 AS TIMESTAMP)) AS last_sync,
       processed AS records_processed, inserted AS records_inserted, valid_lines - inserted AS records_updated
FROM counts ORDER BY sync_day
"""

_DELTA_LATEST_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_code ORDER BY landed_at DESC, change_id DESC) AS rn
               FROM ({FEED_OBJECTS_SQL}) WHERE doc_code IS NOT NULL) WHERE rn = 1
"""

LOAD_DELTA_PRODUCTS_SQL = f"""
WITH latest AS ({_DELTA_LATEST_SQL})
SELECT code, product_name, brands, categories, ingredients_text, nutriscore_grade, countries_tags, stores_tags,
       CAST(nova_group AS VARCHAR) AS nova_group, last_modified_t, CAST(NULL AS BIGINT) AS change_id
FROM catalog_products WHERE code NOT IN (SELECT doc_code FROM latest) OR code IS NULL
UNION ALL
SELECT doc_code, line->>'product_name', line->>'brands', line->>'categories', line->>'ingredients_text',
       line->>'nutriscore_grade', from_json(line->'countries_tags', '["VARCHAR"]'),
       from_json(line->'stores_tags', '["VARCHAR"]'), line->>'nova_group',
       TRY_CAST(line->>'last_modified_t' AS BIGINT), change_id
FROM latest
"""

FEED_NUTRIMENTS_WIDE_SQL = (
    f"WITH latest AS ({_DELTA_LATEST_SQL}) SELECT doc_code AS code, "
    + ", ".join(
        json_number_sql("line", f'$.nutriments."{k}"') + f" AS nutriments__{k.replace('-', '_')}"
        for k in ("energy-kcal_100g", "energy_100g", "fat_100g", "saturated-fat_100g", "carbohydrates_100g",
                  "sugars_100g", "proteins_100g", "salt_100g", "sodium_100g", "fiber_100g"))
    + " FROM latest"
)

LOAD_DELTA_PACKAGINGS_SQL = f"""
WITH latest AS ({_DELTA_LATEST_SQL}),
lists AS (SELECT doc_code AS code, from_json(line->'packagings', '["JSON"]') AS items FROM latest),
items AS (SELECT code, CAST(i AS BIGINT) AS position, items[i + 1] AS e FROM lists, unnest(range(len(items))) AS r(i))
SELECT code, position, e->>'material' AS material, e->>'shape' AS shape,
       TRY_CAST(e->>'number_of_units' AS BIGINT) AS number_of_units
FROM items WHERE e IS NOT NULL AND json_type(e) <> 'NULL'
"""


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_changes")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sync_runs")


def feed_clock(changes: DataFrame) -> Column:
    """The run time of a job over a landed feed: when its last line landed.

    A scalar subquery, evaluated inside the job that uses it.
    """
    return changes.agg(F.max("landed_at")).scalar()


def _clock(now: datetime | Column) -> Column:
    return (now if isinstance(now, Column) else F.lit(now)).cast("timestamp")


# ---------------------------------------------------------------- validation


def validate_change_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table (with line text) and return its rows."""
    quarantine = feed_ops.validate_change_lines(_changes(spark, folder), with_line=True)
    path = write_version(quarantine, "quarantine")
    return spark.read.parquet(path).select("change_id", "file_name", "line_no", "reason")


def select_canadian_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.select_canadian_feed(_changes(spark, folder))


def infer_feed_schema(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.infer_feed_schema(_changes(spark, folder))


def changed_since(spark: SparkSession, folder: str, batch_size: int | None = None) -> DataFrame:
    """Feed documents modified at or after the last successful sync."""
    cursor = log_ops.last_success(_log(spark, folder))
    docs = feed_ops.feed_documents(_changes(spark, folder))
    return feed_ops.changed_since(docs, cursor, batch_size).select("change_id", "code", "last_modified_t")


def last_success_time(spark: SparkSession, folder: str) -> DataFrame:
    return log_ops.last_success_time(_log(spark, folder))


def sync_history(spark: SparkSession, folder: str) -> DataFrame:
    return log_ops.sync_history(_log(spark, folder))


# ---------------------------------------------------------- incremental sync


def _sync_winners(per_key: DataFrame, now: datetime | Column) -> DataFrame:
    """Bronze columns a sync replaces, from each key's winning document."""
    empty = F.array().cast("array<string>")
    return per_key.where(merge.valid_key("code", skip_empty=True)).select(
        "code", "product_name", "brands", "ingredients_text",
        F.when(has_key(F.col("line"), "countries_tags"), F.col("countries_tags")).otherwise(empty)
        .alias("countries_tags"),
        F.when(has_key(F.col("line"), "stores_tags"), F.col("stores_tags")).otherwise(empty).alias("stores_tags"),
        F.col("line").alias("data"),
        _clock(now).alias("imported_at"),
    )


SYNC_REPLACED = ("product_name", "brands", "ingredients_text", "countries_tags", "stores_tags", "data", "imported_at")

_SYNC_KEEP = ("landed_at", "change_id", "line", "product_name", "brands", "ingredients_text", "countries_tags",
              "stores_tags")


def sync_per_key(selected: DataFrame) -> DataFrame:
    """Winning line and line count per code of the selected feed lines."""
    return merge.latest_per_key(selected, "code", feed_ops.ARRIVAL_ORDER, keep=_SYNC_KEEP, count_lines=True)


def written_winners(per_key: DataFrame) -> DataFrame:
    """The same rows for a merge that reads them several times: written once, and dealt by code to more tasks the larger they are.

    Kept in memory, a partition would be read whole by one task, once for each use.
    """
    written = per_key.sparkSession.read.parquet(write_version(per_key, "sync_winners"))
    return written.repartition(partitions_for(written), "code")


@dataclass
class SyncResult:
    bronze: DataFrame
    bronze_path: str
    log_path: str
    log_row: DataFrame


def run_incremental_sync(bronze: DataFrame, docs: DataFrame, log: DataFrame, now: datetime | Column,
                         cursor: Column | None = None, run_id: int | Column | None = None,
                         log_path: str | None = None, bronze_path: str | None = None) -> SyncResult:
    """Merge feed documents modified since ``cursor`` into ``bronze``.

    Writes the merged bronze as a new version and appends the run's log row
    (a failed row with the error text when the merge fails). ``now`` and
    ``run_id`` may be scalar columns, evaluated inside the jobs.
    """
    spark = bronze.sparkSession
    if log_path is None:
        # A new version of the log: its history, then this run.
        log_path = new_location(spark, "sync_log")
        log_ops.append_runs(log, log_path)
    if cursor is None:
        cursor = log_ops.last_success(log)
    rid = run_id if run_id is not None else log_ops.next_run_id(log)
    rid_col = rid if isinstance(rid, Column) else F.lit(rid)
    try:
        selected = feed_ops.changed_since(docs, cursor)
        # Used by the merge and by the counters.
        per_key = written_winners(sync_per_key(selected))
        merged = merge.upsert_update(bronze, _sync_winners(per_key, now), "code", SYNC_REPLACED)
        path = write_version(merged, "bronze", bronze_path)
        counts = merge.sync_counts(per_key, bronze, "code", skip_empty=True)
        log_ops.append_runs(log_ops.success_row(counts, rid_col, now, "incremental"), log_path)
    except Exception as exc:
        failed_id = rid if isinstance(rid, int) else int(log.agg(F.coalesce(F.max("sync_id"), F.lit(0))).first()[0]) + 1
        failed_at = now if isinstance(now, datetime) else spark.range(1).select(_clock(now)).first()[0]
        log_ops.append_runs(log_ops.failure_row(spark, failed_id, failed_at, str(exc), "incremental"), log_path)
        raise
    return SyncResult(spark.read.parquet(path), path, log_path, spark.read.parquet(log_path))


def incremental_sync(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Merge the feed changes since the last successful sync into bronze; set aside lines that are not objects.

    With a ``state`` folder the run goes on from the bronze version and run
    log that the last one left there, and leaves its own for the next.
    """
    changes = _changes(spark, folder)
    unreadable = feed_ops.validate_change_lines(changes, with_line=True).where("reason = 'invalid_json'")
    write_version(unreadable, "quarantine")
    bronze, log, docs = read_table(spark, folder, "catalog_products"), _log(spark, folder), feed_ops.feed_documents(changes)
    if state is None:
        return run_incremental_sync(bronze, docs, log, feed_clock(changes)).bronze.select(*INCREMENTAL_COLUMNS)
    kept = State(spark, state)
    bronze, log = kept.table("bronze", bronze), kept.table("sync_runs", log)
    log_path = kept.location("sync_runs")
    log_ops.append_runs(log, log_path)
    try:
        result = run_incremental_sync(bronze, docs, log, feed_clock(changes), log_path=log_path,
                                      bronze_path=kept.location("bronze"))
        kept.switch("bronze", result.bronze_path)
    finally:
        kept.switch("sync_runs", log_path)
    return result.bronze.select(*INCREMENTAL_COLUMNS)


def sync_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The log row an incremental sync of the feed would append (not written)."""
    changes = _changes(spark, folder)
    log = _log(spark, folder)
    selected = feed_ops.changed_since(feed_ops.feed_documents(changes), log_ops.last_success(log))
    counts = merge.sync_counts(sync_per_key(selected), read_table(spark, folder, "catalog_products"), "code")
    return log_ops.success_row(counts, log_ops.next_run_id(log), feed_clock(changes), "incremental")


# ------------------------------------------------------------- daily replay


def replayed_documents(changes: DataFrame, first_day: str, last_day: str, since: datetime | None = None) -> DataFrame:
    """Feed documents with ``day_no``, the day (since 1970) of the daily sync that merges them.

    That is the landing day in UTC. Earlier lines belong to the first sync, unless an earlier run up to ``since`` had them.
    """
    first_no, last_no = (F.unix_date(F.lit(day).cast("date")) for day in (first_day, last_day))
    docs = feed_ops.feed_documents(changes).where(F.col("landed_at") < F.timestamp_seconds((last_no + 1) * 86400))
    if since is not None:
        docs = docs.where(F.col("landed_at") >= F.lit(since))
    landed = F.floor(F.unix_seconds(F.col("landed_at")) / 86400).cast("int")
    return docs.withColumn("day_no", F.greatest(landed, first_no))


def replay_daily_syncs(spark: SparkSession, folder: str, first_day: str = "2026-01-01",
                       last_day: str = "2026-06-30", state: str | None = None) -> DataFrame:
    """One incremental sync per feed day, each on the previous day's bronze.

    With a ``state`` folder the first sync goes on from the bronze and the run log there, with the lines that landed
    since its last run, and the last one leaves both for the next.

    Computed set-wise instead of looping over days: a line belongs to the run of its
    landing day (UTC; earlier lines to the first run, lines landing after
    the last day to none); a code is inserted by the run of the first day it
    appears in unless the starting bronze has it; the final bronze is one
    merge of all lines in arrival order, each winner stamped with the time
    of the run that applied it.
    """
    changes = _changes(spark, folder)
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    first_no, last_no = F.unix_date(first), F.unix_date(last)
    bronze, log = read_table(spark, folder, "catalog_products"), _log(spark, folder)
    kept, since = State(spark, state) if state else None, None
    if kept and kept.current("bronze"):
        bronze, log = kept.table("bronze", bronze), kept.table("sync_runs", log)
        since = log_ops.latest_run_time(log)
    # Parsed once for the three aggregations below, and written: each reads only its columns, in pieces of bounded size, while
    # a kept partition would be read whole by one task.
    docs = replayed_documents(changes, first_day, last_day, since).select("code", "day_no", *_SYNC_KEEP)
    docs = spark.read.parquet(write_version(docs, "feed_documents"))

    valid = merge.valid_key("code", skip_empty=True)
    known = bronze.select("code").withColumn("_known", F.lit(True))
    first_days = (
        docs.where(valid).groupBy("code").agg(F.min("day_no").alias("day_no"))
        .join(known, "code", "left").where(F.col("_known").isNull())
    )
    inserted = first_days.groupBy("day_no").agg(F.count(F.lit(1)).alias("records_inserted"))
    lines = docs.groupBy("day_no").agg(
        F.count(F.lit(1)).alias("records_processed"),
        F.count_if(valid).alias("valid_lines"),
    )
    days = spark.range(1).select(F.explode(F.sequence(first_no, last_no)).alias("day_no"))
    processed = F.coalesce("records_processed", F.lit(0)).cast("bigint")
    new_codes = F.coalesce("records_inserted", F.lit(0)).cast("bigint")
    report = days.join(lines, "day_no", "left").join(inserted, "day_no", "left").select(
        F.date_format(F.date_from_unix_date("day_no"), "yyyy-MM-dd").alias("sync_day"),
        F.timestamp_seconds((F.col("day_no") + 1) * 86400).alias("last_sync"),
        processed.alias("records_processed"),
        new_codes.alias("records_inserted"),
        (F.coalesce("valid_lines", F.lit(0)).cast("bigint") - new_codes).alias("records_updated"),
        F.col("day_no"),
    )

    stamped = docs.where(valid).withColumn("_run_time", F.timestamp_seconds((F.col("day_no") + 1) * 86400))
    # Read by the updates and by the inserts.
    winners = written_winners(merge.latest_per_key(stamped, "code", feed_ops.ARRIVAL_ORDER,
                                                   keep=_SYNC_KEEP + ("_run_time",)))
    replaced = _sync_winners(winners, F.col("_run_time"))
    bronze_path = write_version(merge.upsert_update(bronze, replaced, "code", SYNC_REPLACED), "bronze",
                                kept.location("bronze") if kept else None)

    base_id = log.agg(F.coalesce(F.max("sync_id"), F.lit(0))).scalar()
    runs = report.select(
        (base_id + F.col("day_no") - first_no + 1).cast("bigint").alias("sync_id"),
        "last_sync", "records_processed", "records_inserted", "records_updated",
        F.lit("success").alias("status"), F.lit(None).cast("string").alias("error_message"),
        F.lit("incremental").alias("sync_type"),
    )
    log_path = kept.location("sync_runs") if kept else new_location(spark, "sync_log")
    log_ops.append_runs(log.select(*log_ops.LOG_COLUMNS).unionByName(runs), log_path)
    if kept:
        kept.switch("bronze", bronze_path)
        kept.switch("sync_runs", log_path)
    written = spark.read.parquet(log_path).where(F.col("sync_id") > base_id)
    return written.select(
        F.date_format(F.date_from_unix_date((F.unix_seconds("last_sync") / 86400).cast("int") - 1), "yyyy-MM-dd")
        .alias("sync_day"),
        "last_sync", "records_processed", "records_inserted", "records_updated",
    ).orderBy("sync_day")


# ---------------------------------------------------------------- delta load

DELTA_KEEP = ("landed_at", "change_id", "product_name", "brands", "categories", "ingredients_text",
              "nutriscore_grade", "countries_tags", "stores_tags", "nova_group", "last_modified_t", "packagings")

PACKAGING_COLUMNS = ("code", "position", "material", "shape", "number_of_units")


def delta_target(bronze: DataFrame) -> DataFrame:
    """The keyed products table the delta load maintains, from a bronze snapshot.

    ``landed_at`` and ``change_id`` say which change line a row comes from.
    """
    return bronze.select(
        "code", "product_name", "brands", "categories", "ingredients_text", "nutriscore_grade",
        "countries_tags", "stores_tags", "nova_group", "last_modified_t",
        F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("bigint").alias("change_id"), "row_id", F.lit(None).cast("string").alias("load_id"),
    )


def empty_packagings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "code string, position bigint, material string, shape string, "
                                     "number_of_units bigint")


def delta_winners(docs: DataFrame, keep: tuple[str, ...] = DELTA_KEEP) -> DataFrame:
    """Last document per present, non-null code in arrival order ('' is a key)."""
    batch = docs.where(F.col("code").isNotNull())
    return merge.latest_per_key(batch, "code", feed_ops.ARRIVAL_ORDER, keep=keep)


def merge_delta(products: DataFrame, packagings: DataFrame, winners: DataFrame,
                load_id: str) -> tuple[DataFrame, DataFrame]:
    """Merge winning documents into products and replace their packaging rows.

    Products note each winner's ``file_name`` if ``winners`` has it.
    """
    rows = nested.stamp_lineage(
        winners.select("code", "product_name", "brands", "categories", "ingredients_text", "nutriscore_grade",
                       "countries_tags", "stores_tags", "nova_group", "last_modified_t", "landed_at", "change_id",
                       *[c for c in winners.columns if c == "file_name"]),
        load_id, "code", "change_id",
    )
    old, new = merge.evolve_schema(products, rows)
    merged = merge.upsert_replace(old, new, "code")
    children = nested.split_child_table(winners.select("code", "packagings"), "code", "packagings").select(
        "code", "position", "material", "shape",
        F.col("number_of_units").try_cast("bigint").alias("number_of_units"),
    )
    return merged, merge.replace_children(packagings, children, winners, "code")


@dataclass
class DeltaLoad:
    products_path: str
    packagings_path: str
    quarantine_path: str


def run_delta_load(bronze: DataFrame, changes: DataFrame, packagings: DataFrame | None = None,
                   load_id: str | None = None) -> DeltaLoad:
    """Load every change line into the keyed products table and its child table.

    Unparsable lines and lines without a code go to a quarantine table;
    products and packagings are written as new versions.
    """
    spark = bronze.sparkSession
    load_id = load_id or uuid.uuid4().hex
    quarantine = write_version(feed_ops.validate_change_lines(changes, with_line=True), "quarantine")
    # Read by the products and packagings writes; lost blocks are recomputed deterministically.
    winners = delta_winners(feed_ops.feed_documents(changes)).persist()
    try:
        products, children = merge_delta(delta_target(bronze), packagings if packagings is not None
                                         else empty_packagings(spark), winners, load_id)
        return DeltaLoad(write_version(products, "products"), write_version(children, "packagings"), quarantine)
    finally:
        winners.unpersist()


def _delta_load(spark: SparkSession, folder: str, landed: str | None) -> DeltaLoad:
    changes = scan_change_files(spark, landed) if landed else _changes(spark, folder)
    return run_delta_load(read_table(spark, folder, "catalog_products"), changes)


def load_delta_products(spark: SparkSession, folder: str, landed: str | None = None) -> DataFrame:
    """Batch delta load of all change lines; returns the new products version.

    With ``landed``, a folder or glob of JSON-line files, their lines are loaded instead of the change table's.
    """
    return spark.read.parquet(_delta_load(spark, folder, landed).products_path).select(*DELTA_COLUMNS)


def load_delta_packagings(spark: SparkSession, folder: str, landed: str | None = None) -> DataFrame:
    """Batch delta load of all change lines, or of ``landed`` files; returns the new packaging rows."""
    return spark.read.parquet(_delta_load(spark, folder, landed).packagings_path).select(*PACKAGING_COLUMNS)


def feed_nutriments_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Typed per-100 g columns from the nutrient object of each code's latest line."""
    winners = delta_winners(feed_ops.feed_documents(_changes(spark, folder)), ("line",))
    return winners.select("code", *nested.flatten_json_numbers(F.col("line"), "nutriments", FEED_NUTRIENT_KEYS))
