"""Product documents as landed files: JSON lines and typed bronze rows.

``scan_change_files`` reads landed JSON-line files (gzip or plain) as change
rows, one per line, numbered in the order of arrival. Gzip files do not
split, so a file is read by one task; parallelism comes from the number of
files. ``to_bronze`` types documents into the
unified bronze schema in one parse per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.json_values import has_key, integer_or_null, is_object, parse_object
from larder.functions.tags import has_exact_tag

BRONZE_COLUMNS = (
    "code", "product_name", "brands", "quantity", "categories", "allergens", "traces", "ingredients_text",
    "countries_tags", "stores_tags", "nutriscore_grade", "nova_group", "additives_n", "ingredients_n", "scans_n",
    "unique_scans_n", "created_t", "last_modified_t", "row_id", "data", "imported_at",
)

_TEXT_FIELDS = ("code", "product_name", "brands", "quantity", "categories", "allergens", "traces",
                "ingredients_text", "nutriscore_grade")
_COUNT_FIELDS = ("nova_group", "additives_n", "ingredients_n", "scans_n", "unique_scans_n", "created_t",
                 "last_modified_t")
_TAG_FIELDS = ("countries_tags", "stores_tags")

_DOCUMENT = T.StructType(
    [T.StructField(f, T.StringType()) for f in _TEXT_FIELDS + _COUNT_FIELDS]
    + [T.StructField(f, T.ArrayType(T.StringType())) for f in _TAG_FIELDS]
)


def to_bronze(docs: DataFrame, text: str = "document", imported_at: Column | None = None) -> DataFrame:
    """Typed bronze rows from product documents held as JSON text.

    The whole document is kept in ``data``. An absent tag list gives [] and an
    explicit null stays NULL; absent scalars give NULL; counters written as
    quoted numbers are read as numbers. Documents that are not JSON objects
    give no row. ``row_id`` is the md5 of the code.
    """
    parsed = parse_object(F.col(text), _DOCUMENT)
    doc = F.col("_doc")
    empty = F.array().cast("array<string>")
    rows = docs.select(F.col(text).alias("data"), parsed.alias("_doc")).where(
        is_object(doc))
    cols = {f: doc[f] for f in _TEXT_FIELDS}
    cols.update({f: integer_or_null(doc[f]) for f in _COUNT_FIELDS})
    cols.update({f: F.when(has_key(F.col("data"), f), doc[f]).otherwise(empty) for f in _TAG_FIELDS})
    cols["row_id"] = F.md5(doc["code"])
    cols["imported_at"] = (imported_at if imported_at is not None else F.current_timestamp()).cast("timestamp")
    cols["data"] = F.col("data")
    return rows.select(*[cols[c].alias(c) for c in BRONZE_COLUMNS])


def source_select(df: DataFrame, fields: Sequence[str], country: str = "canada",
                  tags: str = "countries_tags") -> DataFrame:
    """The selection a country-filtered product search applies: one country, some fields."""
    return df.where(has_exact_tag(tags, f"en:{country}")).select(*fields)


def scan_change_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Landed JSON-line files as change rows: change_id, file_name, line_no, landed_at and line.

    ``landed_at`` is the file's modification time, ``line_no`` counts from 1
    in each file, and ``change_id`` from 1 over all files by landing time and
    name. Only line counts per file split are put in order; the lines
    themselves are not sorted, so a large plain file stays many tasks.
    """
    split = ["landed_at", "file_name", "_start"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    earlier = lambda window: F.coalesce(
        F.sum("_lines").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = lines.groupBy(*split).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines")).select(
        *split, "_first",
        earlier(Window.orderBy(*split)).alias("_before"),
        earlier(Window.partitionBy("file_name").orderBy("_start")).alias("_before_in_file"),
    )
    in_split = F.col("_pos") - F.col("_first") + 1
    return lines.join(splits, split).select(
        (F.col("_before") + in_split).alias("change_id"), "file_name",
        (F.col("_before_in_file") + in_split).alias("line_no"), "landed_at", "line")


def read_change_files_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed read of landed JSON-line files that fails on the first malformed line."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
