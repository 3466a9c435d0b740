"""Loading whole feed documents into tables that take their columns from the documents."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.document_tables import ROW_COLUMNS, split_documents, table_columns, wide_table
from larder.operators.merge import newer_than_stored
from larder.plans.feed import delta_winners
from larder.session import new_location
from larder.sources.change_feed import feed_documents, validate_change_lines
from larder.sources.files import read_table
from larder.sources.keyed_table import KeyedTable
from larder.sources.state import State

TABLE = "nested_documents"


def load_documents(state: State, changes: DataFrame, parts: int) -> str:
    """Load change lines and return the folder of the new version.

    ``tables/<name>`` there holds the products and each child table, ``columns`` describes them, and ``rejected`` has the
    lines that are no JSON object or lack a code. All rows of a product are replaced when a later line of it is loaded.
    """
    spark, before, path = state.spark, state.current(TABLE), state.location(TABLE)
    # An empty code is a key of its own here, not a fault.
    validate_change_lines(changes, with_line=True).where("reason <> 'empty_code'").write.parquet(f"{path}/rejected")
    latest = delta_winners(feed_documents(changes), ("landed_at", "change_id", "line")).withColumn("landed", F.unix_micros("landed_at"))
    if before:
        table = KeyedTable(spark, before, "code", ROW_COLUMNS)
        products = table.rows().where("table_name = 'products'")
        latest = newer_than_stored(latest, products, "code", ("landed", "change_id"))
        split_documents(latest, "products").write.parquet(f"{path}/loaded")
        loaded = spark.read.parquet(f"{path}/loaded")
        table = table.replace(loaded.where("table_name = 'products'").select("code"), loaded, path)
    else:
        table = KeyedTable.create(split_documents(latest, "products"), path, "code", ROW_COLUMNS, parts)
    rows = table.rows()
    table_columns(rows).write.parquet(f"{path}/columns")
    tables = {"products": []}
    for column in spark.read.parquet(f"{path}/columns").collect():
        kind = "string" if column.json_type == "bigint" and not column.fits else column.json_type
        tables.setdefault(column.table_name, []).append((column.column_name, kind))
    for name, columns in tables.items():
        wide_table(rows, name, columns).write.parquet(f"{path}/tables/{quote(name, safe='')}")
    state.switch(TABLE, path)
    return path


def load_nested_documents(spark: SparkSession, folder: str, state: str | None = None, parts: int = 64) -> DataFrame:
    """Load each product's latest document without a fixed list of fields, and return the columns of all tables.

    With a ``state`` folder, products of earlier loads stay and new fields become new columns, NULL in their rows.
    ``parts`` counts only at the first load.
    """
    path = load_documents(State(spark, state or new_location(spark, TABLE)), read_table(spark, folder, "product_changes"), parts)
    return spark.read.parquet(f"{path}/columns").select("table_name", "column_name", "json_type", "filled_rows", "row_count")
