"""Normalising nested documents: flattened objects, child tables, lineage."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.json_values import decimal_or_null


def snake(name: str) -> str:
    """Column-safe form of a key: '-' and other separators become '_'."""
    return re.sub(r"[^0-9a-zA-Z_]", "_", name)


def flatten_json_numbers(doc: Column, obj: str, keys: Sequence[str], sep: str = "__") -> list[Column]:
    """Typed number columns ``<obj><sep><key>`` from one object of a JSON document.

    Raises when two keys give the same column name (``energy-kcal`` and
    ``energy_kcal``), rather than silently keeping one.
    """
    names = [f"{obj}{sep}{snake(k)}" for k in keys]
    if len(set(names)) != len(names):
        raise ValueError(f"flattened names collide: {names}")
    schema = T.StructType([T.StructField(obj, T.StructType([T.StructField(k, T.StringType()) for k in keys]))])
    inner = F.from_json(doc, schema).getField(obj)
    return [decimal_or_null(inner.getField(k)).alias(n) for k, n in zip(keys, names)]


def flatten_struct(df: DataFrame, sep: str = "__") -> DataFrame:
    """Struct columns become top-level columns named ``parent<sep>child``."""
    def walk(prefix: str, path: Column, dtype: T.DataType) -> list[tuple[str, Column]]:
        if isinstance(dtype, T.StructType):
            out = []
            for f in dtype.fields:
                out += walk(f"{prefix}{sep}{snake(f.name)}", path.getField(f.name), f.dataType)
            return out
        return [(prefix, path)]

    pairs = []
    for f in df.schema.fields:
        pairs += walk(snake(f.name), F.col(f"`{f.name}`"), f.dataType)
    names = [n for n, _ in pairs]
    if len(set(names)) != len(names):
        raise ValueError(f"flattened names collide: {sorted(n for n in names if names.count(n) > 1)}")
    return df.select(*[c.alias(n) for n, c in pairs])


def split_child_table(df: DataFrame, key: str, column: str, position: str = "position") -> DataFrame:
    """A list column as a child table of (key, position, element fields).

    NULL and empty lists give no rows; NULL elements give no rows.
    """
    exploded = df.select(key, F.posexplode(column).alias(position, "_element")).where(F.col("_element").isNotNull())
    element_type = df.schema[column].dataType.elementType
    if isinstance(element_type, T.StructType):
        return exploded.select(key, F.col(position).cast("bigint").alias(position), "_element.*")
    return exploded.select(key, F.col(position).cast("bigint").alias(position), F.col("_element").alias("value"))


def stamp_lineage(df: DataFrame, load_id: str, key: str, version: str | None = None) -> DataFrame:
    """Add a deterministic row id (md5 of key and version) and the load id."""
    parts = [F.coalesce(F.col(key).cast("string"), F.lit(""))]
    if version:
        parts.append(F.coalesce(F.col(version).cast("string"), F.lit("")))
    return df.withColumns({"row_id": F.md5(F.concat_ws("|", *parts)), "load_id": F.lit(load_id)})
