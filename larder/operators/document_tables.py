"""Nested documents as flat tables whose columns come from the documents themselves.

Objects only lead to their fields: a plain value's column is named by the keys on its path. Each list becomes a child table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.change_feed import widened_type

#: One row of one table. ``place`` has its position in the list that it comes from, after those of the lists around that.
ROW_COLUMNS = ("code string, landed bigint, change_id bigint, table_name string, place array<bigint>, "
               "cells map<string, struct<kind: string, text: string>>")
_ROW = pa.schema([
    ("code", pa.string()), ("landed", pa.int64()), ("change_id", pa.int64()), ("table_name", pa.string()),
    ("place", pa.list_(pa.int64())), ("cells", pa.map_(pa.string(), pa.struct([("kind", pa.string()), ("text", pa.string())])))])
_ROWS_A_BATCH = 10_000


def _text(value: str) -> str:
    """Half of a surrogate pair has no place in UTF-8 text and becomes '?'."""
    return value.encode("utf-8", "replace").decode()


def _read(line: str) -> dict:
    """A document whose numbers are pairs of their kind and their text, as written."""
    return json.loads(line, strict=False, parse_int=lambda text: ("integer", text), parse_float=lambda text: ("fraction", text))


def _cell(value, other: tuple[str, str] | None) -> tuple[str, str]:
    """Kind and text of a plain value. Beside another value of the same column, that one's text stays and the kind widens."""
    if isinstance(value, bool):
        value = ("boolean", str(value).lower())
    elif isinstance(value, str):
        value = ("string", _text(value))
    if other is None or other[0] == value[0]:
        return other or value
    return ("fraction" if {other[0], value[0]} == {"integer", "fraction"} else "string"), other[1]


def table_rows(document: dict, table: str) -> Iterator[tuple[str, tuple[int, ...], dict[str, tuple[str, str]]]]:
    """All rows that a document gives: table, place and the non-null plain values by column.

    Fields are taken in the order of their names, so their order in the document doesn't matter.
    """
    elements = [(table, (), document)]
    while elements:
        table, place, element = elements.pop()
        cells, values = {}, [(None, element)]
        while values:
            name, value = values.pop()
            if isinstance(value, dict):
                start = "" if name is None else f"{name}__"
                values += [(start + _text(key).replace("-", "_"), value[key]) for key in sorted(value, reverse=True)]
            elif isinstance(value, list):
                child = f"{table}__{'list' if name is None else name}"
                elements += [(child, (*place, at), item) for at, item in enumerate(value) if item is not None]
            elif value is not None:
                name = "value" if name is None else name
                cells[name] = _cell(value, cells.get(name))
        yield table, place, cells


def split_documents(documents: DataFrame, table: str) -> DataFrame:
    """Rows of all tables from documents with ``code``, ``landed``, ``change_id`` and their JSON text as ``line``."""
    def split(batches):
        rows = []
        for batch in batches:
            for document in batch.to_pylist():
                line = document.pop("line")
                for name, place, cells in table_rows(_read(line), table):
                    cells = [(column, {"kind": kind, "text": text}) for column, (kind, text) in cells.items()]
                    rows.append(document | {"table_name": name, "place": place, "cells": cells})
                    if len(rows) == _ROWS_A_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, _ROW)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, _ROW)

    return documents.select("code", "landed", "change_id", "line").mapInArrow(split, ROW_COLUMNS)


def table_columns(rows: DataFrame) -> DataFrame:
    """Each table's columns with their widened type, the rows that fill them and the table's number of rows.

    ``fits`` says whether all integers of a column have at most 64 bits.
    """
    cells = rows.select("table_name", F.explode("cells").alias("column_name", "cell"))
    columns = cells.groupBy("table_name", "column_name").agg(
        widened_type(F.collect_set("cell.kind")).alias("json_type"), F.count(F.lit(1)).alias("filled_rows"),
        F.every(F.col("cell.text").try_cast("bigint").isNotNull()).alias("fits"))
    return columns.join(rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count")), "table_name")


def wide_table(rows: DataFrame, table: str, columns: list[tuple[str, str]]) -> DataFrame:
    """One table with a typed column for each name, after ``_code`` and ``_place``, which tell its rows apart.

    Spark takes names that differ only in case for equal, so the later of two gets '_' at its end.
    """
    chosen, taken = [F.col("code").alias("_code"), F.col("place").alias("_place")], {"_code", "_place"}
    for name, kind in sorted(columns):
        free = name
        while free.lower() in taken:
            free += "_"
        taken.add(free.lower())
        chosen.append(F.col("cells")[name]["text"].try_cast(kind).alias(free))
    return rows.where(F.col("table_name") == table).select(*chosen)
