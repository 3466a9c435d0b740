"""Stored tables that a small batch of changes rewrites only in part.

A hash of the key spreads the rows over a fixed number of parts, each in a folder of its own. A change writes new folders
for the parts it touches and a new list of all parts, so the files of the other parts stay as they are, and readers of an
earlier version keep it. The list has one row per part; it is all that passes through Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.files import path_exists

PART = "part"


class KeyedTable:
    """One version of a table, in a folder that :meth:`create` or :meth:`replace` wrote.

    ``columns`` are its names and types in SQL form. Keys are never NULL.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, columns: str):
        self.spark, self.folder, self.key, self.columns = spark, folder, key, columns
        self.parts = {row[PART]: row["path"] for row in spark.read.parquet(f"{folder}/parts").collect()}

    @classmethod
    def create(cls, rows: DataFrame, folder: str, key: str, columns: str, parts: int) -> KeyedTable:
        """Write all rows as the first version. Choose ``parts`` so that one part of the full-grown table suits one task."""
        return cls._write(rows, folder, key, columns, dict.fromkeys(range(parts)), range(parts))

    @classmethod
    def _write(cls, rows, folder, key, columns, parts, touched) -> KeyedTable:
        spark = rows.sparkSession
        spread = rows.withColumn(PART, cls._part_of(key, len(parts)))
        spread.repartition(PART).write.partitionBy(PART).parquet(f"{folder}/rows")
        written = {part: f"{folder}/rows/{PART}={part}" for part in touched}
        parts = parts | {part: path if path_exists(spark, path) else None for part, path in written.items()}
        spark.createDataFrame(list(parts.items()), f"{PART} int, path string").coalesce(1).write.parquet(f"{folder}/parts")
        return cls(spark, folder, key, columns)

    @staticmethod
    def _part_of(key: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """The parts in which the given keys belong."""
        return [row[0] for row in keys.select(self._part_of(self.key, len(self.parts))).distinct().collect()]

    def rows(self, parts: list[int] | None = None) -> DataFrame:
        """All rows, or those of some parts, without reading the others."""
        paths = [path for part, path in self.parts.items() if path and (parts is None or part in parts)]
        return self.spark.read.schema(self.columns).parquet(*paths) if paths else self.spark.createDataFrame([], self.columns)

    def replace(self, keys: DataFrame, rows: DataFrame, folder: str) -> KeyedTable:
        """Write the next version: ``rows`` in place of all that is stored under ``keys``."""
        touched = self.touched(keys)
        kept = self.rows(touched).join(keys.select(self.key), self.key, "left_anti")
        return self._write(kept.unionByName(rows), folder, self.key, self.columns, self.parts, touched)
