"""What jobs carry from one run to the next: the current version of each table, in a lasting folder.

A run writes a new version to a folder of its own, then switches to it by appending one row to the list of versions.
A run that fails before the switch leaves the previous version current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.sources.files import path_exists


class State:
    """The versions below one folder. Runs over the same folder must not overlap."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def location(self, name: str) -> str:
        """A new folder for the next version of a table."""
        return f"{self.folder}/{name}/{uuid.uuid4().hex}"

    def _versions(self, name: str) -> str:
        return f"{self.folder}/{name}/versions"

    def current(self, name: str) -> str | None:
        """The path of a table's current version, or None before the first."""
        if not path_exists(self.spark, self._versions(name)):
            return None
        return self.spark.read.parquet(self._versions(name)).selectExpr("max_by(path, version)").first()[0]

    def table(self, name: str, initial: DataFrame) -> DataFrame:
        """The current version of a table, or ``initial`` before the first."""
        path = self.current(name)
        return self.spark.read.parquet(path) if path else initial

    def switch(self, name: str, path: str) -> None:
        """Make a written folder the current version."""
        versions = self._versions(name)
        count = self.spark.read.parquet(versions).count() if path_exists(self.spark, versions) else 0
        row = self.spark.createDataFrame([(count + 1, path)], "version bigint, path string")
        row.coalesce(1).write.mode("append").parquet(versions)
