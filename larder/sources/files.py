"""Reading input tables and writing table versions.

Tables are plain Parquet. A rewrite never goes over its own input: each new
version is written to a fresh folder and then published, so a failed job
leaves the previous version readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.session import new_location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_version(df: DataFrame, name: str, location: str | None = None) -> str:
    """Write ``df`` as a new Parquet folder and return its path.

    Without an explicit location the folder is a fresh one under the
    session's work root.
    """
    path = location or new_location(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def scan_parquet_head(spark: SparkSession, path: str, n: int = 50000) -> DataFrame:
    """Up to ``n`` rows of a Parquet table, read lazily.

    Spark stops scanning once it has ``n`` rows, so a preview of a large
    table touches only its first files. Which rows is unspecified.
    """
    return spark.read.parquet(path).limit(n)
