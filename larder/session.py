"""Session helpers: where jobs keep their intermediate and output tables.

Jobs write only below one shared root. On a cluster that root is the folder
named by ``spark.checkpoint.dir`` (it must be visible to every executor, so
checkpoints and written tables survive the loss of an executor). When the
setting is absent and Spark runs in local mode, as in tests, a fresh private
folder is created once per session and registered as the checkpoint
directory; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


class MissingCheckpointDir(RuntimeError):
    """A cluster session without ``spark.checkpoint.dir``."""


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise MissingCheckpointDir(
                "set spark.checkpoint.dir to a folder on storage every executor can reach")
        configured = tempfile.mkdtemp(prefix="larder-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A location under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def partitions_for(df) -> int:
    """A partition count that grows with the input: its scan's partition count
    (files are split at ``spark.sql.files.maxPartitionBytes``), and never
    fewer than the session's shuffle width. Nothing runs if ``df`` is a scan; a
    frame with a shuffle in it is computed up to there."""
    return max(shuffle_partitions(df.sparkSession), df.rdd.getNumPartitions())


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to size explicit range partitioning."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
