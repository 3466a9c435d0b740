"""Connected components of a table of links, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import stored


def _smallest(pairs: DataFrame, node: str, other: str) -> DataFrame:
    return pairs.groupBy(node).agg(F.min(other).alias("least"))


def _rewired(pairs: DataFrame) -> DataFrame:
    """One round: hang every node's larger, then its smaller, neighbours on the smallest one."""
    both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
    large = (
        both.filter("other > node").join(_smallest(both, "node", "other"), "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )
    small = large.join(_smallest(large, "high", "low"), "high")
    return (
        small.select("high", F.col("least").alias("low"))
        .union(small.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (node, component) for every linked node but the smallest of each component.

    ``links`` has two bigint columns; ``component`` is the smallest node that can be reached. Each round shortens all
    paths at once, so the rounds grow with the logarithm of the longest path. Every round is stored. Groups are
    only ever reduced to a minimum, so a node with very many links is no burden to a single task.
    """
    a, b = links.columns
    pairs = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs, before = stored(pairs.distinct(), "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        pairs, before = stored(_rewired(pairs), "links"), state
