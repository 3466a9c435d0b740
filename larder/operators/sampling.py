"""Repeatable samples chosen by a hash of the key.

The sample is the first ``n`` rows in (md5(key), key) order. md5 values are
uniform, so rows whose hash falls below a cutoff proportional to n / rows
form a small candidate set that is guaranteed to hold the answer once it has
at least ``n`` rows; only that set is sorted. The whole table is never
sorted and no task receives more than the candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH = "code_hash"
_SPACE = float(1 << 60)


def _hash60(h):
    return F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(20,0)")


def hash_sample(df: DataFrame, key: str = "code", n: int = 50000, margin: float = 1.2) -> DataFrame:
    """The ``n`` rows with the smallest md5 of ``key`` (NULL keys last), ties by key."""
    hashed = df.withColumn(HASH, F.md5(F.col(key)))
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(key)).alias("keyed")).first()
    keyed = int(stats["keyed"])
    ordered = [F.col(HASH).asc_nulls_last(), F.col(key).asc()]
    if keyed <= n:
        with_keys = hashed.where(F.col(key).isNotNull())
        without = hashed.where(F.col(key).isNull()).limit(max(0, n - keyed))
        return with_keys.unionByName(without)
    fraction = min(1.0, margin * n / keyed + 1e-6)
    while True:
        cutoff = int(fraction * _SPACE)
        candidates = hashed.where(F.col(key).isNotNull() & (_hash60(F.col(HASH)) < F.lit(cutoff)))
        if fraction >= 1.0 or candidates.count() >= n:
            return candidates.orderBy(*ordered).limit(n)
        fraction = min(1.0, fraction * 2)
