"""Keyed writes on plain Parquet tables: last row wins, upserts, child rows.

Parquet has no MERGE, so a merge computes the whole new table version and
writes it to a fresh location. "Last row per key" is a grouped ``max_by``
over an explicit arrival order: Spark aggregates it map-side, so a key
holding a large share of a batch costs one partial row per task rather than
a skewed sort of all its rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINNER = "_winner"
LINES = "_lines"


def latest_per_key(batch: DataFrame, key: str, order: Sequence[str], keep: Iterable[str] | None = None,
                   count_lines: bool = False) -> DataFrame:
    """One row per ``key`` value (NULL included): the row last in ``order``.

    With ``count_lines``, ``_lines`` holds how many rows the key had.
    """
    payload = [c for c in (keep or batch.columns) if c != key]
    aggs = [F.max_by(F.struct(*payload), F.struct(*order)).alias(WINNER)]
    if count_lines:
        aggs.append(F.count(F.lit(1)).alias(LINES))
    grouped = batch.groupBy(key).agg(*aggs)
    return grouped.select(key, f"{WINNER}.*", *([LINES] if count_lines else []))


def valid_key(key: str, skip_empty: bool) -> Column:
    c = F.col(key)
    return c.isNotNull() & (c != F.lit("")) if skip_empty else c.isNotNull()


def upsert_replace(target: DataFrame, winners: DataFrame, key: str) -> DataFrame:
    """Insert or wholly replace rows by key; columns a winner lacks become NULL.

    The batch's keys are the side that Spark may broadcast, so a small batch
    filters the target in place without shuffling it.
    """
    kept = target.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*[c for c in winners.columns if c in target.columns]),
                            allowMissingColumns=True).select(*target.columns)


def upsert_update(target: DataFrame, winners: DataFrame, key: str, replaced: Iterable[str]) -> DataFrame:
    """Update the ``replaced`` columns of existing rows, insert new keys.

    Updated rows keep their other columns; inserted rows have them NULL.
    Updates are a left join from the target and inserts an anti join of the
    batch with the matched keys, since Spark cannot broadcast a side of a
    full outer join. A small batch thus leaves the target unshuffled.
    """
    replaced = [c for c in target.columns if c in set(replaced)]
    new = winners.select(key, *[F.col(c).alias(f"_new_{c}") for c in replaced], F.lit(True).alias("_hit"))
    updated = target.join(new, key, "left").select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
        for c in target.columns])
    matched = target.select(key).join(winners.select(key), key, "left_semi")
    inserted = winners.select(key, *replaced).join(matched, key, "left_anti")
    return updated.unionByName(inserted, allowMissingColumns=True).select(*target.columns)


def newer_than_stored(winners: DataFrame, target: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Winners that arrived no earlier than the row the target holds for their key.

    Both sides have the ``order`` columns. Target rows without them (from
    before the first load) are older than every winner.
    """
    stored = target.select(key, F.struct(*order).alias("_stored")).where(F.col(order[0]).isNotNull())
    late = winners.select(key, F.struct(*order).alias("_new")).join(stored, key).where("_new < _stored")
    return winners.join(late.select(key), key, "left_anti")


def sync_counts(per_key: DataFrame, target: DataFrame, key: str, skip_empty: bool = True) -> DataFrame:
    """processed, inserted and updated of a merge, from per-key line counts.

    ``per_key`` has one row per key value of the selected lines (invalid
    keys included) with ``_lines``. processed counts every line; inserted
    counts valid keys absent from ``target``; updated is the valid lines
    minus inserted, so repeats and unchanged rows count as updates. Only the
    target's keys that the batch has are looked at further.
    """
    known = target.select(key).join(per_key.select(key), key, "left_semi").distinct().withColumn("_known", F.lit(True))
    marked = per_key.select(key, LINES).join(known, key, "left")
    ok = valid_key(key, skip_empty)
    stats = marked.agg(
        F.coalesce(F.sum(LINES), F.lit(0)).cast("bigint").alias("records_processed"),
        F.count_if(ok & F.col("_known").isNull()).cast("bigint").alias("records_inserted"),
        F.coalesce(F.sum(F.when(ok, F.col(LINES))), F.lit(0)).cast("bigint").alias("valid_lines"),
    )
    return stats.select(
        "records_processed", "records_inserted",
        (F.col("valid_lines") - F.col("records_inserted")).alias("records_updated"),
    )


def replace_children(children: DataFrame, new_children: DataFrame, merged_keys: DataFrame, key: str) -> DataFrame:
    """Child rows after a merge: every merged parent's rows are replaced.

    A parent whose new list is empty keeps no rows, so nothing stale stays.
    """
    kept = children.join(merged_keys.select(key).distinct(), key, "left_anti")
    return kept.unionByName(new_children)


def evolve_schema(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align two versions of a table: conflicting types widen to string.

    Columns only one side has are added to the other as NULL. Conflicting
    columns are cast to string on both sides before the union, since a
    union would otherwise cast the text side to the numeric type.
    """
    old_types = dict(old.dtypes)
    new_types = dict(new.dtypes)
    conflicts = {c for c in old_types.keys() & new_types.keys() if old_types[c] != new_types[c]}

    def widen(df: DataFrame, other_types: dict[str, str]) -> DataFrame:
        cols = [F.col(c).cast("string").alias(c) if c in conflicts else F.col(c) for c in df.columns]
        missing = [F.lit(None).cast("string" if c in conflicts else t).alias(c)
                   for c, t in other_types.items() if c not in df.columns]
        return df.select(*cols, *missing)

    return widen(old, new_types), widen(new, old_types)
