"""Column cleaning: placeholder values, epochs, tag prefixes, counters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Timestamps count microseconds in 64 bits.
MOST_SECONDS = (2**63 - 1) // 1_000_000

# Placeholders that mean "missing" in the nested export, per column.
EXPORT_SENTINELS: dict[str, tuple[str, ...]] = {
    "brands": ("",),
    "quantity": ("",),
    "origins": ("",),
    "nutriscore_grade": ("unknown", "not-applicable"),
    "ecoscore_grade": ("unknown",),
}

# Grade placeholders cleaned in the silver product table.
GRADE_SENTINELS = ("unknown", "not-applicable")

# Counters read as zero when missing; scores are left alone.
COUNT_COLUMNS = ("additives_n", "ingredients_n", "ingredients_from_palm_oil_n", "scans_n", "unique_scans_n")


def null_if_in(col: Column | str, values: Iterable[str]) -> Column:
    """NULL when the value equals one of ``values`` exactly, else the value."""
    c = F.col(col) if isinstance(col, str) else col
    vals = list(values)
    if not vals:
        return c
    return F.when(~c.isin(*vals) | c.isNull(), c)


def null_sentinels(df: DataFrame, rules: Mapping[str, Iterable[str]] = EXPORT_SENTINELS) -> DataFrame:
    """Replace exact placeholder values by NULL in the named columns."""
    return df.withColumns({name: null_if_in(name, vals) for name, vals in rules.items() if name in df.columns})


def epoch_seconds(col: Column | str) -> Column:
    """Epoch seconds to a timestamp (an instant, independent of session zone); NULL beyond what a timestamp holds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.when(c.between(-MOST_SECONDS, MOST_SECONDS), c))


def epoch_to_timestamp(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add timestamp columns from epoch-second columns, e.g. created_t -> created_at."""
    return df.withColumns({target: epoch_seconds(source) for source, target in columns.items()})


def strip_tag_prefix(col: Column | str, prefix: str = "en:", null_marker: str = "en:null") -> Column:
    """Drop a leading language prefix once; the null marker becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)
    return F.when(c == F.lit(null_marker), F.lit(None).cast("string")).otherwise(stripped)


def fill_missing_counts(df: DataFrame, columns: Iterable[str] = COUNT_COLUMNS) -> DataFrame:
    """Zero for NULL counters; every other column is left as it is."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in columns if c in df.columns})
