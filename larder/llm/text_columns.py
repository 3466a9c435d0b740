"""Column expressions for words of whole texts, built from Spark's own functions.

Words are maximal runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def trimmed(text: Column) -> Column:
    """The text without spaces at its ends; null reads as empty."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array if it has none."""
    return F.when(trimmed(text) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed(text), "[ \\t\\n\\x0B\\f\\r]+"))


def word_count(text: Column) -> Column:
    """How many words a text has, as bigint."""
    return F.size(words(text)).cast("bigint")
