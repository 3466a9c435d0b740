"""Predicates over tag lists such as ``countries_tags``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_exact_tag(tags: Column | str, tag: str) -> Column:
    """The list holds an element equal to ``tag``; NULL lists give false."""
    c = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(F.array_contains(c, F.lit(tag)), F.lit(False))


def mentions_country(tags: Column | str, country: str = "canada") -> Column:
    """Some non-NULL element contains ``country`` in any letter case.

    'en:canada', 'fr:Canada' and 'xx:canada-east' all count; NULL or empty
    lists give false, never NULL.
    """
    c = F.col(tags) if isinstance(tags, str) else tags
    needle = F.lit(country.lower())
    return F.coalesce(F.exists(c, lambda t: F.contains(F.lower(t), needle)), F.lit(False))
