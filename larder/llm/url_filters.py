"""Allow and block rules for page addresses, matched by hashed host and path expressions.

A rule names a host and the beginning of a path, such as ``example.org/news/``, and covers the host's subdomains. An
address is expanded into the host-and-path expressions that any rule could name. Expressions meet rules on a short
hash prefix, full digests confirm the match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.files import read_table

PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (verdict, host, beginning of the path)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _hashed(df: DataFrame, expression: str) -> DataFrame:
    digest = F.sha2(F.col(expression), 256)
    return df.withColumn("digest", digest).withColumn("prefix", F.substring(digest, 1, PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Each page's page_id, host, path, rule and verdict.

    ``pages`` has ``page_id`` and ``url``; further columns are ignored and repeated rows stay. ``rules`` has verdict,
    host (lower case) and path, none null. The host is what follows the first ``://``, with A-Z in lower case; the
    path ends before the query and fragment. A null url or one without ``://`` has both empty. The longest rule wins,
    and of two verdicts for one rule, block. Without a match, ``rule`` is null and the verdict is ``otherwise``.
    """
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    split = pages.select("page_id", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))
    rules = rules.select(
        "verdict", F.concat("host", "path").alias("rule"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("letters"))
    # One row per shape of a rule: so many host labels and path characters.
    shapes = [tuple(row) for row in rules.select("labels", "letters").distinct().orderBy("labels", "letters").collect()]
    expressions = [
        F.when(
            (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= letters),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, letters)))
        for labels, letters in shapes
    ] or [F.lit(None).cast("string")]
    addresses = split.select("host", "path").distinct()
    expanded = addresses.withColumn("expression", F.explode(F.array_compact(F.array(*expressions))))
    known = _hashed(rules, "rule").select("prefix", F.col("digest").alias("rule_digest"), "rule", "verdict")
    decided = (
        _hashed(expanded, "expression").join(known, "prefix").filter("digest = rule_digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias("best"))
    )
    return split.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the standard rules on every page's url."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, "verdict string, host string, path string"))
