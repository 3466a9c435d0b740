"""Rules on counts inside a text, and on lines that many texts of a source share.

Lines such as menus, notices and slogans occur in many different texts of one source. They are found by hashing
normalised lines and counting the distinct texts that hold them, and are removed. A document is rejected if it fails the
rules on its counts, before or after that, or if hardly any of its words is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text_columns import SPACES, trimmed, word_count, words
from larder.sources.files import read_table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50
#: A line is common if it occurs in at least so many distinct texts of a source, however large the source is.
COMMON_TEXTS = 20
#: A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.1


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``words``: words inside any three-word window that the text holds twice or more."""
    follower = lambda i, k: F.get("words", i + k)
    windows = F.slice(
        F.transform("words", lambda word, i: F.xxhash64(word, follower(i, 1), follower(i, 2))),
        1, F.greatest(F.size("words") - 2, F.lit(0)))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    twin = lambda i, k: F.coalesce(F.get("placed", i + k)["h"], F.lit(None))
    found = F.sort_array(F.transform(
        F.filter("placed", lambda w, i: w["h"].eqNullSafe(twin(i, 1)) | w["h"].eqNullSafe(twin(i, -1))),
        lambda w: w["i"]))
    covered = F.aggregate(
        F.transform("found", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("found", i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return (
        df.withColumn("windows", windows).withColumn("placed", placed).withColumn("found", found)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
        .drop("words", "windows", "placed", "found")
    )


def text_counts(documents: DataFrame) -> DataFrame:
    """Each document's counts, and ``base_failed`` from them; ``text_print`` identifies its text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: trimmed(line) != "")
    counted = documents.select(
        "doc_id", "text", F.xxhash64("text").alias("text_print"), words(F.col("text")).alias("words"),
        _without(text, SPACES).cast("bigint").alias("word_chars"),
        (F.char_length(text) - _without(text, SYMBOLS)).cast("bigint").alias("n_symbols"), lines.alias("lines"))
    counted = counted.select(
        "doc_id", "text", "text_print", "words", F.size("words").cast("bigint").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"))
    return _repeated_words(counted).withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def common_lines(documents: DataFrame) -> DataFrame:
    """Places of lines common to the source and how many words they hold, for documents that have such lines.

    Copies of one text count once: they are no sign that a line is a notice.
    """
    normal = lambda line: F.lower(F.regexp_replace(trimmed(line), "[ \\t\\x0B\\f\\r]+", " "))
    lines = (
        documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.xxhash64("text").alias("text_print"),
                         F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .filter(trimmed(F.col("line")) != "")
        .select("doc_id", "source", "text_print", "at", F.xxhash64(normal(F.col("line"))).alias("line"),
                word_count(F.col("line")).alias("line_words"))
    )
    common = (
        lines.groupBy("source", "line", "text_print").agg(F.lit(1).alias("one"))
        .groupBy("source", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= COMMON_TEXTS)
        .select("source", "line")
    )
    return (
        lines.join(common, ["source", "line"]).select("doc_id", "text_print", "at", "line_words").distinct()
        .groupBy("doc_id", "text_print").agg(F.sum("line_words").alias("common_words"), F.collect_list("at").alias("places"))
    )


def judge_documents(documents: DataFrame) -> DataFrame:
    """Each document's doc_id, counts, base_failed, common_words, kept, and text without its common lines.

    ``documents`` has ``doc_id``, ``text`` and ``source``; further columns are ignored and repeated rows stay. The counts
    are those of the whole text. A null text has no words and fails. A null source is a source of its own, the same as an
    empty one.
    """
    judged = text_counts(documents).join(common_lines(documents), ["doc_id", "text_print"], "left")
    common = F.coalesce("common_words", F.lit(0)).cast("bigint")
    own_lines = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("places", at))
    shortened = F.col("places").isNotNull()
    judged = judged.withColumn("text", F.when(shortened, F.array_join(own_lines, "\n")).otherwise(F.col("text")))
    judged = _repeated_words(
        judged.withColumnRenamed("n_repeat_words", "n_repeat_whole")
        .withColumn("words", F.when(shortened, words(F.col("text"))).otherwise(F.array().cast("array<string>"))))
    left = F.col("n_words") - common
    depleted = (left < LEAST_WORDS) | (left < LEAST_LEFT * F.col("n_words")) | (100 * F.col("n_repeat_words") > MOST_REPEATED * left)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.col("n_repeat_whole").alias("n_repeat_words"),
        "base_failed", common.alias("common_words"), (~F.col("base_failed") & ~depleted).alias("kept"), "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of all documents."""
    return judge_documents(read_table(spark, folder, "documents"))
