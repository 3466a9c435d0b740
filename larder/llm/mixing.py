"""Mix sources to target weights by weighted fair queueing.

Every source has a share of the total word budget. Its documents queue up in a shuffled order, several times over if
the share is larger than the source. A document's virtual finish time is the source's words sent by then, divided by the
source's target, so all sources advance in step. Sorted by that time, documents are taken until the total budget is used
up. A document counts as sent at its middle word, so each source ends within half a document of its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.llm.text_columns import word_count
from larder.operators.ordering import with_positions, with_running_total
from larder.sources.files import read_table

MOST_PASSES = 3
WEIGHTS = (1, 2, 3)


def share_out(sources: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target``: each source's share of the sum of ``source_size``, by ``weight``.

    A target stops at ``most_passes`` times the source's size; what lies above goes to the others by weight, until
    none is above.
    """
    cap = F.col("source_size") * most_passes
    full = lambda level: cap <= F.col("weight") * level
    level = 0.0
    while True:  # each round fills up at least one more source
        budget, room = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full(level), cap)), F.lit(0)),
            F.sum(F.when(~full(level), F.col("weight")))).first()
        raised = budget / room if room else level
        if raised <= level:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(level)))
        level = raised


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Each document's doc_id, size, source_size, target and taken.

    ``documents`` has ``doc_id``, ``text`` and ``source``; further columns are ignored. ``size`` counts a text's words
    (0 if it is null or blank), ``source_size`` and ``target`` belong to its source, and ``taken`` is the words the
    mix takes from the document, repeats counted. Sources in code point order, null last, weigh as ``weights`` says,
    over and over. The shuffled order depends on doc_id alone, so reruns agree. Documents without words are never
    taken.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_positions(totals, [F.asc_nulls_last("source")], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = share_out(stored(ranked.withColumn("weight", weight), "sources"), most_passes)
    joined = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    queued = stored(joined.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "rank", "size", "source_size", "target"), "queue")
    turns = (
        queued.filter("size > 0 AND target > 0")
        .withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(most_passes))))
        .withColumn("place", F.struct("turn", F.xxhash64("doc_id").alias("shuffled"), "row"))
    )
    timed = with_running_total(turns, "rank", "place", "size", "sent").select(
        "row", "size", F.struct((F.col("sent") - F.col("size") / 2) / F.col("target"), "row", "turn").alias("finish"))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    taken = (
        with_running_total(timed.withColumn("all", F.lit(0)), "all", "finish", "size", "used")
        .filter(F.col("used") - F.col("size") / 2 <= budget).groupBy("row").agg(F.sum("size").alias("taken"))
    )
    return queued.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The standard mix of all documents."""
    return mix_sources(read_table(spark, folder, "documents"))
