"""How filters interact: what each removes, in any order, and what only it catches.

All files are processed as micro-batches that stop when none is left. State is kept for each text: the smallest doc_id
seen with it. A document is a copy if its text has a smaller doc_id; when one arrives later, the count of the former
first document is taken back and counted again as a copy. So the counters are right after every batch, in whatever order
the files come. From the number of documents that fail each set of filters, all orders follow without a second look at
the texts.
"""

from __future__ import annotations

import collections
import itertools
import json
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from larder.llm.text_columns import words
from larder.session import new_location, shuffle_partitions
from larder.sources.files import path_exists, read_table

#: A: too short, B: too few different words, C: too many capitals, D: holds symbols, E: copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT = 50
MOST_CAPITALS = 2
#: Bytes of files that one micro-batch reads: large enough to keep a cluster busy, small enough to repeat after a stop.
BATCH_BYTES = 64 << 30
#: Groups of texts for each task that keeps state: enough to share the work out evenly.
GROUPS_PER_TASK = 8

_COUNTED = ["part", "mask", "good", "toxic"]
_DELTA = "part string, mask int, good boolean, toxic boolean, n bigint"
_NO_ID = (1 << 63) - 1


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each document: a digest of its text, the mask of the filters A to D that it fails, its source and labels."""
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("print"), words(text).alias("words"), F.char_length(text).alias("length"),
        F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"), text.rlike("[#$%&*|]").alias("symbols"))
    failures = [
        F.size("words") < LEAST_WORDS,
        100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT * F.size("words"),
        100 * F.col("capitals").cast("bigint") > MOST_CAPITALS * F.col("length"),
        F.col("symbols"),
    ]
    mask = sum(F.when(failed, 1 << place).otherwise(0) for place, failed in enumerate(failures))
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flag = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    return counted.select("print", "doc_id", "part", mask.cast("int").alias("mask")).join(known, "doc_id", "left").select(
        "print", "doc_id", "part", "mask", flag("good"), flag("toxic"))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal texts of a batch before they are shuffled: the smallest doc_id, its rows, and all rows."""
    for batch in batches:
        keys = ["print", *_COUNTED]
        ids = pa.table(batch).group_by([*keys, "doc_id"]).aggregate([([], "count_all")]).sort_by("doc_id")
        merged = ids.group_by(keys, use_threads=False).aggregate(
            [("doc_id", "first"), ("count_all", "first"), ("count_all", "sum")])
        merged = merged.select([*keys, "doc_id_first", "count_all_first", "count_all_sum"])
        yield from merged.rename_columns([*keys, "doc_id", "n_first", "n"]).combine_chunks().to_batches()


class _Texts(StatefulProcessor):
    """Keeps each text's smallest doc_id and how its rows were counted; returns the changes of the counters."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.texts = handle.getMapState("texts", "print binary", "first bigint, held string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        changes = collections.Counter()
        for frame in rows:
            for text, doc_id, n_first, n, *counted in frame[["print", "doc_id", "n_first", "n", *_COUNTED]].itertuples(index=False, name=None):
                known = self.texts.getValue((text,))
                first, held = (known[0], json.loads(known[1])) if known else (_NO_ID, [])
                if doc_id < first:
                    for (part, mask, *labels), count in held:
                        changes[part, mask, *labels] -= count
                        changes[part, mask | COPY, *labels] += count
                    held = []
                if doc_id <= first:
                    self.texts.updateValue((text,), (doc_id, json.dumps([*held, (counted, n_first)])))
                    changes[tuple(counted)] += n_first
                    n -= n_first
                part, mask, *labels = counted
                changes[part, mask | COPY, *labels] += n
        yield pd.DataFrame([(*row, n) for row, n in changes.items() if n], columns=[*_COUNTED, "n"])

    def close(self) -> None:
        pass


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which need not fit in memory; files grow only as needed."""
    store = "spark.sql.streaming.stateStore"
    settings = {f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                f"{store}.rocksdb.allowFAllocate": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _groups(spark: SparkSession, folder: str) -> int:
    """How many groups the texts are in: set by the first run over a state folder and kept by all later ones."""
    path = f"{folder}/groups"
    if not path_exists(spark, path):
        spark.range(1).select(F.lit(GROUPS_PER_TASK * shuffle_partitions(spark)).alias("groups")).write.parquet(path)
    return spark.read.parquet(path).first()[0]


def count_failures(documents: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Process all new files of a stream of documents and return how many documents fail each set of filters.

    ``documents`` is a stream with ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. ``folder`` keeps the state: a later call with it adds the files that are new since, and a stopped run goes
    on where it was. The result has a row for each source (``part``), ``mask`` of failed filters and pair of labels, with
    the number ``n`` of documents.
    """
    spark = documents.sparkSession
    merged = failed_filters(documents, labels).mapInArrow(
        _combine, "print binary, part string, mask int, good boolean, toxic boolean, doc_id bigint, n_first bigint, n bigint")
    # Texts share a group only to save calls: their state is kept, read and written for each text.
    changes = merged.withColumn("group", F.pmod(F.xxhash64("print"), F.lit(_groups(spark, folder)))).groupBy("group").transformWithStateInPandas(
        _Texts(), _DELTA, "append", "none")

    def write(batch: DataFrame, number: int) -> None:
        # A repeated batch overwrites its own changes, so it is not counted twice.
        batch.groupBy(_COUNTED).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    with _state_on_disk(spark):
        query = (changes.writeStream.outputMode("append").foreachBatch(write)
                 .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{folder}/changes"):
        return spark.createDataFrame([], _DELTA)
    total = spark.read.schema(_DELTA).parquet(f"{folder}/changes").groupBy(_COUNTED).agg(F.sum("n").alias("n"))
    return total.filter("n > 0")


def filter_orders(failures: DataFrame) -> DataFrame:
    """What every filter removes at its place in every order, for each part.

    ``failures`` is the result of ``count_failures``. ``shapley`` is what a filter removes, added up over all orders:
    documents that fail several filters are shared between them.
    """
    spark = failures.sparkSession
    places = [(1 << FILTERS.index(order[step - 1]), sum(1 << FILTERS.index(f) for f in order[:step - 1]), "".join(order), step)
              for order in itertools.permutations(FILTERS) for step in range(1, len(FILTERS) + 1)]
    orders = spark.createDataFrame(places, "filter int, before int, filter_order string, step int")
    pairs = sorted({place[:2] for place in places})
    # A filter is the first of the k that a document fails in one order out of k.
    share = F.lit(len(places) // len(FILTERS)) / F.bit_count("mask")
    fails = F.col("mask").bitwiseAND(F.col("filter")) > 0
    left = F.col("mask").bitwiseAND(F.col("before")) == 0
    count = lambda kept: F.sum(F.when(kept, F.col("n")).otherwise(0)).cast("bigint")
    steps = (
        failures.select("*", F.inline(F.array(*(F.struct(F.lit(f).alias("filter"), F.lit(b).alias("before")) for f, b in pairs))))
        .groupBy("part", "filter", "before").agg(
            count(left & ~fails).alias("kept"), count(left & fails).alias("removed"), count(~left & fails).alias("redundant"),
            count(F.col("mask") == F.col("filter")).alias("unique_fails"),
            count(left & fails & F.col("good")).alias("good_lost"), count(left & fails & F.col("toxic")).alias("toxic_lost"),
            F.sum(F.when(fails, F.col("n") * share.cast("bigint")).otherwise(0)).cast("bigint").alias("shapley"))
    )
    return steps.join(F.broadcast(orders), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The audit of all documents in a folder of tables.

    A null text is an empty one, and a null source is the part ''. Repeated rows all count, and none is the other's copy.
    A document without a doc_id comes after all that have one. Without documents there is no row.
    """
    # The file stream reads folders or patterns; this pattern names one table and keeps the folder as base path.
    stream = (spark.readStream.schema(read_table(spark, folder, "documents").schema).option("basePath", folder)
              .option("maxBytesPerTrigger", str(batch_bytes)).parquet(f"{folder.rstrip('/')}/{{documents.parquet}}"))
    return filter_orders(count_failures(stream, read_table(spark, folder, "labels"), new_location(spark, "filter-audit")))
