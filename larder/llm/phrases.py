"""Phrases whose words stand together more often than chance would have it, for each language.

The texts are walked as a graph: each word is followed by the longest run of up to five words that starts there, and equal
runs are added up as weighted edges. A run ends early where its piece of text ends. Every shorter phrase is then the start
of some edges, and its count is their summed weight, so one pass over the texts gives the counts of all lengths. A phrase
that is always continued by the same word carries the same weight as the longer one and is merged into it.

Before that, words and runs of two and three words are counted roughly, in hashed slots whose number grows with the texts. A
slot below the threshold holds nothing frequent, so runs are cut there: what is left can still make up every frequent phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.llm.words import mix, seeds, split_words, text_slices
from larder.sources.files import read_table

LONGEST = 5
#: Runs of up to so many words are counted roughly before the exact count.
COUNTED = 3
LEAST = 100
MOST = 2000
#: Slots of the rough count, at least and at most. With too few, all fill up and no run is cut; the result does not depend on
#: them. A task needs one byte for each.
FEWEST_SLOTS, MOST_SLOTS = 1 << 23, 1 << 28
_BYTES_A_SLOT = 16
_BLOCK = 1 << 15
_SLICE_BYTES = 8 << 20

# Upper-case letters become lower case, and every mark that ends a piece becomes a line feed.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = 10
_PLACE = seeds(LONGEST + 1, salt=2) | np.uint64(1)


def _plain(texts: pa.Array) -> pa.Array:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_PLAIN[data]))


class _Slice:
    """The words of some texts, their hashes, which tell languages apart, and which word belongs with the next."""

    def __init__(self, texts: pa.Array, langs: pa.Array, lang_hashes: np.ndarray):
        self.words, self.langs = split_words(_plain(texts)), langs
        w = self.words
        self.text = w.text_of_word()
        self.hashes = mix(w.hashes() + lang_hashes[self.text])
        piece = np.cumsum(w.data == 10)[w.start] if len(w.start) else w.start
        self.joined = np.zeros(len(w.start), bool)
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])

    def slots(self, slots: int) -> list[np.ndarray]:
        """The slots of each word, of each word with the next, and of each with the next two; runs past a piece's end have none."""
        found, runs, whole = [], np.zeros(len(self.hashes), np.uint64), np.ones(len(self.hashes), bool)
        for k in range(COUNTED):
            if k:
                runs, whole = runs[:-1], whole[:-1] & self.joined[k - 1 : -1]
            runs = runs + self.hashes[k:] * _PLACE[k]
            found.append(np.where(whole, mix(runs + np.uint64(k)) % np.uint64(slots), slots).astype(np.int64))
        return found

    def edges(self, frequent: np.ndarray) -> pa.RecordBatch:
        """The longest run from each word, counted. Words that are in no frequent phrase are counted under an empty run.

        ``frequent`` has the bits that ``frequent_slots`` found.
        """
        n = len(self.hashes)
        found = [(frequent[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool) for slots in self.slots(8 * (len(frequent) - 1))]
        length, going = np.ones(n, np.int64), np.ones(n, bool)
        runs = self.hashes * _PLACE[0]
        for k in range(1, LONGEST):
            going = going[: n - k]
            for size in range(2, min(k + 1, COUNTED) + 1):
                going = going & found[size - 1][k + 1 - size : n + 1 - size]
            length[: n - k] += going
            runs[: n - k] += np.where(going, self.hashes[k:] * _PLACE[k], 0).astype(np.uint64)
        length[(length == 1) & ~found[0]] = 0
        runs = np.where(length > 0, mix(runs + length.astype(np.uint64)), self.text.astype(np.uint64))
        _, at, counts = np.unique(runs, return_index=True, return_counts=True)
        data, start, end = self.words.data.tobytes(), self.words.start[at].tolist(), self.words.end[np.minimum(at + length[at] - 1, n - 1)].tolist()
        phrases = [b" ".join(data[a:b].split()) if k else b"" for a, b, k in zip(start, end, length[at].tolist())]
        return pa.RecordBatch.from_arrays(
            [self.langs.take(pa.array(self.text[at])), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
            ["lang", "phrase", "n"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in batches:
        hashes = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        for at, texts in text_slices(batch.column(1), _SLICE_BYTES):
            yield _Slice(texts, batch.column(0)[at : at + len(texts)], hashes[at : at + len(texts)])


def slots_for(texts: DataFrame) -> int:
    """How many slots keep the rough count of these texts telling: a power of two in proportion to their size."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_SLOTS, max(FEWEST_SLOTS, 1 << (size // _BYTES_A_SLOT).bit_length()))


def frequent_slots(texts: DataFrame, least: int, slots: int) -> np.ndarray:
    """Which slots hold at least so many words or runs, as packed bits. One more byte, for runs past a piece's end, is zero.

    Each task counts all its texts in one byte a slot, up to ``least``, and hands its counts on in compressed blocks, which
    take no more room than its words. A task that adds up a block reads it from all of them, one after the other.
    """
    size = min(slots, _BLOCK)

    def count(batches):
        counts = np.zeros(slots, np.uint8)
        for piece in _slices(batches):
            for found in piece.slots(slots):
                at, more = np.unique(found[found < slots], return_counts=True)
                counts[at] = np.minimum(counts[at] + more, least)
        blocks = counts.reshape(-1, size)
        used = np.flatnonzero(blocks.any(axis=1))
        for some in np.array_split(used, len(used) // 256 + 1):
            packed = [pa.compress(blocks[b].tobytes(), codec="zstd", asbytes=True) for b in some]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(packed, pa.binary())], ["block", "counts"])

    def add(batches):
        totals = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                known = totals.setdefault(block, np.zeros(size, np.int64))
                known += np.frombuffer(pa.decompress(packed, size, codec="zstd", asbytes=True), np.uint8)
        bits = [np.packbits(total >= least).tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(bits, pa.binary())], ["block", "bits"])

    added = texts.mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(add, "block int, bits binary")
    frequent = np.zeros(slots // 8 + 1, np.uint8)
    for block, bits in added.toLocalIterator():
        frequent[block * size // 8 : (block + 1) * size // 8] = np.frombuffer(bits, np.uint8)
    return frequent


def _some_words(n: Column) -> Column:
    """The first n words of ``phrase``, or its last -n."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n)


def phrase_counts(documents: DataFrame, least: int = LEAST, slots: int | None = None) -> DataFrame:
    """How often each phrase of one to five words occurs in each language, if at least ``least`` times.

    The row with an empty ``phrase`` and ``size`` 0 has the number of all words. ``least`` is at most 255. ``slots``, a power of
    two, follows from the size of the texts if not given.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.select(lang.alias("lang"), "text", F.xxhash64(lang).alias("lang_hash"))
    frequent = frequent_slots(texts, least, slots or slots_for(texts))

    def count(batches):
        for piece in _slices(batches):
            if len(piece.hashes):
                yield piece.edges(frequent)

    edges = texts.mapInArrow(count, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    longest = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    starts = edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(0), longest)).alias("size"))
    return (
        starts.groupBy("lang", _some_words(F.col("size")).alias("phrase"), "size")
        .agg(F.sum("n").alias("n")).filter((F.col("size") == 0) | (F.col("n") >= least))
    )


def collocations(documents: DataFrame, least: int = LEAST, most: int = MOST, slots: int | None = None) -> DataFrame:
    """The ``most`` phrases of two to five words with the highest scores in each language.

    A phrase scores by how much more often it occurs (``a``) than its two parts (``l``, ``r``) would meet by chance among
    ``n`` words, times 1000, at the cut where that is least. Phrases inside a longer one that is as frequent are left out.
    A null ``lang`` is ``und`` and a null text is empty. Repeated rows count each time; other columns are ignored.
    """
    counts = stored(phrase_counts(documents, least, slots), "phrase-counts")
    candidates = counts.filter("size > 1").withColumnRenamed("n", "a")
    # A longer phrase cannot be more frequent, and all between the two are then as frequent: one more word is enough.
    inner = candidates.filter("size > 2").select("lang", "a", F.explode(F.array(
        _some_words(F.col("size") - 1), _some_words(1 - F.col("size")))).alias("phrase"))
    kept = candidates.join(inner, ["lang", "phrase", "a"], "left_anti")
    part = lambda name, column: counts.filter("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(column))
    cuts = (
        kept.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
        .withColumn("first", _some_words(F.col("cut")))
        .withColumn("rest", _some_words(F.col("cut") - F.col("size")))
        .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
        .join(counts.filter("size = 0").select("lang", "n"), "lang")
    )
    exact = lambda name: f"CAST({name} AS DECIMAL(18, 0))"
    score = F.expr(f"(CAST(1000 AS DECIMAL(4, 0)) * {exact('a')} * {exact('n')}) DIV ({exact('l')} * {exact('r')})")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= most).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of all documents, for each language."""
    return collocations(read_table(spark, folder, "documents"))
