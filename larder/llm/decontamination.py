"""Find benchmark passages in documents, substituted words included, with spaced seeds.

A seed is a fixed mask over consecutive words that ignores some positions, so a replaced word spoils only the windows
in which it counts. Benchmark windows and document windows meet on the hash of the counted words. Around each hit the
two texts are compared word by word, and the best aligned stretch decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.words import mix, seeds, split_words, text_slices
from larder.sources.files import read_table

#: 1: the word counts; 0: any word may stand there.
MASKS = ("11101011", "110010100111", "1101100011001")
#: Passages too short for these masks are looked for as a whole, each with the mask of its own length.
WHOLE = tuple("1" * n for n in range(1, min(map(len, MASKS))))
_ALL_MASKS = MASKS + WHOLE
#: A leak has so many equal words in line, or this share of a shorter passage.
LEAST_WORDS = 15
LEAST_SHARE = 0.8
#: What a differing word costs a stretch, in equal words.
MISMATCH = 2
#: Benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20

_TABLE_BITS = 22


class Passages(NamedTuple):
    """Hashed words of benchmark passages, and where each seed hash occurs in them."""

    item: list[int]
    words: np.ndarray
    first: np.ndarray
    keys: np.ndarray  # sorted
    place: np.ndarray  # for each key, a position in words
    passage: np.ndarray  # for each key, a position in item
    known: np.ndarray  # whether any key begins with these bits
    masks: list[int]  # masks that some passage has a window of


def _windows(words: np.ndarray, first: np.ndarray, mask: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed hash, first word and text of every window that fits into one text."""
    used = [k for k, c in enumerate(_ALL_MASKS[mask]) if c == "1"]
    n, owner = len(words) - len(_ALL_MASKS[mask]) + 1, np.repeat(np.arange(len(first) - 1), np.diff(first))
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    total = np.zeros(n, np.uint64)
    for k, code in zip(used, seeds(len(used), salt=20 + mask) | np.uint64(1)):
        total += words[k : k + n] * code
    inside = np.flatnonzero(owner[:n] == owner[len(_ALL_MASKS[mask]) - 1 :])
    return mix(total[inside]), inside, owner[inside]


def index_passages(items: list[int], texts: list[str | None]) -> Passages:
    """Hash the windows of benchmark passages; null texts have none."""
    found = split_words(pa.array([t or "" for t in texts], pa.large_string()))
    words = found.hashes()
    windows = [_windows(words, found.first, m) for m in range(len(MASKS))]
    for m, mask in enumerate(WHOLE, len(MASKS)):
        keys, place, passage = _windows(words, found.first, m)
        whole = found.counts[passage] == len(mask)
        windows.append((keys[whole], place[whole], passage[whole]))
    used = [m for m, (keys, _, _) in enumerate(windows) if len(keys)]
    keys, place, passage = map(np.concatenate, zip(*windows))
    order, known = np.argsort(keys, kind="stable"), np.zeros(1 << _TABLE_BITS, bool)
    known[(keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)] = True
    return Passages(items, words, found.first, keys[order], place[order], passage[order], known, used)


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch with the most equal words less MISMATCH for each differing one."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    return int(total[: end + 1].argmin()), end


def find_leaks(words: np.ndarray, first: np.ndarray, known: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """For hashed texts: text, item, first word, length and equal words of each leaked passage."""
    hits = [np.zeros((3, 0), int)]
    for mask in known.masks:
        keys, at, text = _windows(words, first, mask)
        maybe = known.known[(keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)]
        keys, at, text = keys[maybe], at[maybe], text[maybe]
        low, high = np.searchsorted(known.keys, keys), np.searchsorted(known.keys, keys, "right")
        each = high - low
        where = np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())
        hits.append(np.stack([np.repeat(text, each), known.passage[where], np.repeat(at, each) - known.place[where]]))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for text, passage, shift in np.unique(np.concatenate(hits, axis=1), axis=1).T.tolist():
        a, b = known.first[passage], known.first[passage + 1]
        from_, to = max(a, first[text] - shift), min(b, first[text + 1] - shift)
        equal = known.words[from_:to] == words[from_ + shift : to + shift]
        start, end = best_stretch(equal)
        matched = int(equal[start:end].sum())
        if matched >= min(LEAST_WORDS, LEAST_SHARE * (b - a)) and matched > best.get((text, passage), (0, 0, 0))[2]:
            best[text, passage] = (int(from_ + shift + start - first[text]), end - start, matched)
    for (text, passage), stretch in best.items():
        yield text, known.item[passage], *stretch


def _leaks_of(batch_texts: pa.Array, known: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """The same for texts of any total size: row, item, first word, length and equal words."""
    for at, texts in text_slices(batch_texts):
        found = split_words(texts)
        for text, *rest in find_leaks(found.hashes(), found.first, known):
            yield at + text, *rest


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's passages in blocks of bounded size, each sent to all tasks."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(index_passages([r.item_id for r in rows], [r.text for r in rows]))


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, first_word, n_words and n_equal.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; further columns are ignored.
    A document without leaks has no row, a repeated row repeats its leaks, and null, empty or blank texts never have any.
    Passages shorter than the shortest mask are found only as a whole, without substituted words. The benchmark's size is
    free: it is taken in blocks, each held against all documents. Case does not matter.
    """
    def search(known: Broadcast) -> object:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(_leaks_of(batch.column(1), known.value))
                if rows:
                    text, *rest = map(pa.array, zip(*rows))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(text), *rest], ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        return run

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return reduce(DataFrame.union, [texts.mapInArrow(
        search(known), "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, n_equal bigint") for known in _blocks(benchmark)])


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark passage, with all columns, in one pass and without a shuffle.

    Every row is judged by its own text, so a missing or repeated doc_id does not matter.
    """
    def keep(known: Broadcast) -> object:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in _leaks_of(batch.column("text"), known.value)]] = False
                yield batch.filter(pa.array(clean))

        return run

    for known in _blocks(benchmark):
        documents = documents.mapInArrow(keep(known), documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return leaked_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
