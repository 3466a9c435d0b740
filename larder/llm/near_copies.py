"""Near-copies of documents: sketch, band, estimate, then compare the full shingle sets.

A document's set holds its distinct runs of five words (see ``words``). Two documents are linked when the Jaccard
similarity of their sets reaches the threshold, and linked documents form a group.

1. Every document gets a SetSketch: registers that keep exponentially spaced, truncated minima of the set.
   Documents with equal sets are one class and go on as one row.
2. Bands of registers are hashed. Documents that share a band, directly or through others, form a loose group.
3. Within a loose group all sketches are compared. A pair stays linked if the joint likelihood of both sketches allows a
   similarity near the threshold. This splits loose groups into close ones.
4. Within a close group all full sets are compared.

Groups are compared in blocks of bounded size, so no task holds a whole large group. A block returns links that span its
components, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.storage import stored
from larder.llm.words import mix, seeds, shingle_hashes, split_words, text_slices
from larder.sources.files import read_table

SHINGLE_WORDS = 5
REGISTERS = 128
BANDS = 32
BASE = 1.001
LIMIT = 65535
RATE = 20.0
#: An estimate this far below the threshold is over four standard errors away.
MARGIN = 0.15
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 500_000
BLOCK_SKETCHES = 1024

_ODD = seeds(REGISTERS, salt=2) | np.uint64(1)
_FLIP = seeds(REGISTERS, salt=3)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of one set: per register, the truncated level of its smallest exponential variate."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, ((shingles[at : at + 2048, None] ^ _FLIP) * _ODD).min(axis=0))
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LIMIT).astype(np.uint16)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch.column(1)):
            words = split_words(texts)
            sets = shingle_hashes(words.hashes(), words.first, SHINGLE_WORDS)
            prints = [[int(mix(s ^ c).sum(dtype=np.uint64).view(np.int64)) for s in sets] for c in seeds(2, salt=4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[at : at + len(texts)], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(prints[0], pa.int64()), pa.array(prints[1], pa.int64()),
                 pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "print_a", "print_b", "registers"])


def rows_per_band(similarity: float) -> int:
    """The most registers a band can have if a pair at the threshold may be missed once in 100,000."""
    return max(r for r in range(1, 13) if r == 1 or (1 - similarity**r) ** BANDS < 1e-5)


def _band_columns(rows: int) -> np.ndarray:
    return np.stack([np.argsort(seeds(REGISTERS, salt=10 + band))[:rows] for band in range(BANDS)])


def _bands(similarity: float):
    columns, codes = _band_columns(rows_per_band(similarity)), seeds(rows_per_band(similarity), salt=5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                keys = mix((mix(values[:, columns].astype(np.uint64)) * codes).sum(axis=2, dtype=np.uint64)
                           + np.arange(BANDS, dtype=np.uint64))
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, BANDS)), pa.array(keys.ravel().view(np.int64))], ["doc_id", "band"])

    return run


def _likelihood(above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray):
    """The log-likelihood of a Jaccard similarity, given how many registers of a are greater and less than b's."""
    same = REGISTERS - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j):
        p, q = chance(u - v * j), chance(v - u * j)
        return above * np.log(p) + below * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-12))

    return likelihood, np.minimum(u / v, v / u)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets with known sizes, from how often either sketch's register is greater."""
    likelihood, high = _likelihood((a > b).sum(axis=1), (a < b).sum(axis=1), size_a, size_b)
    low = np.zeros(len(high))
    for _ in range(30):
        third = (high - low) / 3
        left = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(left, low + third, low), np.where(left, high, high - third)
    return (low + high) / 2


def likely_links(sketches: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """For all pairs of sketches, whether their most likely similarity is at least so high.

    The likelihood has one peak, so the peak is not below ``least`` if the likelihood still rises there.
    """
    columns = np.ascontiguousarray(sketches.T)
    near = np.zeros((len(sizes), len(sizes)), bool)
    for at in range(0, len(sizes), 256):
        above, below = np.zeros((2, min(256, len(sizes) - at), len(sizes)), np.uint8)
        for column in columns:
            above += column[at : at + 256, None] > column
            below += column[at : at + 256, None] < column
        few = np.minimum(sizes[at : at + 256, None], sizes)
        row, other = np.nonzero((above + below < REGISTERS) & (few >= least * np.maximum(sizes[at : at + 256, None], sizes)))
        likelihood, _ = _likelihood(
            above[row, other].astype(float), below[row, other].astype(float), sizes[at + row], sizes[other])
        near[at + row, other] = likelihood(least + 1e-4) >= likelihood(least)
    return near


def linked_members(sets: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions of links that span the components which the given sets form.

    If the sets come from two blocks, only pairs across the blocks are compared: others have a task of their own.
    """
    sizes = np.array([len(s) for s in sets])
    owner, (_, column, count) = np.repeat(np.arange(len(sets)), sizes), np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = max(64, 4_000_000 // len(sets))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[a:b], column[a:b] - at] = 1
        common += present @ present.T
    return spanning_links(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common), block)


def spanning_links(near: np.ndarray, block: np.ndarray) -> list[tuple[int, int]]:
    """Positions of links that span the components of a symmetric matrix of links; of two blocks, only links across them."""
    if block.min() != block.max():
        near &= block[:, None] != block[None, :]
    links, left = [], np.ones(len(near), bool)
    for root in range(len(near)):
        if left[root]:
            left[root], edge = False, np.array([root])
            while len(edge):
                edge = np.flatnonzero(near[edge].any(axis=0) & left)
                left[edge] = False
                links += [(root, int(member)) for member in edge]
    return links


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets: list[np.ndarray] = []
        for chunk in table["text"].chunks:
            for _, texts in text_slices(chunk):
                words = split_words(texts)
                sets += shingle_hashes(words.hashes(), words.first, SHINGLE_WORDS)
        links = np.array(linked_members(sets, table["block"].to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return run


def _compare_sketches(least: float):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sketches = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        near = likely_links(sketches, table["n_shingles"].to_numpy().astype(float), least)
        links = np.array(spanning_links(near, table["block"].to_numpy()), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return run


def _band_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links of each class with the smallest class of every band it is in."""
    bands = classes.select("doc_id", "registers").mapInArrow(_bands(similarity), "doc_id bigint, band bigint")
    first = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return bands.join(first.drop("n"), "band").filter("doc_id != first").select("doc_id", "first").distinct()


def _in_blocks(links: DataFrame, classes: DataFrame, documents: int, shingles: int | None = None) -> DataFrame:
    """Linked classes, dealt to blocks of about so many documents and shingles, once for each pair of blocks in a group."""
    linked = connected_components(links)
    members = linked.union(linked.select("component", "component").distinct()).toDF("doc_id", "group")
    sized = members.join(classes.select("doc_id", "n_shingles"), "doc_id") if shingles else members
    parts = F.count("*") / documents
    blocks = sized.groupBy("group").agg(
        F.ceil(F.greatest(parts, F.sum("n_shingles") / shingles) if shingles else parts).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    return (
        members.join(blocks, "group")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("other", other)
        .select("doc_id", "group", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )


def group_near_copies(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``documents`` has unique bigint ``doc_id`` and string ``text``; further columns are ignored. ``percent`` is the
    least Jaccard similarity in hundredths. ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks that document. A null, empty or blank text has no shingles and is linked with nothing. A text of one to four
    words is one shingle. A row without doc_id is linked with nothing and kept. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(
        _sketches, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, registers binary"), "sketches")
    same = ["n_shingles", "print_a", "print_b"]
    filled = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = filled.groupBy(same).agg(F.min("doc_id").alias("class_id"))
    classes = filled.join(firsts.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    loose = _in_blocks(_band_links(classes, percent / 100), classes, BLOCK_SKETCHES)
    likely = (
        loose.join(classes.select("doc_id", "n_shingles", "registers"), "doc_id").groupBy("group", "one", "two")
        .applyInArrow(_compare_sketches(percent / 100 - MARGIN), "a bigint, b bigint")
    )
    close = _in_blocks(likely, classes, BLOCK_DOCUMENTS, BLOCK_SHINGLES)
    links = (
        close.join(texts, "doc_id").groupBy("group", "one", "two")
        .applyInArrow(_compare(percent), "a bigint, b bigint")
    )
    groups = connected_components(links).toDF("class_id", "component_id")
    classed = sketches.select("doc_id", *same).join(firsts, same, "left").join(groups, "class_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "class_id", "doc_id"))
    return classed.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents, at a similarity of 0.85."""
    return group_near_copies(read_table(spark, folder, "documents"), 85)
