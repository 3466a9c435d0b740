"""Identify a text's language by its nearest centroid.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled to length one. Each language has
several centroids, found by spherical k-means among its sample texts. The centroid with the greatest cosine decides. A
text further from it than nearly all sample texts is marked as rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.samples import fold, labelled_sample, score_documents
from larder.llm.words import mix, text_slices
from larder.sources.files import read_table

UNKNOWN = "und"
BUCKETS = 4096
CENTROIDS = 4
SAMPLE_DOCUMENTS = 6000
#: Share of sample texts that lie beyond the rejection distance.
REJECTED_SHARE = 0.005

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
_BUCKET = (mix(np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(1 << 40)).astype(np.int64)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte trigrams around letters, one row per text; all but letters reads as space."""
    texts = pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _LETTER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    if len(data) < 3:
        return np.zeros((len(texts), BUCKETS))
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    used = (data[1:-1] != 32) & (owner[:-2] == owner[2:])
    pair = data[:-2][used].astype(np.int64) << 8 | data[1:-1][used]
    gram = (_BUCKET[pair] + data[2:][used] * np.int64(2654435761)) % BUCKETS
    counts = np.bincount(owner[1:-1][used] * BUCKETS + gram, minlength=len(texts) * BUCKETS)
    return counts.reshape(len(texts), BUCKETS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centroids of spherical k-means, begun at texts far from each other."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([
            vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids


class LanguageModel:
    """Centroids of each language in a sample of texts."""

    def __init__(self, texts: pa.Array, labels: list[str]):
        counts = np.concatenate([gram_counts(part).astype(np.float32) for _, part in text_slices(texts)] or [np.zeros((0, BUCKETS))])
        self.inverse = np.log((1 + len(labels)) / (1 + (counts > 0).sum(axis=0))) + 1
        vectors, labels = self.vectors(counts), np.array(labels, object)
        self.languages, groups = [], []
        for language in sorted(set(labels.tolist())):
            found = _clusters(vectors[(labels == language) & (counts.sum(axis=1) > 0)], CENTROIDS)
            self.languages += [language] * len(found)
            groups.append(found)
        self.centroids = np.concatenate(groups) if groups else np.zeros((0, BUCKETS))
        closest = (vectors @ self.centroids.T).max(axis=1) if self.languages else np.ones(1)
        self.least = float(np.quantile(closest, REJECTED_SHARE))

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.inverse)

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Language, cosine and whether the text was rejected as too distant."""
        lettered = np.array(pc.match_substring_regex(texts, r"\p{L}"))
        if not self.languages:
            n = len(texts)
            return [pa.array([UNKNOWN] * n), pa.array([0.0] * n), pa.array([True] * n)]
        cosines = self.vectors(gram_counts(texts)) @ self.centroids.T
        best = np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0.0)
        names = np.where(lettered, np.array(self.languages, object)[cosines.argmax(axis=1)], UNKNOWN)
        return [pa.array(names.tolist(), pa.string()), pa.array(best), pa.array(best < self.least)]


def detect_languages(documents: DataFrame, learn_from: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Each document's doc_id, lang_pred, score and rejected.

    ``documents`` has ``doc_id`` and ``text``; ``learn_from`` also has ``lang``, and at most ``sample`` of its rows
    with a language are read to fit the centroids. ``lang_pred`` is a language of the sample, or ``und`` if a text is
    null or has no letter (or the sample is empty). ``score`` is the cosine with the nearest centroid, 0 for ``und``.
    """
    model = documents.sparkSession.sparkContext.broadcast(LanguageModel(*labelled_sample(learn_from, "lang", sample)))
    return score_documents(
        documents, lambda texts: model.value.score(texts), [("lang_pred", "string"), ("score", "double"), ("rejected", "boolean")])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from three of four folds; the fourth is marked ``held_out``."""
    documents = read_table(spark, folder, "documents")
    found = detect_languages(documents, documents.filter(fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
