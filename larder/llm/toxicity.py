"""Score texts for toxicity with a small recurrent network over overlapping windows of words.

Each word enters with evidence from the word and from its characters (see ``evidence``). A bidirectional gated
recurrent network reads every window, attention pools its states, and a text scores as its most toxic window does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.evidence import INPUTS, learn, word_features
from larder.llm.recurrent import fit, gradient, logits, new_network, sigmoid
from larder.llm.samples import fit_in_task, fold, labelled_sample, score_documents
from larder.llm.words import split_words, text_slices
from larder.sources.files import read_table

WINDOW = 64
STEP = 52
HIDDEN = 6
SAMPLE_DOCUMENTS = 3000
TOXIC = 0.7
ROUNDS, STEPS = 2, 80


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions (WINDOW, windows), whether a word is there, and each window's text. An empty text has one."""
    counts = np.diff(first)
    each = np.maximum(1, -(-(counts - (WINDOW - STEP)) // STEP))
    text = np.repeat(np.arange(len(counts)), each)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    place = turn * STEP + np.arange(WINDOW)[:, None]
    present = place < counts[text]
    return np.where(present, first[text] + place, 0), present.astype(np.float32), text


class ToxicityModel:
    """A network fitted to labelled texts: in turn, pick each text's most toxic window and learn from those."""

    def __init__(self, texts: pa.Array, labels: list[int]):
        wanted = np.array(labels, np.float32)
        self.evidence, slices, inputs = learn(texts, wanted)
        self.network = new_network(INPUTS, HIDDEN)
        if not len(wanted):
            return
        first = np.concatenate([[0], np.cumsum([len(x) for x in inputs])])
        rows = np.concatenate([*inputs, np.zeros((1, INPUTS), np.float32)]).T
        place, present, text = windows(first)
        strength = (rows.max(axis=0)[place] * present).max(axis=0)
        for _ in range(ROUNDS):
            order = np.lexsort((-strength, text))
            chosen = order[np.concatenate([[True], np.diff(text[order]) > 0])]
            x, there = rows[:, place[:, chosen]], present[:, chosen]
            fit(self.network, lambda w: gradient(w, x, there, wanted), STEPS)
            strength = self._windows(rows, place, present)

    def _windows(self, rows: np.ndarray, place: np.ndarray, present: np.ndarray) -> np.ndarray:
        """Logits of windows, 4096 at a time."""
        parts = []
        for at in range(0, place.shape[1], 4096):
            words, part = np.unique(place[:, at : at + 4096], return_inverse=True)
            parts.append(logits(self.network, lambda weight: (weight.T @ rows[:, words])[:, part], present[:, at : at + 4096]))
        return np.concatenate(parts)

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Each text's greatest window score, 0 to 1."""
        words = split_words(texts)
        rows = np.concatenate([self.evidence.inputs(word_features(words)), np.zeros((1, INPUTS), np.float32)]).T
        place, present, text = windows(words.first)
        found = np.full(len(texts), -np.inf)
        np.maximum.at(found, text, self._windows(rows, place, present))
        return [pa.array(sigmoid(found))]


def score_toxicity(documents: DataFrame, learn_from: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Each document's doc_id and toxicity score, 0 to 1.

    ``documents`` has ``doc_id`` and ``text``. ``learn_from`` also has ``toxic`` (0, 1 or null), and at most ``sample``
    of its labelled rows are read to fit the network. Null, empty and blank texts get the score of a window without
    words. Every text is scored whole.
    """
    model = documents.sparkSession.sparkContext.broadcast(ToxicityModel(*labelled_sample(learn_from, "toxic", sample)))
    return score_documents(documents, lambda texts: model.value.score(texts), [("score", "double")])


def without_toxic(documents: DataFrame, learn_from: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The rows of ``documents`` that score below ``TOXIC``, with all columns, in one pass and without a shuffle.

    Every row is judged by its own text, so a missing or repeated doc_id does not matter.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_in_task(learn_from, "toxic", sample, ToxicityModel))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                clean = pc.less(model.value.score(texts)[0], TOXIC)
                yield batch.slice(at, len(texts)).filter(clean)

    return documents.mapInArrow(keep, documents.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from two of three folds; the third is marked ``held_out``."""
    documents = read_table(spark, folder, "documents")
    labelled = documents.select("doc_id", "text").join(read_table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    scored = score_toxicity(documents, labelled.filter(fold(3) != 1))
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
