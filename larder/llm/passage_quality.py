"""Score texts for quality by attention over their passages.

A text is cut into passages of words, each described by counts (letters, signs, repeats) and by evidence from its words
(see ``evidence``). An encoder reads every passage, gated attention weighs them, and the weighted sum is scored. The
network learns from labels of whole texts alone, so attention finds the passages that matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.evidence import INPUTS, learn, word_features
from larder.llm.recurrent import Weights, fit, sigmoid
from larder.llm.samples import fold, labelled_sample, score_documents
from larder.llm.words import Words, mix, split_words
from larder.sources.files import read_table

PASSAGE_WORDS = 50
HIDDEN = 12
SAMPLE_DOCUMENTS = 4000
GOOD = 0.3
STEPS = 400

_UPPER, _DIGIT, _SIGN = (np.isin(np.arange(256), list(chars)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"))


def passages(words: Words, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What describes each passage (features, passages), and each text's first passage. An empty text has one."""
    counts = words.counts
    each = np.maximum(1, -(-counts // PASSAGE_WORDS))
    text = np.repeat(np.arange(len(counts)), each)
    bound = np.concatenate([[0], np.cumsum(each)])
    from_ = words.first[text] + (np.arange(len(text)) - bound[text]) * PASSAGE_WORDS
    to = np.minimum(from_ + PASSAGE_WORDS, words.first[text + 1])
    n = np.maximum(to - from_, 1)
    total = lambda values: (lambda sums: sums[to] - sums[from_])(np.concatenate([[0], np.cumsum(values, dtype=np.float64)]))
    size = words.end - words.start
    letters = np.maximum(total(size), 1)

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[words.data], dtype=np.int64)])
        return total(sums[words.end] - sums[words.start]) / letters

    hashes = words.hashes()
    owner = np.repeat(np.arange(len(text)), to - from_)
    order = np.argsort(mix(hashes + owner.astype(np.uint64)), kind="stable")
    twin = np.zeros(len(hashes), bool)
    twin[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    found = [share(_UPPER), share(_DIGIT), share(_SIGN), letters / n / 10, total(twin) / n, total(same) / n, n / PASSAGE_WORDS]
    return np.stack([*found, *(total(column) / n for column in evidence.T)]).astype(np.float32), bound


def _forward(w: Weights, x: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, ...]:
    """Encodings, both attention branches, attention weights, weighted sums and logits."""
    text, first = np.repeat(np.arange(len(bound) - 1), np.diff(bound)), bound[:-1]
    code = np.tanh(w["encode"] @ x + w["shift"][:, None])
    content, gate = np.tanh(w["content"] @ code), sigmoid(w["gate"] @ code)
    scores = w["query"] @ (content * gate)
    attention = np.exp(scores - np.maximum.reduceat(scores, first)[text])
    attention /= np.add.reduceat(attention, first)[text]
    pooled = np.add.reduceat(attention * code, first, axis=1)
    return text, code, content, gate, attention, pooled, w["out"] @ pooled + w["bias"]


def _gradient(w: Weights, x: np.ndarray, bound: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradient of the mean log loss over texts."""
    text, code, content, gate, attention, pooled, logit = _forward(w, x, bound)
    error = (sigmoid(logit) - labels) / len(labels)
    to_pooled = (w["out"][:, None] * error)[:, text]
    to_score = attention * ((code - pooled[:, text]) * to_pooled).sum(axis=0)
    to_content = w["query"][:, None] * to_score * gate * (1 - content**2)
    to_gate = w["query"][:, None] * to_score * content * gate * (1 - gate)
    to_code = (attention * to_pooled + w["content"].T @ to_content + w["gate"].T @ to_gate) * (1 - code**2)
    return {"out": pooled @ error, "bias": error.sum(keepdims=True), "query": (content * gate) @ to_score,
            "content": to_content @ code.T, "gate": to_gate @ code.T, "encode": to_code @ x.T, "shift": to_code.sum(axis=1)}


class QualityModel:
    """A network over passages, fitted to labelled texts."""

    def __init__(self, texts: pa.Array, labels: list[int]):
        wanted, random = np.array(labels, np.float32), np.random.default_rng(7)
        self.evidence, slices, inputs = learn(texts, wanted)
        parts, at = [], 0
        for words in slices:
            parts.append(passages(words, np.concatenate(inputs[at : at + len(words.counts)])))
            at += len(words.counts)
        x = np.concatenate([p for p, _ in parts] or [np.zeros((7 + INPUTS, 1), np.float32)], axis=1)
        self.centre, self.spread = x.mean(axis=1, keepdims=True), x.std(axis=1, keepdims=True) + 1e-3
        shapes = {"encode": (HIDDEN, len(x)), "shift": (HIDDEN,), "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
                  "query": (HIDDEN,), "out": (HIDDEN,), "bias": (1,)}
        self.network = {k: (0.3 * random.standard_normal(shape)).astype(np.float32) for k, shape in shapes.items()}
        if len(wanted):
            bound = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))])
            scaled = self._scaled(x)
            fit(self.network, lambda w: _gradient(w, scaled, bound, wanted), STEPS, rate=0.01)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread, -6, 6)

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Each text's chance of label 1."""
        words = split_words(texts)
        x, bound = passages(words, self.evidence.inputs(word_features(words)))
        return [pa.array(sigmoid(_forward(self.network, self._scaled(x), bound)[-1]).astype(np.float64))]


def score_quality(documents: DataFrame, learn_from: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Each document's doc_id and quality score, 0 to 1.

    ``documents`` has ``doc_id`` and ``text``. ``learn_from`` also has ``quality`` (0, 1 or null), and at most
    ``sample`` of its labelled rows are read to fit the network. Null, empty and blank texts get the score of a passage
    without words. Every text is scored whole.
    """
    model = documents.sparkSession.sparkContext.broadcast(QualityModel(*labelled_sample(learn_from, "quality", sample)))
    return score_documents(documents, lambda texts: model.value.score(texts), [("score", "double")])


def passage_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from four of five folds; the fifth is marked ``held_out``."""
    documents = read_table(spark, folder, "documents")
    labelled = documents.select("doc_id", "text").join(read_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    scored = score_quality(documents, labelled.filter(fold(5) != 0))
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
