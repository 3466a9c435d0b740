"""How strongly words and their beginnings and endings point to a label, learned from labelled texts.

Each hashed feature has a log-odds value: how much more often it occurs in texts of label 1 than of label 0, drawn
towards zero while it is rare. The values are the inputs of the text classifiers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from larder.llm.words import Words, mix, seeds, split_words, text_slices

TABLE_BITS = 19
AFFIXES = (3, 5, 7, 9)
DOUBT = 2.0
FOLDS = 4
INPUTS = 4


def word_features(words: Words) -> np.ndarray:
    """Table positions of the features of each word, a column: the word itself, its beginnings, then its endings; -1: too short."""
    sums, inverse = words.prefix_sums()
    codes = [words.hashes()]
    size = words.end - words.start
    for salt, k in zip(seeds(2 * len(AFFIXES), salt=40), [*AFFIXES, *(-k for k in AFFIXES)]):
        from_ = words.start if k > 0 else np.maximum(words.end + k, words.start)
        to = np.minimum(words.start + k, words.end) if k > 0 else words.end
        codes.append(mix((sums[to] - sums[from_]) * inverse[from_] + salt))
    features = np.stack([(code >> np.uint64(64 - TABLE_BITS)).astype(np.int32) for code in codes])
    features[1:][size < np.array([*AFFIXES, *AFFIXES])[:, None]] = -1
    return features


class Evidence:
    """A table of log-odds, learned from each text's distinct features."""

    def __init__(self, features: list[np.ndarray], labels: np.ndarray):
        counts = np.zeros((2, (1 << TABLE_BITS) + 1), np.float32)
        for found, label in zip(features, labels):
            counts[int(label), np.unique(found)] += 1
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        odds = np.log(counts[1] + DOUBT * share) - np.log(counts[0] + DOUBT * (1 - share)) - np.log(share / (1 - share))
        odds[-1] = 0
        self.odds = odds.astype(np.float32)

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Per word: the value of the word, the strongest beginning and ending, and the mean of all."""
        odds, n = self.odds[features], len(AFFIXES)
        return np.stack([odds[0], odds[1 : n + 1].max(axis=0), odds[n + 1 :].max(axis=0), odds.mean(axis=0)], axis=1)


def learn(texts: pa.Array, labels: np.ndarray) -> tuple[Evidence, list[Words], list[np.ndarray]]:
    """Evidence from all texts, their words by slice, and inputs for every text from evidence of the other texts.

    A text's own label must not shape its inputs, or a classifier would trust rare words too much.
    """
    slices = [split_words(part) for _, part in text_slices(texts)]
    features = [f for w in slices for f in np.split(word_features(w), w.first[1:-1], axis=1)]
    inputs: list[np.ndarray] = [np.zeros((0, INPUTS), np.float32)] * len(features)
    for fold in range(FOLDS):
        others = [i for i in range(len(features)) if i % FOLDS != fold]
        partial = Evidence([features[i] for i in others], labels[others])
        for i in range(fold, len(features), FOLDS):
            inputs[i] = partial.inputs(features[i])
    return Evidence(features, labels), slices, inputs
