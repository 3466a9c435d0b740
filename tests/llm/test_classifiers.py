import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.languages import detect_languages
from larder.llm.passage_quality import score_quality
from larder.llm.recurrent import gradient, logits, new_network, sigmoid
from larder.llm.toxicity import score_toxicity

ODD = [(9001, None, "a"), (9002, "", "a"), (9003, " \n", "a"), (9004, "12 - !", "a")]


def scores(df):
    rows = df.collect()
    assert all(0 <= r.score <= 1 for r in rows)
    return {r.doc_id: r for r in rows}


def test_gradient_equals_differences():
    random = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in new_network(3, 2).items()}
    x, present, labels = random.standard_normal((3, 5, 4)), np.ones((5, 4)), np.array([0.0, 1, 1, 0])
    present[3:, 1] = 0

    def loss(weights):
        chance = sigmoid(logits(weights, lambda m: np.tensordot(m, x, (0, 0)), present))
        return -(labels * np.log(chance) + (1 - labels) * np.log(1 - chance)).mean()

    found = gradient(w, x, present, labels)
    for name in w:
        at, moved = (0,) * w[name].ndim, []
        for step in (0.01, -0.01):
            changed = {**w, name: w[name].copy()}
            changed[name][at] += step
            moved.append(loss(changed))
        assert (moved[0] - moved[1]) / 0.02 == pytest.approx(found[name][at], abs=1e-4)


def test_toxicity_of_held_out_texts(documents, prose):
    # "grumble" and "snarl" are made-up insults.
    insult = lambda i: f" {('grumble', 'snarl')[i % 2]} " if i % 3 == 0 else " "
    rows = [(i, prose(20 + i % 90, i) + insult(i) + prose(10, i + 5000), "a") for i in range(300)]
    docs = documents(rows + ODD)
    labelled = docs.filter("doc_id < 200").withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int"))
    got = scores(score_toxicity(docs, labelled))
    assert len(got) == 304
    assert sum((got[i].score >= 0.7) == (i % 3 == 0) for i in range(200, 300)) >= 95


def test_quality_of_held_out_texts(documents, prose):
    junk = lambda text: " ".join(f"{w.upper()}!!" for w in text.split())
    rows = [(i, junk(prose(70, i)) if i % 4 == 0 else prose(70, i), "a") for i in range(200)]
    docs = documents(rows + ODD)
    labelled = docs.filter("doc_id < 120").withColumn("quality", (F.col("doc_id") % 4 != 0).cast("int"))
    got = scores(score_quality(docs, labelled))
    assert all((got[i].score >= 0.3) == (i % 4 != 0) for i in range(120, 200))


def test_languages_of_held_out_texts(documents):
    # Made-up texts from common words of each language.
    words = {"en": "the and with that from this have they which there", "de": "der und mit dass von diese haben sie welche dort",
             "fr": "le et avec que depuis cette avoir ils laquelle là"}
    pick = lambda i: " ".join(np.random.default_rng(i).choice(words[list(words)[i % 3]].split(), 12))
    docs = documents([(i, pick(i), "a") for i in range(90)] + ODD + [(9005, "ÉTÉ", "a")])
    name = F.element_at(F.array(*map(F.lit, words)), (F.col("doc_id") % 3 + 1).cast("int"))
    got = scores(detect_languages(docs, docs.filter("doc_id < 45").withColumn("lang", name)))
    assert all(got[i].lang_pred == list(words)[i % 3] for i in range(45, 90))
    assert {got[i].lang_pred for i, _, _ in ODD} == {"und"}
    assert got[9005].lang_pred in words


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "some words", "a")])
    nothing = docs.filter("doc_id > 5").withColumns({"toxic": F.lit(1), "quality": F.lit(1), "lang": F.lit("en")})
    for score in (score_toxicity, score_quality, detect_languages):
        assert len(scores(score(docs, nothing))) == 1
