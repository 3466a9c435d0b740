import collections
import random
import re

import numpy as np

from larder.llm import phrases
from larder.llm.phrases import collocations


def plain_collocations(rows, least, most):
    """The same result from counting every run of words in every piece."""
    counts, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and frequent[(p[0], *p[i:j])] == a}
    result = collections.defaultdict(list)
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            result[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, total[lang], -score) for lang, found in result.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1))


def test_equal_to_plain_counting(spark):
    rng = random.Random(3)
    vocabulary = ["new", "New", "york", "city", "the", "of", "a", "a", "é", "É", "#", "x\x00y", "😀"]
    ends = [" ", " ", " ", "\t ", ". ", ",", "\n", "\x0b", " - "]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice(ends) for _ in range(n))
    rows = [(text(rng.randint(0, 60)), rng.choice(["en", "fr", None, "und", ""])) for _ in range(200)]
    rows += [(None, "en"), ("", "xx"), (" \n. ", "xx"), ("once", "xx"), ("a a a a a a a", "en"), (text(20_000), "en"), ("one two three four five six " * 40, "fr")] * 2
    docs = spark.createDataFrame([(t, lang, 1, 2, "s") for t, lang in rows], "text string, lang string, n int, size int, phrase string").repartition(3)
    for least, most, slots in ((5, 2000, 1 << 23), (12, 7, 1 << 12)):
        assert sorted(map(tuple, collocations(docs, least, most, slots).collect())) == plain_collocations(rows, least, most)


def test_rare_words_do_not_fill_the_rough_count_of_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FEWEST_SLOTS", 1 << 12)
    words = "concat_ws(' ', transform(sequence(1, 500), i -> substr(md5(concat(id, '-', i)), 1, 7)))"
    for texts in (100, 1000):
        rare = spark.range(texts).selectExpr("'en' AS lang", f"{words} AS text", "7L AS lang_hash")
        assert np.unpackbits(phrases.frequent_slots(rare, 20, phrases.slots_for(rare))).mean() < 0.01


def test_large_counts_stay_exact(spark, monkeypatch):
    big = 10**15 + 7
    counts = [("en", "", 0, 9 * 10**15 + 1), ("en", "a", 1, big + 3), ("en", "b", 1, big + 5), ("en", "a b", 2, big)]
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, size int, n bigint"))
    assert [r.score for r in collocations(None).collect()] == [1000 * big * (9 * 10**15 + 1) // ((big + 3) * (big + 5))]


def test_no_documents(documents):
    assert collocations(documents([])).collect() == []
