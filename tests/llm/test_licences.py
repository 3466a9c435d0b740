import random
import re

from larder.llm.licences import TEMPLATES, Automaton, document_licences, find_licences

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def plain_places(text):
    """Where phrases stand, by comparing every run of words."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [(label, i) for i in range(len(words)) for label, phrase in PHRASES.items()
                        if words[i:i + len(phrase.split())] == phrase.split()]


def test_phrases_equal_plain_search(spark, documents, tmp_path):
    rng = random.Random(1)
    parts = ["Under the MIT License.", "under the", "MIT license", "Apache License,\x00Version 2", "apache license version 2.0", "CC BY-NC",
             "cc by", "nc", "é", "under", "İ under the mit license", "x" * 50, "cc\tby\nnc", "version 2é"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(300)] + [None, "", " \n", "cc by nc " * 50_000]
    documents([(i, t, None) for i, t in enumerate(texts)] + [(3, texts[3], None), (None, "cc by nc", None)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_licences(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        n, places = plain_places("cc by nc" if row.doc_id is None else texts[row.doc_id])
        starts = [i for _, i in places]
        assert tuple(row)[1:6] == (n, len(places), min(starts, default=None), max(starts, default=None),
                                   ",".join(sorted({label for label, _ in places})))
        assert {x for x, _ in places} <= set(row.labels.split(",")) and (row.score > 0) == bool(row.labels)


def labels(text, **kw):
    return [place[0] for place in Automaton([], kw.get("templates", TEMPLATES)).places(text.lower().replace(",", "").encode().split())]


def test_templates_take_optional_and_replaceable_regions_only():
    templates = [("a", "one [two [three]] four <2> five"), ("b", "one six")]
    for text in ("one four five", "one two four x five", "one two three four x five five", "one two three four x y five"):
        assert labels("z " + text, templates=templates) == ["a"], text
    for text in ("one three four five", "one four x y z five", "one two four", "four five", "one two three six"):
        assert labels(text, templates=templates) == [], text
    assert labels("one one six", templates=templates) == ["b"]


def test_notices_give_the_label_of_their_licence():
    assert labels("licensed under the GNU General Public License, version 3") == ["gpl-3"]
    assert labels("GNU Lesser General Public License as published by the Free Software Foundation, either version 2 1") == ["lgpl-2.1"]
    bsd = dict(TEMPLATES)["bsd-3"].replace("<12>", "the made up company").replace("[", "").replace("]", "")
    assert labels(bsd) == ["bsd-3"] and labels(bsd.replace("endorse", "praise")) == ["bsd-2"]
    assert labels("the general public licence of a company") == []


def test_no_documents(documents):
    assert find_licences(documents([])).collect() == []
