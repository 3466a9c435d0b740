import random

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, rank int, host string, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text, source) rows; the further columns clash with names that operators use."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, s, None, 7, "x", "y") for i, t, s in rows], DOCUMENT).repartition(3)

    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences of so many words from a fixed vocabulary."""
    vocabulary = [f"{a}{b}{c}" for a in "bdklmnprst" for b in "aeiou" for c in ("n", "rd", "st", "lo", "mi")]

    def write(n, seed):
        return " ".join(random.Random(seed).choices(vocabulary, k=n))

    return write
