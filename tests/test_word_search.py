import math
import random

import pytest

from larder.operators.keyword_search import best_by_choices, keyword_search
from larder.operators.semantic import encode_texts
from larder.plans import search
from tests.oracle import assert_same, duck

PRODUCTS = "code string, product_name string, brands string, ingredients_text string"
REQUESTS = "request_id bigint, query_text string, n_results int"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_keyword_search_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(search.keyword_search_products(spark, folder), duck(folder, search.KEYWORD_SEARCH_PRODUCTS_SQL))


def test_a_misspelt_word_finds_what_the_right_one_finds(spark):
    products = spark.createDataFrame([("1", "Maple syrup", None, None), ("2", "Maple candy", "Syrups Ltd", "sugar"), ("3", "Oat bar", None, "maple"), ("4", "", None, None)], PRODUCTS)
    texts = ["maple syrup", "SYRUP, maple maple!", "mapple syrp", "maplee sirup", "ba", "oat zzz", "???", "", "xyz"]
    got = keyword_search(products, spark.createDataFrame([(i, t, 2) for i, t in enumerate(texts)], REQUESTS))
    found = {i: [(r.code, r.matched) for r in sorted(got.collect(), key=lambda r: r.rank) if r.request_id == i] for i in range(len(texts))}
    assert all(found[i] == [("1", 2), ("2", 1)] for i in range(4))
    assert [found[i] for i in range(4, 9)] == [[], [("3", 1)], [], [], []]


def test_searches_of_any_length_equal_plain_counting(spark):
    rng = random.Random(5)
    words = [f"w{chr(97 + i)}" for i in range(14)]
    some = lambda most: " ".join(rng.choices(words, range(1, 15), k=rng.randint(1, most)))
    products = [(f"{i:03}", some(9), some(3), None) for i in range(150)]
    requests = [(i, some(14), rng.randint(1, 12)) for i in range(60)]
    expected = set()
    for i, text, n in requests:
        counts = sorted((-len(set(text.split()) & set(f"{name} {brand}".split())), code) for code, name, brand, _ in products)
        expected |= {(i, rank, code, -matched) for rank, (matched, code) in enumerate(counts[:n], 1) if matched}
    got = keyword_search(spark.createDataFrame(products, PRODUCTS), spark.createDataFrame(requests, REQUESTS)).collect()
    assert {(r.request_id, r.rank, r.code, r.matched) for r in got} == expected and len(got) == len(expected)


def test_a_search_looks_at_no_more_than_its_best_products(spark):
    postings = spark.createDataFrame([(f"{i:03}", word) for i in range(200) for word in ("maple", "syrup")[: 1 + i % 2]], "code string, found string")
    searches = spark.createDataFrame([(["syrup", "maple"],)], "words array<string>")
    assert best_by_choices(searches, postings, 3).count() <= 3 * 3


def test_text_vectors_equal_plain_sums(spark):
    tokens = {"maple": (2.0, [1.0, 0.0, 0.5]), "sugar": (1.0, [0.0, 1.0, 0.0]), "érable": (1.5, [1.0, 0.1, 0.4])}
    encoder = spark.createDataFrame([(t, w, v) for t, (w, v) in tokens.items()], "token string, weight double, vector array<float>")
    texts = [("a", "Maple maple", "SUGAR zzz"), ("b", "erable", None), ("c", "zzz", ""), ("d", None, "sugars")]
    got = {r.id: r.vector for r in encode_texts(spark.createDataFrame(texts, "id string, name string, rest string"), "id", {"name": 1, "rest": 0.5}, encoder).collect()}

    def unit(*parts):  # share, token
        total = [sum(share * tokens[t][0] * tokens[t][1][i] for share, t in parts) for i in range(3)]
        return [x / math.hypot(*total) for x in total]

    assert got.keys() == {"a", "b", "d"}
    for key, expected in (("a", unit((1, "maple"), (0.5, "sugar"))), ("b", unit((1, "érable"))), ("d", unit((1, "sugar")))):
        assert got[key] == pytest.approx(expected, abs=1e-6)


def test_a_french_request_finds_the_english_product(spark, sf_small):
    rows = search.semantic_search_products(spark, sf_small).collect()
    asked = {r.request_id: r for r in spark.read.parquet(f"{sf_small}/search_requests.parquet").collect()}
    found = {i: [r.document for r in sorted(rows, key=lambda r: r.rank) if r.request_id == i] for i in asked}
    assert found[next(i for i, r in asked.items() if r.query_text == "ÉRABLE")][0].startswith("Maple syrup")
    assert all(len(found[i]) == (r.n_results if r.query_text else 0) for i, r in asked.items())
