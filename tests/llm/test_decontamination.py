import random

from larder.llm.decontamination import leaked_passages, without_leaks


def test_leaks_are_found_whole_and_with_substituted_words(spark, documents, prose):
    passage, short = prose(40, 1), prose(16, 2)
    changed = passage.split()
    changed[7], changed[20], changed[33] = "other", "words", "here"
    rows = [(1, f"{prose(60, 3)} {passage.upper()} {prose(9, 4)}", "a"), (2, f"{prose(5, 5)}\n{' '.join(changed)}", "a"),
            (3, prose(20_000, 6), "a"), (4, " ".join(passage.split()[:10]), "a"), (5, None, "a"), (6, "", "a"), (7, short, None)]
    benchmark = spark.createDataFrame([(10, passage), (11, short), (12, None), (13, "")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in leaked_passages(documents(rows), benchmark).collect()}
    assert got == {(1, 10): (60, 40, 40), (2, 10): (5, 40, 37), (7, 11): (0, 16, 16)}


def test_short_passages_are_found_whole(spark, documents):
    rows = [(1, "x The Capital of France is y", "a"), (2, "the capital of spain is", "a"), (3, "is", "a"), (4, "capital of france", "a"), (None, "of France is", "a")]
    benchmark = spark.createDataFrame([(1, "the capital of France is"), (2, "of france is")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_passages(documents(rows), benchmark).collect()} == {(1, 1), (1, 2), (None, 2)}
    assert sorted(r.doc_id for r in without_leaks(documents(rows), benchmark).collect()) == [2, 3, 4]


def test_leaks_equal_a_comparison_at_every_place(spark, documents, prose):
    passages = {i: prose(n, 300 + i).split() for i, n in enumerate((9, 12, 20, 40, 60))}
    rng, rows = random.Random(4), []
    for doc in range(150):
        copied = list(passages[doc % 5])
        for k in rng.sample(range(len(copied)), rng.choice((0, 0, 1, 2))):
            copied[k] = "other"
        rows.append((doc, " ".join([prose(7, doc), *copied[: rng.choice((5, len(copied), len(copied)))], prose(7, -doc)]), "a"))
    expected = set()
    for doc, text, _ in rows:
        words = text.split()
        for item, passage in passages.items():
            for shift in range(1 - len(passage), len(words)):
                best = total = equal = most = 0
                for k, word in enumerate(passage):
                    same = 0 <= shift + k < len(words) and words[shift + k] == word
                    total, equal = (total + 1, equal + 1) if same else (total - 2, equal)
                    if total < 0:
                        total = equal = 0
                    if total > best:
                        best, most = total, equal
                if most >= min(15, 0.8 * len(passage)):
                    expected.add((doc, item))
    benchmark = spark.createDataFrame([(i, " ".join(p)) for i, p in passages.items()], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in leaked_passages(documents(rows), benchmark).collect()}
    # Two substitutions in a passage of a dozen words may leave no seed whole.
    assert got <= expected and all(len(passages[item]) < 20 for _, item in expected - got) and len(got) >= 0.95 * len(expected)


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert leaked_passages(documents([(1, "some text", "a")]), benchmark).collect() == []
    assert leaked_passages(documents([]), spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")).collect() == []
