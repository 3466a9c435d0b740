import collections
import re

from larder.llm.mixing import mix_sources, share_out
from larder.llm.quality_rules import judge_documents
from larder.llm.url_filters import RULES, judge_urls


def test_urls(spark):
    pages = [("https://a.Example.ORG/es/x?q#f", "block"), ("http://example.org/en/12", "block"), ("http://example.org/en/2", "allow"),
             ("http://b.com/de/", "block"), ("http://com/fr/", "allow"), ("http://badexample.org/es/", "allow"),
             ("http://b.net/de/", "deny"), ("http://b.com", "deny"), ("no url", "deny"), ("", "deny"), (None, "deny")]
    df = spark.createDataFrame([(i, u, "x", "y") for i, (u, _) in enumerate(pages)], "page_id int, url string, rule string, host string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r.page_id: r for r in judge_urls(df.union(df.limit(1)), rules, otherwise="deny").collect()}
    assert [got[i].verdict for i in range(len(pages))] == [verdict for _, verdict in pages]
    assert tuple(got[0])[1:4] == ("a.example.org", "/es/x", "example.org/es/")
    assert tuple(got[10])[1:4] == ("", "", None)
    assert judge_urls(df, rules.limit(0)).filter("rule IS NULL AND verdict = 'allow'").count() == len(pages)


def test_mix_meets_targets_and_repeats_itself(documents, prose):
    rows = [(i, prose(5 + i % 40, i), "abc"[min(i % 7, 2)]) for i in range(700)] + [(900, None, None), (901, "", None), (902, "x y", None)]
    got = mix_sources(documents(rows)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(documents(rows[::-1])).collect()))
    source, taken = {i: s for i, _, s in rows}, collections.Counter()
    for r in got:
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size
    for r in got:
        assert abs(taken[source[r.doc_id]] - r.target) <= 80
    assert mix_sources(documents([])).collect() == []


def test_shares_stop_at_three_times_the_source(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 1000, 1), ("c", 100, 2)], "source string, source_size bigint, weight int")
    assert {r.source: r.target for r in share_out(sources).collect()} == {"a": 30.0, "b": 780.0, "c": 300.0}


def test_counts_equal_plain_ones(documents, prose):
    texts = ["a b c a b c a b", "x x x x x", "one two", "", None, " lead\n\nlead\nlead \n lead", "#a $b|c <d>\x0b&e *%",
             prose(3000, 1), prose(60, 2), "é ü é ü é ü " * 30, prose(70, 3) + "\n" + prose(70, 3)]
    got = {r.doc_id: r for r in judge_documents(documents([(i, t, None) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        windows, repeated = collections.Counter(zip(words, words[1:], words[2:])), set()
        for k in range(len(words) - 2):
            if windows[tuple(words[k : k + 3])] > 1:
                repeated |= {k, k + 1, k + 2}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(got[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
                                      len(lines) - len(set(lines)), len(repeated), failed), text
        assert got[i].kept == (not failed)


def test_documents_of_common_lines_are_rejected(documents, prose):
    notice = "\n".join(prose(30, k) for k in range(2))  # two lines that every text of the source has
    rows = [(i, f"{notice}\n{prose(80, 100 + i)}", "a") for i in range(30)] + [(99, f"{notice}\nonly this", "a"), (100, notice, "b")]
    kept = {r.doc_id: r.kept for r in judge_documents(documents(rows)).collect()}
    assert not kept[99] and all(kept[i] for i in (*range(30), 100))


def test_common_lines_do_not_depend_on_the_size_of_the_source(documents, prose):
    notice = prose(60, 1)
    rows = [(i, f"{notice}\n{prose(80, 100 + i)}", "a") for i in range(25)] + [(99, notice, "a")]
    rows += [(1000 + i, prose(5, 1000 + i), "a") for i in range(1500)]
    got = {r.doc_id: r for r in judge_documents(documents(rows)).collect()}
    assert got[99].common_words == 60 and not got[99].kept and got[0].kept


def test_common_lines_are_removed_and_the_rest_is_judged(documents, prose):
    notice = prose(50, 1)
    rows = [(i, f"{prose(40, 100 + i)}\n{notice}\n\n{prose(40, 200 + i)}", "a") for i in range(25)]
    rows += [(98, f"{notice}\n{'same old words ' * 16}{prose(3, 5)}\n{prose(30, 6)}", "a"), (99, f"{notice}\n{prose(10, 7)}", "a"), (100, None, "a")]
    got = {r.doc_id: r for r in judge_documents(documents(rows)).collect()}
    assert all(got[i].kept and got[i].text == f"{prose(40, 100 + i)}\n\n{prose(40, 200 + i)}" for i in range(25))
    assert (got[99].text, got[99].base_failed, got[99].kept) == (prose(10, 7), False, False)
    assert (got[98].base_failed, got[98].kept, got[100].text) == (False, False, None)
