import random

import numpy as np

from larder.llm.components import connected_components
from larder.llm.near_copies import estimate_similarity, group_near_copies, linked_members, registers
from larder.llm.words import seeds


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def brute_force(rows, percent):
    sets = {i: shingles(t) for i, t, _ in rows}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets
             if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_groups_equal_brute_force(documents, prose):
    rows = [(0, None, "a"), (1, "", "a"), (2, " \t\n", None), (3, "one two", "a"), (4, "One  two", "b"), (5, "one two three", "b"),
            (6, prose(9000, 1), "a"), (7, prose(9000, 1).upper(), "a")]
    for group in range(6):
        words = prose(120, 10 + group).split()
        for copy in range(9):  # each copy differs from the last one, so far ends are linked only through others
            words[(copy * 13) % 120] = f"new{copy}"
            rows.append((100 * group + copy + 50, " ".join(words), "a"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(documents(rows), 85).collect()}
    assert got == brute_force(rows, 85)


def test_light_copies_among_many_heavy_ones_are_linked(documents, prose):
    rows = []
    for copy in range(402):  # a made-up article: 400 copies with 14 to 18 of its words changed, then two with 2 words changed
        words, changes = prose(300, 50).split(), random.Random(copy)
        for at in changes.sample(range(300), 2 if copy >= 400 else changes.randint(14, 18)):
            words[at] = f"new{copy}x{at}"
        rows.append((copy, " ".join(words), "a"))
    want = brute_force(rows, 85)
    assert want[401][1] == 400
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_copies(documents(rows), 85).collect()} == want


def test_empty_table_and_missing_ids(documents):
    assert group_near_copies(documents([])).collect() == []
    rows = group_near_copies(documents([(None, "a b c d e f", "s"), (1, "a b c d e f", "s"), (2, "a b c d e f", "s")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows) == [(0, None, True), (1, 1, True), (2, 1, False)]


def test_sketches_estimate_similarity():
    values = seeds(3000, salt=99)
    pairs = [(values[:2000], values[k : k + 2000]) for k in (0, 100, 500, 1000)]
    a, b = (np.stack([registers(p[k]) for p in pairs]) for k in (0, 1))
    size = np.full(4, 2000.0)
    exact = [len(np.intersect1d(*p)) / len(np.union1d(*p)) for p in pairs]
    assert np.abs(estimate_similarity(a, b, size, size) - exact).max() < 0.13


def test_links_across_blocks_leave_out_pairs_of_one_block():
    sets = [np.arange(10, dtype=np.uint64)] * 4
    assert len(linked_members(sets, np.array([0, 0, 0, 0]), 85)) == 3
    links = linked_members([*sets[:2], sets[0] + np.uint64(50), sets[0] + np.uint64(50)], np.array([0, 0, 1, 1]), 85)
    assert links == []


def test_long_paths_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}
