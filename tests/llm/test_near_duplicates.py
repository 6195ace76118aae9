import random

import numpy as np
import pytest

from langpulse.llm import near_duplicates
from langpulse.operators.components import components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(docs):
    """Groups by comparing every two documents."""
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    docs = []
    for _ in range(12):  # families of edited copies, also of copies
        text = [rng.choice(words) for _ in range(rng.choice([3, 6, 40, 150]))]
        for _ in range(rng.choice([1, 4, 25])):
            docs.append((len(docs) * 3 + 1, " ".join(text)))
            text = list(text)
            for _ in range(rng.choice([0, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
    rng.shuffle(docs)
    want, sizes = smallest_reachable(docs)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.n_shingles for r in rows} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_links_of_a_block_keep_its_groups_together():
    rng = random.Random(5)
    sets = [np.unique([rng.randrange(12) for _ in range(rng.choice([1, 8, 30]))]) for _ in range(40)]
    similar = near_duplicates.similar_sets(sets, columns=5)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            common = len(set(a) & set(b))
            assert similar[i, j] == (100 * common >= 75 * (len(a) + len(b) - common))
    group = list(range(len(sets)))
    links = near_duplicates.spanning_links(similar)
    for a, b in links:
        assert similar[a, b] and group[a] != group[b]
        group = [group[a] if g == group[b] else g for g in group]
    assert all(group[i] == group[j] for i, j in zip(*np.nonzero(similar), strict=True))


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {r.doc_id: r.component_id for r in rows}
    assert group[5] == group[6] == 5 and group[0] == 0 and group[1] == 1 and group[None] is None
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert {r.doc_id for r in rows} == {None, 0, 1, 2, 3, 4, 5, 7, 8} and len(rows) == 9
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_rows_that_share_an_id_are_judged_each_for_itself(spark):
    copy, other = "a b c d e f g", "q r s t u v w"
    docs = spark.createDataFrame([(1, copy, 0), (2, copy, 0), (2, other, 0), (None, copy, 0), (3, other, 0)],
                                 "doc_id long, text string, row_key int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == [copy, other]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 999), (5, 5), (999, 1000)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 999: 999, 1000: 999}
