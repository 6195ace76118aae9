"""Runs by synchronising sets equal those found by trying every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from langpulse.llm import periodic_runs


def by_every_period(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            equal = i + period < len(words) and words[i] == words[i + period]
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_texts(rng, n):
    """Texts of few or many different words with repeated stretches inside and beside each other."""
    for _ in range(n):
        letters = "abcdefghijklmnopqrstuvwxyz"[:rng.choice([1, 2, 3, 26])]
        text = []
        for _ in range(rng.choice([0, 1, 3, 6])):
            block = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 17, 31, 40]))]
            if rng.random() < 0.3:  # a long period that holds a short one
                block = block[:2] * 12 + [rng.choice(letters)]
            text += block * rng.choice([1, 2, 4, 5, 9]) + block[:rng.randrange(len(block))]
        yield text


def test_runs_equal_brute_force():
    texts = list(periodic_texts(random.Random(11), 400))
    found = list(periodic_runs.text_runs([" ".join(t).encode() for t in texts]))
    for text, runs in zip(texts, found, strict=True):
        assert list(map(tuple, runs.tolist())) == by_every_period(text), text


@pytest.mark.parametrize("period,words", [(1, 20_000), (7, 9000), (8, 9000), (1000, 4000), (1000, 3999), (2500, 11_111)])
def test_long_runs(period, words):
    rng = random.Random(period)
    block = [str(rng.randrange(10**9)) for _ in range(period)]
    text = ["x", "y", *(block * (words // period + 1))[:words], "z"]
    runs = list(periodic_runs.text_runs([b"", " ".join(text).encode()]))[1].tolist()
    assert runs == ([[2, words, period]] if words >= 4 * period else [])


def test_selected_positions_depend_on_their_context():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 1 << 62, 200).astype(np.uint64)
    text = np.concatenate([passage, rng.integers(0, 1 << 62, 57).astype(np.uint64), passage])
    chosen = set(periodic_runs.selected_positions(text, 16, np.zeros(len(text), bool)).tolist())
    inside = [i for i in range(200 - 16)]
    assert {i for i in inside if i in chosen} == {i for i in inside if i + 257 in chosen}
    assert all(any(i + k in chosen for k in range(16)) for i in range(150))


def test_summaries_of_documents(spark, odd_docs, no_docs):
    made = spark.createDataFrame([(1, "go  a b\na b a b a b end"), (2, "no run"), (3, "A a A a A a")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.find_runs(made).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1][1:] == (1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("go a b end"))
    assert rows[2][1:] == rows[3][1:][:5] + (sha(""), sha("no run")) == (0, None, None, None, None, sha(""), sha("no run"))
    odd = periodic_runs.find_runs(odd_docs).collect()
    assert len(odd) == odd_docs.count() and sorted(r.n_runs for r in odd)[-1] == 1
    assert max((r.length or 0) for r in odd) == 4000
    assert periodic_runs.find_runs(no_docs).count() == 0


def test_collapsed_texts(spark, odd_docs):
    cut = lambda df: [r[0] for r in df.select(periodic_runs.collapse_column()).collect()]
    texts = spark.createDataFrame([("x  y",), ("1 1 1 1 1 1\n2",), (None,), ("",)], "text string")
    assert cut(texts) == ["x  y", "1 2", None, ""]
    assert "word" in cut(odd_docs)
