"""Resampling equals a plain count of every n-gram."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from langpulse.llm import importance_sampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def by_hand(docs, target, buckets, longest, least, percent, seed):
    bucket = lambda gram: crc32(gram.encode()) % buckets
    count = lambda texts: Counter(bucket(g) for t in texts for g in grams(t, longest)[1])
    source, wanted = count(t for _, t in docs), count(target)
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + buckets)
                                          / ((source[b] + 1) * (wanted.total() + buckets)))) for b in range(buckets)}
    rows = {}
    for i, text in docs:
        words, found = grams(text, longest)
        weight = sum(gain[bucket(g)] for g in found)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words]
    able = sorted((i for i in rows if rows[i][4] >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks_equal_a_plain_count(spark, longest):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice(["Ab", "c", "é", "x1", "日本"]) + rng.choice([" ", ", ", "\n", "-", "_"])
                             for _ in range(n))
    docs = [(i * 7 % 501, text(rng.choice([0, 1, 5, 30]))) for i in range(500)] + [(900, None)]
    target = [text(12) + " rare" for _ in range(9)] + [None]
    rows = importance_sampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(t,) for t in target], "text string"),
        buckets=97, longest=longest, least_words=4, percent=30).collect()
    assert {r.doc_id: tuple(r[1:]) for r in rows} == by_hand(docs, target, 97, longest, 4, 30, importance_sampling.SEED)
    assert len(rows) == len(docs)


def test_documents_like_the_target_are_drawn(spark):
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "repeat(CASE WHEN id % 10 = 0 THEN 'red green ' ELSE 'black white ' END, 20) AS text")
    rows = importance_sampling.resample(docs, docs.where("doc_id % 10 = 0")).where("rank IS NOT NULL").collect()
    assert {r.doc_id for r in rows} == set(range(0, 200, 10)) and sorted(r["rank"] for r in rows) == list(range(1, 21))


def test_odd_rows(spark, odd_docs, no_docs):
    rows = importance_sampling.resample(odd_docs, odd_docs, least_words=1, percent=100).collect()
    assert len(rows) == odd_docs.count()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert all((r["rank"] is None) == (r.doc_id is None or not grams(texts[r.doc_id], 1)[0]) for r in rows)
    assert [r.weight for r in rows if r.doc_id == 0] == [0]
    assert importance_sampling.resample(no_docs, no_docs).count() == 0
    assert importance_sampling.resample(odd_docs, no_docs).count() == odd_docs.count()
