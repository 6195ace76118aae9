"""Mixing, fingerprints, licenses, toxicity, language model, vectors and WARC records."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from langpulse.llm import (
    fingerprints,
    licenses,
    mixing,
    toxicity,
    vector_search,
    warc,
)


def test_mixture_holds_its_weights(spark):
    rows = [(i, "big" if i < 900 else f"small{i % 2}", "w " * (5 + i % 7)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    used = mixing.mix_sources(docs, max_passes=3.0).toPandas()
    assert set(used.doc_id) == set(range(1000))
    assert used.groupby("doc_id").size().max() == 3 and used["pass"].max() == 2
    share = used.groupby("source").n_tokens.sum() / used.n_tokens.sum()
    assert np.allclose(share, used.groupby("source").weight.first(), atol=0.01)
    early = used[used.place < 0.5]
    assert np.allclose(early.groupby("source").n_tokens.sum() / early.n_tokens.sum(), share, atol=0.02)


def test_tempering_meets_the_entropy_or_the_limit():
    tokens = [1000, 100, 10]
    power = mixing.tempering_power(tokens, entropy_share=0.9, max_passes=1e9)
    weights = np.array([t ** power for t in tokens])
    weights /= weights.sum()
    assert math.isclose(-(weights * np.log(weights)).sum(), 0.9 * math.log(3), rel_tol=1e-6)
    limited = mixing.tempering_power(tokens, entropy_share=0.99, max_passes=4)
    assert math.isclose(100 ** (1 - limited), 4, rel_tol=1e-6)


def test_mixture_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs).count() >= odd_docs.count()
    assert mixing.repeat_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_mixture_places_follow_the_blocks(spark, monkeypatch):
    """Within a source and pass, places are the running token counts over blocks and draws, in small ranges too."""
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 50)
    monkeypatch.setattr(mixing, "RANGE_BLOCKS", 3)
    rows = [(i, ["a", "b", None][i % 3 if i < 60 else 0], "w " * (i % 9)) for i in range(400)]
    used = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).toPandas()
    for _, source in used.fillna({"source": "none"}).sort_values("place").groupby("source"):
        quota = source.n_tokens.iloc[0] / source.place.iloc[1]  # the first one begins at 0
        before = source.n_tokens.cumsum() - source.n_tokens
        assert np.allclose(source.place * quota, before) and (np.diff(source["pass"]) >= 0).all()


def test_documents_repeat_in_the_order_of_the_mixture(spark):
    rows = [(i, "big" if i < 300 else "small", f"w{i} " * 9, i) for i in range(330)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, uses int")
    repeated = [r.doc_id for r in mixing.repeat_documents(docs).collect()]
    placed = [r.doc_id for r in mixing.mix_sources(docs).orderBy("place").collect()]
    assert sorted(repeated) == sorted(placed) and set(repeated) == set(range(330)) and len(repeated) > 330
    first = repeated[:len(repeated) // 2]  # copies lie apart, and each half holds both sources alike
    assert 0.4 < sum(i >= 300 for i in first) / sum(i >= 300 for i in repeated) < 0.6


def test_fingerprints_follow_edits_and_order(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:300] + [f"new{i}" for i in range(100)]),
             " ".join(words[200:] + words[:200]), " ".join(f"other{i}" for i in range(400)), "", None, "a " * 3000]
    pairs = spark.createDataFrame([(i, texts[0], t) for i, t in enumerate(texts)], "i int, a string, b string")
    sign = lambda c: fingerprints.signature(F.col(c))
    like = [r[0] for r in pairs.select(fingerprints.likeness(sign("a"), sign("b"))).collect()]
    assert like[0] == 1 and 0.4 < like[1] < 0.8 and like[2] < 0.9 and like[3:6] == [0, 0, 0]
    texts = {r.b: r[1] for r in pairs.select("b", fingerprints.fingerprint_text(sign("b"))).collect()}
    assert texts[None] == texts[""] == "" and len(set(texts.values())) == 6


@pytest.mark.parametrize("text,base,labels", [
    ("Licensed under the Apache License, Version 2.0.", "apache", "apache,apache-2.0"),
    ("GNU General Public License, version 3; MIT-License", "gpl,mit", "gpl,gpl-3.0,mit"),
    ("CC BY-NC-SA 4.0", "cc-by", "cc-by,cc-by-nc-sa-4.0"),
    ("GNU Lesser General Public License v2.1", "", "lgpl-2.1"),
    ("Released under Apache-2.0", "", "apache-2.0"), ("BSD-3-Clause", "", "bsd-3-clause"), ("MPL-2.0", "", "mpl-2.0"),
    ("released under MIT", "", "mit"), ("in the public\n  domain", "", "public-domain"),
    ("distributed under the GPL", "", "gpl"), ("LGPL", "", "lgpl"), ("published under the MPL", "", "mpl"),
    ("an Apache helicopter", "", ""), ("mit der Lizenz", "", ""), ("", "", ""), (None, "", ""),
])
def test_license_labels(spark, text, base, labels):
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.base_labels, row.labels) == (base, labels)
    assert (row.score > 0) == bool(labels)


def test_license_phrase_places(spark):
    text = "MIT license. x y (mit LICENSE) cc--by mit licenses"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (10, 3, 0, 6)


def test_every_license_keyword_is_part_of_its_words():
    import re

    assert len(licenses.rules()) > 200
    for label, keyword, words in licenses.rules():
        assert len(keyword) > 2, (label, words)
        re.compile(words)


def test_the_notice_pattern_passes_every_license_rule():
    import re

    pattern = re.compile(licenses.notice_pattern())
    for label, keyword, _ in licenses.rules():
        assert pattern.search(keyword.strip().upper().replace(" ", "\n * ")), (label, keyword)
    assert all(pattern.search(phrase) for phrase in licenses.PHRASES)


def test_toxicity_generalises_to_new_spellings():
    # Made-up harmless words stand for toxic ones.
    rng = np.random.default_rng(0)
    plain = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
    texts = [" ".join(rng.choice(plain, 60)) for _ in range(600)]
    toxic = np.arange(600) % 3 == 0
    texts = [f"{t} grumblefish" if y else t for t, y in zip(texts, toxic, strict=True)]
    model = toxicity.train(texts, toxic, bits=14)
    clean = " ".join(rng.choice(plain, 60))
    assert model.score(clean) < 0.3 < model.score(clean + " grumblefishes")
    assert 0 <= model.score("") <= 1 and 0 <= model.score(None) <= 1
    assert toxicity.train([], np.zeros(0)).score("x") == pytest.approx(0.5)


@pytest.mark.parametrize("seed", [7, 1, 2])
def test_toxicity_training_withstands_texts_of_one_word(seed):
    # Made-up harmless words stand for toxic ones; every twentieth text is one word with a label by chance.
    rng = np.random.default_rng(0)
    plain = [f"w{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
    toxic = np.arange(600) % 3 == 0
    texts = [" ".join(rng.choice(plain, 60)) + " grumblefish" * int(y) for y in toxic]
    for i in range(0, 600, 20):
        texts[i], toxic[i] = plain[i % 64], i % 4 < 2
    for i in range(1, 600, 20):
        texts[i], toxic[i] = "grumblefish", i % 4 < 2
    model = toxicity.train(texts, toxic, bits=14, seed=seed)
    clean = [" ".join(rng.choice(plain, 60)) for _ in range(50)]
    assert all(model.score(text) < 0.3 < model.score(f"{text} grumblefish") for text in clean)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 4]) for i in range(400)]
    vectors += [(1000, None), (1001, [float("nan")] * 6), (1002, [None] * 6), (None, [1.0] * 6), (1, vectors[1][1])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    rows = vector_search.top_inner_products(table, table.where("vec_id % 50 = 0")).collect()
    usable = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors[:400]}
    for q in range(0, 400, 50):
        want = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert vector_search.top_inner_products(table.where("false"), table.where("false")).count() == 0


def test_tree_finds_all_with_small_leaves():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-100, 100, (300, 4))
    tree = vector_search.KDTree(np.arange(300), vectors, leaf_size=4)
    found = list(tree.search(np.array([-1]), vectors[:1], np.array([-(1 << 62)]), 7))
    want = sorted((-int(v @ vectors[0]), i) for i, v in enumerate(vectors))[:7]
    assert [(-score, i) for _, i, score in found] == want


def test_warc_payloads_keep_their_bytes(spark):
    page = "<html><title>é</title><p>café".encode("latin-1")
    rows = [("1", "u", "d", "Content-Type: text/html; charset=ISO-8859-1", page, None),
            ("2", "u", "d", None, page, "sha1:STATED"), ("3", "u", "d", "charset=no-such-set", b"<p>plain", None)]
    records = warc.derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, http_headers string, payload binary, payload_digest string"))
    latin, stated, plain = sorted((r for r in records.collect() if r.record_type == "conversion"), key=lambda r: r.refers_to)
    assert latin.content == "é\ncafé" and latin.source_digest == warc.digest(page)
    assert "caf\ufffd" in stated.content and stated.source_digest == "sha1:STATED" and plain.content == "plain"


@pytest.mark.parametrize("piece", ["<svg>", "<script ", "<a ", "<title>", "<!--", "<p", "<html ", "<a href", " ", "<"])
def test_broken_pages_take_linear_time(piece):
    page = piece * 60_000
    start = time.process_time()
    for whole in (page, page + ">"):
        warc.page_text(whole)
        warc.page_fields(whole)
    assert time.process_time() - start < 3  # a quadratic search takes minutes


def test_warc_records_refer_to_their_response(spark):
    page = "<html lang=en><head><title>A &amp; b</title></head><body><p>One<br>two</p><script>x</script>" \
           "<a href='/c'>c</a></body></html>"
    rows = [("<urn:uuid:1>", "http://a.example/", "2016-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\n", page),
            (None, None, None, None, None)]
    responses = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in warc.RESPONSE_COLUMNS))
    text, meta, *empty = warc.derive_records(responses.coalesce(1)).collect()
    assert text.content == "One\ntwo\nc" and text.record_type == "conversion"
    assert text.refers_to == meta.refers_to == meta.headers["WARC-Refers-To"] == "<urn:uuid:1>"
    assert "title: A & b\r\n" in meta.content and "outlink: /c\r\n" in meta.content
    assert text.source_headers == rows[0][3] and text.source_digest == warc.digest(page.encode())
    assert text.block_digest == warc.digest(text.content.encode())
    assert [r.content_length for r in empty][0] == 0 and "WARC-Refers-To" not in empty[0].headers
    assert warc.derive_records(responses.where("false")).count() == 0
