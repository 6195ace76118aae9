import os

import numpy as np
import pytest

from langpulse.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("text", ["it's  a\n\n test  ", "日本 語 x1 2y", "a" * 300, " \t\n  b", "é́  z 's't"])
@pytest.mark.parametrize("part", [1, 3, 7])
def test_parts_encode_like_the_whole(text, part):
    encoding = bpe.load_encoding(RANKS)
    ids = bpe.encode(encoding, text, part_chars=part)
    assert ids.tolist() == encoding.encode_ordinary(text)
    assert encoding.decode_bytes(ids.tolist()) == text.encode()


def test_digests_of_odd_rows(odd_docs, no_docs):
    import hashlib

    rows = bpe.token_digests(odd_docs, RANKS).collect()
    texts = odd_docs.collect()
    assert len(rows) == len(texts)
    for row, doc in zip(rows, texts, strict=True):
        assert row.decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()
    assert rows[0].n_tokens == 0
    assert bpe.token_digests(no_docs, RANKS).count() == 0
    ids = bpe.encode_documents(odd_docs, RANKS).collect()[4].token_ids
    assert np.array(ids).tolist() == bpe.load_encoding(RANKS).encode_ordinary("one two three four")
