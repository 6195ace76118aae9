"""Byte-level BPE: text to token ids and back to bytes, with the tiktoken library.

A rank file lists one base64 token and its rank a line.  Long texts are cut
before whitespace that follows a non-space character: no match of the split
pattern crosses such a place, so the ids are those of the uncut text while the
library only ever holds a part of it.

A NULL text counts as empty and an empty text has no tokens.  Repeated rows
are encoded each for themselves; columns other than the two named are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.llm.shared import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 200_000

_WORD_END = re.compile(r"(?<=[^\s])[ \n]")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str):
    """The encoding of a rank file, loaded once per Python worker."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens={})


def text_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``part_chars`` that encode independently."""
    start = 0
    while len(text) - start > part_chars:
        cut = _WORD_END.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding, text: str, part_chars: int = PART_CHARS) -> np.ndarray:
    """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
    if len(text) <= part_chars:
        return np.array(encoding.encode_ordinary(text), dtype="<u4")
    return np.concatenate([np.array(encoding.encode_ordinary(part), dtype="<u4")
                           for part in text_parts(text, part_chars)])


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col``, ``token_ids`` (array of int) of every document."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode_batches(batches):
        encoding = load_encoding(rank_file)
        for rows in (rows for batch in batches for rows in slices(batch)):
            found = [encode(encoding, t or "").astype("int32") for t in rows.column("text").to_pylist()]
            edges = np.cumsum([0, *map(len, found)]).astype("int32")
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.ListArray.from_arrays(edges, np.concatenate(found))], [id_col, "token_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode_batches, f"`{id_col}` {id_type}, token_ids array<int>")


def token_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of each document's ids and of the bytes they decode to.

    ``n_tokens``; ``ids_sha256`` over the ids as little-endian unsigned 32-bit
    integers; ``decoded_sha256`` over the decoded bytes, which equals the
    digest of the text's UTF-8 form when the round trip is exact.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def digest_batches(batches):
        encoding = load_encoding(rank_file)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encode(encoding, text or "")
                decoded = hashlib.sha256()
                for start in range(0, len(ids), PART_CHARS):
                    decoded.update(encoding.decode_bytes(ids[start:start + PART_CHARS].tolist()))
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded.hexdigest()))
            yield pd.concat([batch[["id"]].rename(columns={"id": id_col}),
                             pd.DataFrame(rows, index=batch.index,
                                          columns=["n_tokens", "ids_sha256", "decoded_sha256"])], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(digest_batches, f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, "
                                            "decoded_sha256 string")
