"""Stretches of words that repeat with a period, found with string synchronising sets.

A run is a stretch of words with smallest period p (words p apart are equal)
that is at least four periods and six words long and can't be extended.  Broken
generators and scraped templates leave such stretches in texts.

Short periods, up to seven words, are found by comparing the text with itself
that many words on.  Longer ones are found scale by scale, with t = 8, 16, 32...

1. Every position gets a hash of the t words from there on.  A position is
   selected if the smallest hash among it and its t followers is its own or
   that of the last of them.  The choice depends on the next 2t words alone, so
   equal passages are selected at equal places.
2. Positions whose t words have a period of at most t/4 get no hash: the choice
   would not thin them out.  Such passages lie in runs that the smaller
   scales have already found.
3. A selected position and the next one with the same 2t words propose their
   distance as a period.  Every run with a period from t to 2t - 1 holds such a
   pair.  Proposals are joined and extended word by word to their full length.

Texts are worked on in batches of about a megabyte; a longer text is a batch of
its own.  Words are runs of characters other than ASCII white space, compared
by 64-bit hashes.  NULL and empty texts have no words and no runs.  Repeated
rows are searched each for themselves; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.llm.word_hashing import CHUNK_BYTES, hash_words, mix

PERIODS = 4  # that a run holds at least
RUN_WORDS = 6
FIRST_SCALE = 8

_NO_HASH = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def true_ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of true values."""
    steps = np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def windows_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of every ``size`` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def selected_positions(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Places that a synchronising set of this scale selects; ``periodic`` ones get no hash."""
    own = np.where(periodic, _NO_HASH, hashes)
    smallest = windows_min(own, scale + 1)
    own, last = own[:len(smallest)], own[scale:]
    return np.flatnonzero((smallest != _NO_HASH) & ((own == smallest) | (last == smallest)))


def extend(words: np.ndarray, places: np.ndarray, period: np.ndarray, step: int, block: int) -> np.ndarray:
    """Move each place on (``step`` 1) or back (-1) while the word there equals the one a period later."""
    places, active = places.copy(), np.arange(len(places))
    ahead = np.arange(block) if step > 0 else -1 - np.arange(block)
    while len(active):
        at = places[active, None] + ahead
        inside = (at >= 0) & (at + period[active, None] < len(words))
        at = np.where(inside, at, 0)
        equal = inside & (words[at] == words[np.where(inside, at + period[active, None], 0)])
        same = np.where(equal.all(axis=1), block, np.argmin(equal, axis=1))
        places[active] += step * same
        active = active[same == block]
    return places


def proposed_runs(words: np.ndarray, hashes: np.ndarray, contexts: np.ndarray, scale: int,
                  periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of stretches with a period from ``scale`` to twice that."""
    chosen = selected_positions(hashes, scale, periodic)
    chosen = chosen[chosen < len(contexts)]
    chosen = chosen[np.argsort(contexts[chosen], kind="stable")]
    context = contexts[chosen]
    period = np.diff(chosen)
    pair = (context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale)
    start, period = chosen[:-1][pair], period[pair]
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    # Each pair says that 2t words equal those a period later; such ranges that touch are one.
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = (np.diff(period) != 0) | (np.diff(start) > 2 * scale)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    period, block = period[first], max(16, scale // 4)
    return (extend(words, start[first], period, -1, block),
            extend(words, start[last] + 2 * scale, period, 1, block) + period, period)


def periodic_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in texts that stand one behind the other.

    ``lengths`` holds each text's number of words, the largest first; a word
    that occurs nowhere else follows each text.
    """
    found = []
    for period in range(1, FIRST_SCALE):
        starts, ends = true_ranges(words[:-period] == words[period:]) if len(words) > period else (words[:0],) * 2
        long = ends - starts >= (PERIODS - 1) * period
        found.append(np.stack([starts[long], ends[long] + period, np.full(long.sum(), period)], axis=1).astype(np.int64))
    ends_of_texts = np.cumsum(lengths + 1)
    hashes, scale = words, 1
    while True:
        texts = np.searchsorted(-lengths, -PERIODS * max(scale, FIRST_SCALE), side="right")
        if not texts:
            break
        words = words[:ends_of_texts[texts - 1]]
        hashes = hashes[:len(words)]
        contexts = mix(hashes[:-scale] * _ODD + hashes[scale:])
        if scale >= FIRST_SCALE:
            runs = np.concatenate(found)
            runs = runs[(runs[:, 2] * 4 <= scale) & (runs[:, 1] - runs[:, 0] >= scale) & (runs[:, 1] <= len(words))]
            periodic = covered(len(hashes), runs[:, 0], runs[:, 1] - scale + 1)
            starts, ends, period = proposed_runs(words, hashes, contexts, scale, periodic)
            long = ends - starts >= PERIODS * period
            found.append(np.stack([starts[long], ends[long], period[long]], axis=1))
        hashes, scale = contexts, 2 * scale
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also has every multiple of its smallest period.
    smallest = np.ones(len(runs), dtype=bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest & (runs[:, 1] - runs[:, 0] >= RUN_WORDS)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text its rows (start, length, period), by start, then period."""
    hashes, edges, _, _ = hash_words(texts)
    counts = np.diff(edges)
    order = np.argsort(-counts, kind="stable")
    lengths = counts[order]
    starts = np.cumsum(lengths + 1) - lengths - 1
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    words = np.arange(len(hashes) + len(texts), dtype=np.uint64)  # what isn't overwritten parts the texts
    words[np.repeat(starts, lengths) + place] = hashes[np.repeat(edges[:-1][order], lengths) + place]
    runs = periodic_runs(words, lengths)
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    rank = np.argsort(order)
    for k in rank:
        own = runs[bounds[k]:bounds[k + 1]]
        yield np.stack([own[:, 0] - starts[k], own[:, 1] - own[:, 0], own[:, 2]], axis=1)


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, one space apart: each run keeps its first period."""
    if len(runs):
        dropped = covered(len(words), runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1])
        words = [words[i] for i in np.flatnonzero(~dropped)]
    return b" ".join(words)


def byte_chunks(texts, chunk_bytes: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """UTF-8 texts in lists of about ``chunk_bytes``; NULL counts as empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode())
        size += len(chunk[-1])
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _summary(text: bytes, runs: np.ndarray) -> tuple:
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs.tolist())
    longest = min(runs.tolist(), key=lambda r: (-r[1], r[0], r[2])) if len(runs) else (None, None, None)
    milli = 1000 * longest[1] // longest[2] if len(runs) else None
    return (len(runs), *longest, milli, hashlib.sha256(lines.encode()).hexdigest(),
            hashlib.sha256(collapsed(text.split(), runs)).hexdigest())


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its runs, in short.

    ``n_runs``; ``start`` (word number), ``length``, ``period`` and
    ``exponent_milli`` (thousandths of periods) of the longest run;
    ``runs_sha256`` over a line for each run; ``collapsed_sha256`` over the text
    without repeats.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]

    def search(batches):
        for batch in batches:
            rows = [_summary(text, runs) for chunk in byte_chunks(batch["text"])
                    for text, runs in zip(chunk, text_runs(chunk), strict=True)]
            found = pd.DataFrame(rows, index=batch.index, columns=columns)
            yield pd.concat([batch[["id"]].rename(columns={"id": id_col}), found.astype(
                dict.fromkeys(columns[1:5], "Int64"))], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(search, f"`{id_col}` {id_type}, " + ", ".join(f"{c} long" for c in columns[:5])
                            + ", runs_sha256 string, collapsed_sha256 string")


def collapse_column(text: str = "text"):
    """Column expression: the text with every run cut to its first period; NULL and texts without runs stay as they are."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for chunk in byte_chunks(texts):
            out += [collapsed(t.split(), runs).decode() if len(runs) else None
                    for t, runs in zip(chunk, text_runs(chunk), strict=True)]
        return pd.Series(out, index=texts.index, dtype=object).where(lambda s: s.notna(), texts)

    return cut(F.col(text))
