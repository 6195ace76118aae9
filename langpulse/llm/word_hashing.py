"""64-bit hashes of the words of many texts at once, with numpy.

Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

import numpy as np

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64; kept by the worker."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """(hash of each word, first word of each text and the end, where each word starts and ends, joined texts)."""
    joined = b" ".join([*texts, b""])
    chars = np.frombuffer(joined, dtype=np.uint8)
    space = _SPACE[chars]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(chars) else np.zeros(0, int)
    ends = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]])) if len(chars) else starts
    edges = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    bounds = np.stack([starts, ends], axis=1)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), edges, bounds, joined
    powers, inverse = _power_tables(len(chars))
    values = (chars.astype(np.uint64) + np.uint64(1)) * powers[:len(chars)]
    values[space] = 0
    return mix(np.add.reduceat(values, starts) * inverse[starts]), edges, bounds, joined


def lowered_chunks(texts, chunk_bytes: int = CHUNK_BYTES):
    """UTF-8 texts with A-Z as a-z, in lists of about ``chunk_bytes``; NULL counts as empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode().lower())  # bytes.lower() changes A-Z only
        size += len(chunk[-1])
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
