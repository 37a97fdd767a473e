"""Vectorised hashes over the UTF-8 bytes of many texts at once.

A byte string's hash is a polynomial in an odd 64-bit base, read off a running
sum, so the hash of any substring costs two lookups whatever its length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes hashed at a time; bounds a task's memory whatever the batch holds.
CHUNK_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunningHash:
    """Substring hashes of one byte array."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        n = 1 << max(16, (len(data) + 1).bit_length())
        self.up, self.down = _powers(n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(lower)[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end] for arrays of bounds."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def of_length(self, k: int) -> np.ndarray:
        """Hashes of every substring of k bytes, by start."""
        n = len(self.sums) - k
        return mix((self.sums[k:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def chunks(texts: list[bytes], most: int = CHUNK_BYTES):
    """Splits a batch into (first index, texts) of about ``most`` bytes each; a longer text stands alone."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > most:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, texts[first:]


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def word_edges(texts: list[bytes]) -> tuple[RunningHash, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes with A-Z as a-z, word starts, word ends, each text's first word and one more) of the texts taken together.

    Words are runs of bytes other than ASCII white space.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return RunningHash(data, lower=True), starts, ends, np.searchsorted(starts, bounds)


def shingle_hashes(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles; a shorter text is one shingle, no words none."""
    hashes, starts, ends, bounds = word_edges(texts)
    words = hashes.of(starts, ends)
    n = max(0, len(words) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(_BASE) + words[i : i + n]
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for i in range(a, b):
                short = mix(short * np.uint64(3) + words[i : i + 1])
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
