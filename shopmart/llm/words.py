"""Hashed words and word shingles for operators that compare texts."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_BASE = 0x2545F4914F6CDD1D
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MIX)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's words in order.

    Words are runs without ASCII white space, with A-Z lower-cased. A word's hash is
    a polynomial in its bytes, read off running sums over the whole text.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower() if text else b"", np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    powers, inverse = _powers(max(1 << 17, 1 << len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=total[1:])
    return mix((total[edges[1::2]] - total[edges[::2]]) * inverse[edges[::2]])


def word_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words in order.

    Fewer than ``n`` words count as one run; no words give an empty array.
    """
    if len(hashes) == 0:
        return hashes
    width = min(n, len(hashes))
    count = len(hashes) - width + 1
    value = np.full(count, width, np.uint64)
    for i in range(width):
        value = (value ^ (value >> np.uint64(29))) * _MIX + hashes[i:i + count]
    return mix(value)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]])]
