"""Texts as arrays of code points, many at a time, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points in a row, and the offset of each text with the total at the end."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), offsets


def slices(texts: list[str], max_chars: int) -> Iterator[slice]:
    """Consecutive runs of texts with at most ``max_chars`` characters each, or a single longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: equal inputs give equal outputs, others look independent."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def prefix_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hash, and the factors that make the hash of a part independent of its place."""
    if len(_powers[0]) <= len(codes):
        inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
        for k, base in enumerate((STEP, inverse)):
            steps = np.full(len(codes) + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes + np.uint64(1)) * _powers[0][: len(codes)], out=total[1:])
    return total, _powers[1]
