"""64-bit hashes of the words of many texts at once.

Words are runs without white space (space, tab to carriage return).  The letters A-Z
count as lower case.  Hashes depend on nothing but the words, on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about so many bytes, which bounds the memory needed.
SLICE_BYTES = 1 << 18
_random = np.random.Generator(np.random.PCG64(20240607))
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[[32, *range(9, 14)]] = 0
BASE = np.uint64(0x9E3779B97F4A7C13)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]).astype(np.uint64))


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For every text, its position in ``texts`` and the hashes of its words in order."""
    first, part, size = 0, [], 0
    for i, text in enumerate(texts):
        part.append((text.as_py() or "").encode().lower())  # of bytes, lower() changes A-Z only
        size += len(part[-1])
        if size >= SLICE_BYTES or i == len(texts) - 1:
            offsets = np.cumsum([0, *map(len, part)])
            yield from enumerate(_slice_words(np.frombuffer(b"".join(part), np.uint8), offsets), first)
            first, part, size = i + 1, [], 0


def _slice_words(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    values = _BYTES[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]  # a text may begin right behind another's last word
    begins[heads] |= inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return [np.empty(0, np.uint64)] * (len(offsets) - 1)
    sums = np.add.reduceat(values * _powers(BASE, len(data)), starts)
    words = mixed(sums * _powers(INVERSE, len(data))[starts])
    return np.split(words, np.searchsorted(starts, offsets[1:-1]))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence, if it is shorter."""
    n = min(size, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = (total + words[i : len(words) - n + 1 + i]) * BASE
    return mixed(total)


def run_hashes(words: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that hashes the runs of words between them, of any length at the same cost."""
    sums = np.append(np.uint64(0), np.cumsum(words * _powers(BASE, len(words))))
    back = _powers(INVERSE, len(words) + 1)
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * back[starts])
