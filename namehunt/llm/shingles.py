"""Sets of hashed word shingles, made for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from namehunt.llm.byte_text import LOWER, byte_batches

#: Words are separated by the space and by the bytes from tab to carriage return.
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, *range(9, 14)]] = False

#: Random 64-bit numbers: one for each byte, one for each word of a shingle, and an odd base.
_RANDOM = np.random.default_rng(20240229)
_BYTES = _RANDOM.integers(0, 2**64, 256, np.uint64)[LOWER]
_WORDS = _RANDOM.integers(0, 2**64, 64, np.uint64) | np.uint64(1)
_BASE = int(_RANDOM.integers(0, 2**64, dtype=np.uint64)) | 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, base, np.uint64)])


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word's lower-cased bytes, and where each word begins."""
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    bits = len(data).bit_length()
    total = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * _powers(_BASE, bits)[:len(data)])]
    # Divide by the base to the power of the place, so that a word's hash is the same everywhere.
    return mixed((total[end] - total[begin]) * _powers(pow(_BASE, -1, 1 << 64), bits)[begin]), begin


def shingle_sets(texts: Iterable[str], size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of ``size`` words of each text, sorted.

    A shorter text is one shingle, and a text without words has none.
    """
    for data, starts in byte_batches(texts):
        words, begin = word_hashes(data)
        first = np.searchsorted(begin, starts)
        sums = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            sums += words[k:k + len(sums)] * _WORDS[k]
        sums = mixed(sums)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(sums[a:b - size + 1])
            elif b > a:
                yield mixed((words[a:b] * _WORDS[size:size + b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield sums[:0]
