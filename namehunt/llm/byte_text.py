"""Whole batches of texts as one array of UTF-8 bytes, so that numpy can work on all of them at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Texts are joined until they have this many bytes; a longer text stands alone.
BATCH_BYTES = 1 << 20

#: A-Z as a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_batches(texts: Iterable[str], most: int = BATCH_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of the texts, with a line feed before and after each one, and where each text begins.

    The places have one more entry, for the text that would come next.
    """
    def joined() -> tuple[np.ndarray, np.ndarray]:
        starts = np.cumsum([1, *(len(t) + 1 for t in held)])
        return np.frombuffer(b"\n" + b"\n".join(held) + b"\n", np.uint8), starts

    held, size = [], 0
    for text in texts:
        held.append(text.encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= most:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def grams(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits for the ``size`` bytes that begin at each place."""
    count = max(0, len(data) - size + 1)
    mixed = np.full(count, size, np.uint32)
    for k in range(size):
        mixed *= np.uint32(0x01000193)
        mixed ^= data[k:k + count]
    mixed *= np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - bits)
