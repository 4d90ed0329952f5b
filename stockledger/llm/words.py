"""Words of many UTF-8 texts at once, as numpy arrays over their bytes.

A batch of texts is one byte buffer, so word boundaries, word hashes and word positions come from
whole-array operations instead of a loop over words. Batches are cut at document boundaries into
runs of about ``RUN_BYTES``; a text longer than that is a run of its own and stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def _classes(punctuation: int) -> np.ndarray:
    """0 between words, 1 for letters, digits and all non-ASCII bytes, else ``punctuation``."""
    table = np.full(256, punctuation, np.uint8)
    table[[*range(9, 14), 32, 0]] = 0
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        table[low:high] = 1
    return table


#: Words are runs of letters, digits and non-ASCII characters.
PLAIN = _classes(0)
#: The same, and runs of punctuation are words as well.
WITH_PUNCTUATION = _classes(2)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the ``len(texts) + 1`` offsets of the texts in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def runs(offsets: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``size`` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        factors = np.full(length, base, np.uint64)
        factors[:1] = 1
        out.append(np.cumprod(factors))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of documents ``first`` to ``last`` of a batch, in order.

    ``start`` and ``end`` are byte positions in ``data``, ``counts`` the words of each document and
    ``heads`` the number of its first word.
    """

    data: np.ndarray
    first: int
    last: int
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray
    heads: np.ndarray

    def documents(self) -> np.ndarray:
        """The document of each word, counted from ``first``."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that doesn't depend on where the word stands."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        length = len(self.data)
        power, inverse = _powers(1 << max(20, int(length).bit_length()))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[:length], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])


def words(texts: pa.Array, classes: np.ndarray = PLAIN, size: int = RUN_BYTES) -> Iterator[Words]:
    """Lower-cased (A-Z) words of the texts, run by run; no word crosses from one text to the next."""
    data, offsets = text_bytes(texts)
    for first, last in runs(offsets, size):
        low, high = int(offsets[first]), int(offsets[last])
        own = _LOWER[data[low:high]]
        kind = classes[own]
        edge = np.empty(len(own) + 1, bool)
        edge[0] = edge[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        cuts = offsets[first:last + 1] - low
        edge[cuts] = True
        at = np.flatnonzero(edge)
        start, end = at[:-1], at[1:]
        real = kind[start] > 0 if len(start) else np.zeros(0, bool)
        start, end = start[real], end[real]
        heads = np.searchsorted(start, cuts)
        yield Words(own, first, last, start, end, np.diff(heads), heads[:-1])


def hash_words(text: str) -> np.ndarray:
    """Hashes of the words of one text, in order."""
    found = [w.hashes() for w in words(pa.array([text or ""], pa.string()))]
    return found[0] if found else np.zeros(0, np.uint64)


def sums_by(values: np.ndarray, heads: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each document's stretch of ``values``; 0 for a document without words."""
    out = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, heads[full], axis=0)
    return out
