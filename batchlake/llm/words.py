"""Words of a text and 64-bit hashes of words and of word windows.

A word is a longest run of characters other than blank, tab, line feed, vertical
tab, form feed and carriage return. That is what ``bytes.split()`` yields on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Odd multiplier of the rolling sum; being odd it has an inverse modulo 2**64.
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_FINISH = np.uint64(0xD6E8FEB86659FD93)


class WordHasher(dict):
    """Hash of each word, remembered for the first ``limit`` different words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit
        self._powers = np.ones(1, np.uint64)
        self._inverse = np.ones(1, np.uint64)

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

    def windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash of every run of ``width`` words; empty if there are fewer words."""
        n = len(hashes)
        if n < width:
            return np.empty(0, np.uint64)
        if len(self._powers) < n:
            size = max(n, 2 * len(self._powers))
            for name, factor in (("_powers", _STEP), ("_inverse", _STEP_INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * self._powers[:n], dtype=np.uint64, out=sums[1:])
        return mixed((sums[width:] - sums[:-width]) * self._inverse[: n - width + 1])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * _FINISH
    return (values ^ (values >> np.uint64(32))) * _FINISH


def slices(batches: Iterator[pa.RecordBatch], rows: int, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts, to bound what is unpacked at once.

    A part has at most ``rows`` rows, and fewer where rows are long: about ``most_bytes``, or
    a single row that is longer.
    """
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, rows)
            while part.num_rows > 1 and part.nbytes > most_bytes:
                part = part.slice(0, part.num_rows // 2)
            yield part
            start += part.num_rows
