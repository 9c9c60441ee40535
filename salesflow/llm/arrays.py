"""Arrow text columns as flat byte arrays, so that numpy works on many texts at once.

Executor-side helpers: the operators call them inside Arrow UDFs, about a megabyte of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[bytes, np.ndarray]]:
    """Cut a text column into runs of rows of at most ``limit`` bytes (a longer text is a run of its own).

    Yields the UTF-8 bytes of each run and its row offsets (first 0, last the number of bytes).  A null
    text counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield data[offsets[row]:offsets[end]].tobytes(), offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each output bit depends on every input bit (splitmix64's finish)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A 64-bit number for each byte value, equal for upper and lower case ASCII letters.
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTE_CODE = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
# Letters, digits and all bytes of non-ASCII characters belong to words.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse, modulo 2**64, for exponents below ``n``."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Words:
    """The words of one run of texts: byte spans, the row of each, and hashes of any part of the bytes."""

    def __init__(self, data: bytes, offsets: np.ndarray):
        self.data = np.frombuffer(data, np.uint8)
        self.rows = len(offsets) - 1
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = _IN_WORD[self.data]
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        edge = np.zeros_like(inside)
        edge[offsets] = True  # a word never runs on from one text into the next
        self.start = np.flatnonzero(inside & (~before | edge))
        self.end = np.flatnonzero(before & (~inside | edge))
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        up, self._down = _power_tables(len(self.data) + 1)
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[self.data] * up[:-1], out=self._sums[1:])

    def hashes(self, end: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word without regard to ASCII case, or of its bytes up to ``end``."""
        end = self.end if end is None else end
        return mix((self._sums[end] - self._sums[self.start]) * self._down[self.start])
