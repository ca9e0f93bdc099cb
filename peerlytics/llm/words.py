"""Words of whole text columns as 64-bit hashes, computed on the raw bytes without Python strings.

A word is a run of digits, Latin letters (A-Z count as a-z) and bytes outside ASCII; everything
else separates words. The hash of a word is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_KEEP = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)
)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def row_runs(column: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of rows of about ``size`` bytes.

    Yields the first row's number, the bytes of the run and the offsets of its rows in them. A row
    longer than ``size`` is a run of its own. Null texts count as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
        yield row, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


class WordHasher:
    """Turns runs of rows into word hashes; keeps its tables of powers between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self._up) < n:
            up, down = (np.full(n, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
            up[0] = down[0] = 1
            self._up, self._down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)

    def __call__(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and the number of words before each row and at the end."""
        n = len(data)
        if not n:
            self.starts = self.sizes = np.zeros(0, np.int64)
            self._sums = np.zeros(1, np.uint64)
            return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
        self._powers(n + 1)
        text = np.frombuffer(data.tobytes().translate(_KEEP), np.uint8)
        inside = text != 0
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = at[(at > 0) & (at < n)]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(text * self._up[:n], out=sums[1:])
        self.starts, self.sizes, self._sums = first, last - first, sums
        return mix((sums[last] - sums[first]) * self._down[first]), np.searchsorted(first, at)

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of the words read last; 0 for shorter words. A beginning
        has the hash that it has as a word."""
        long = self.sizes >= size
        at = self.starts[long]
        found = np.zeros(len(long), np.uint64)
        found[long] = mix((self._sums[at + size] - self._sums[at]) * self._down[at])
        return found
