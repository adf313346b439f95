"""Wu-Manber search for many byte strings at once, run over many stretches of a buffer side by side.

Every string is known by its first ``m`` bytes, ``m`` being the shortest string's
length. For each block of a few bytes, a table says how far the search may move on
because no string has that block nearer to its m-th byte. Most positions are thus
never looked at. Where the table says 0, the strings whose m-th byte ends such a
block are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of a block, where the strings are that long.
BLOCK = 8
#: Base-2 logarithm of the shift table's size.
TABLE_BITS = 20
#: Bytes of the buffer that one cursor goes through.
STRETCH = 2048
#: Odd constants that spread blocks over a table and pair the ends of a string.
SPREAD, PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _eight_bytes(buffer: np.ndarray) -> np.ndarray:
    """At index i the bytes i to i + 7 as one number, without a copy of the buffer."""
    return np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))


class PatternSearch:
    """The tables for a set of byte strings; ``strings`` must be distinct and not empty."""

    def __init__(self, strings: Sequence[bytes]):
        self.reach = reach = min(map(len, strings))
        self.block = min(BLOCK, reach)
        starts = np.frombuffer(b"".join(s[:reach] for s in strings), np.uint8).reshape(-1, reach)
        padded = np.zeros((len(strings), BLOCK + reach), np.uint8)
        padded[:, BLOCK:] = starts
        flat = _eight_bytes(padded.ravel())
        rows = np.arange(len(strings)) * (BLOCK + reach)
        self.shifts = np.full(1 << TABLE_BITS, reach - self.block + 1, np.int64)
        for end in range(self.block, reach + 1):  # later ends allow smaller shifts and overwrite
            self.shifts[self._slot(flat[rows + end])] = reach - end
        keys = self._key(flat[rows + reach], flat[rows + self.block])
        order = np.argsort(keys, kind="stable")
        self.keys, self.order = keys[order], order
        self.strings = strings

    def _cut(self, eight: np.ndarray) -> np.ndarray:
        return eight >> np.uint64(8 * (BLOCK - self.block))

    def _slot(self, eight: np.ndarray) -> np.ndarray:
        return ((self._cut(eight) * SPREAD) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def _key(self, last: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The blocks at the end and at the start of the first ``reach`` bytes, in one number."""
        return self._cut(last) * SPREAD + self._cut(first) * PAIR

    def candidates(self, eight: np.ndarray) -> np.ndarray:
        """Where a string's first ``reach`` bytes may end, as indexes behind their last byte."""
        size = len(eight)
        at = np.arange(self.reach, size, STRETCH)
        stop = np.minimum(at + STRETCH, size)
        found = []
        while len(at):
            step = self.shifts[self._slot(eight[at])]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def occurrences(self, buffer: bytes) -> Iterator[tuple[int, int]]:
        """(start, number of the string) for every occurrence, in no order."""
        eight = _eight_bytes(np.frombuffer(b"\0" * BLOCK + buffer, np.uint8))  # index i: the 8 bytes before i
        ends = self.candidates(eight)
        keys = self._key(eight[ends], eight[ends - self.reach + self.block])
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        near = low < high
        for end, i, j in zip(ends[near].tolist(), low[near].tolist(), high[near].tolist()):
            for number in self.order[i:j].tolist():
                if buffer.startswith(self.strings[number], end - self.reach):
                    yield end - self.reach, number
