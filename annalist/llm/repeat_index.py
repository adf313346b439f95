"""Long repeats within a batch of byte strings, from a run-compressed Burrows-Wheeler transform.

The transform lists, for all suffixes in order, the character before each. In
repetitive text it consists of few long runs. Inside a run, a suffix shares with its
neighbour in order exactly one character less than the suffix one position earlier in
the text does. So common lengths are measured at the run heads only, and every
other one follows by streaming through the text and counting down.
"""

from __future__ import annotations

import numpy as np

#: Characters packed into the first sort key (9 bits each; 0 stands for the end of a string).
PACKED = 7


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Dense ranks from 1."""
    order = np.argsort(keys)
    ranked = keys[order]
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(np.append(1, ranked[1:] != ranked[:-1]))
    return out


def _ahead(values: np.ndarray, by: int, left: np.ndarray) -> np.ndarray:
    """The value ``by`` positions further on, 0 beyond the end of the string; ``left`` counts what remains of it."""
    out = np.zeros_like(values)
    out[: max(len(values) - by, 0)] = values[by:]
    out[left <= by] = 0
    return out


class RepeatIndex:
    """Suffix order, run heads and their common lengths for a list of strings."""

    def __init__(self, strings: list[bytes]):
        lengths = np.array([len(s) for s in strings])
        text = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = np.arange(len(text))
        self.left = left = np.repeat(np.cumsum(lengths), lengths) - place
        key = text.copy()
        for i in range(1, PACKED):
            key = key << 9 | _ahead(text, i, left)
        # Ranks by the first 7, 14, 28 … characters, until whole strings are told apart.
        self.levels = [_ranks(key)]
        width = PACKED
        while width < lengths.max() and self.levels[-1].max() < len(text):
            rank = self.levels[-1]
            self.levels.append(_ranks(rank * (len(text) + 1) + _ahead(rank, width, left)))
            width *= 2
        # Suffixes that are equal up to their ends keep the order of their strings.
        self.order = np.argsort(self.levels[-1], kind="stable")
        before = np.where(place > starts, np.append(0, text[:-1]), 0)[self.order]
        heads = np.append(True, (before[1:] != before[:-1]) | (before[1:] == 0))
        self.heads = np.flatnonzero(heads)
        self.text = text

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many characters the suffixes at a and b share."""
        most = np.minimum(self.left[a], self.left[b])
        shared = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            ranks, width = self.levels[level], PACKED << level
            going = np.flatnonzero(shared < most)
            same = ranks[a[going] + shared[going]] == ranks[b[going] + shared[going]]
            shared[going[same]] += width
        for _ in range(PACKED):
            going = np.flatnonzero(shared < most)
            same = self.text[a[going] + shared[going]] == self.text[b[going] + shared[going]]
            going = going[same]
            if not len(going):
                break
            shared[going] += 1
        return np.minimum(shared, most)

    def repeated(self, length: int) -> np.ndarray:
        """For each position, whether the ``length`` bytes from there also start at another one."""
        at_heads = np.zeros(len(self.heads), np.int64)
        at_heads[1:] = self.common(self.order[self.heads[1:] - 1], self.order[self.heads[1:]])
        sampled = np.full(len(self.text), -1)
        sampled[self.order[self.heads]] = at_heads
        place = np.arange(len(self.text))
        last = np.maximum.accumulate(np.where(sampled >= 0, place, 0))
        statistics = (sampled[last] - (place - last))[self.order]
        found = np.zeros(len(self.text), bool)
        found[self.order] = (statistics >= length) | np.append(statistics[1:] >= length, False)
        return found
