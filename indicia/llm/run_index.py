"""A run-compressed index of repetitive text.

The Burrows-Wheeler transform of a repetitive text has few runs.  Call q' the text position before a
run's first row.  There the index keeps the position of the suffix sorted just before q', and how long
the two agree.  Every other position q follows from the next sample q' to its right: its neighbour
stands q' - q places earlier, and agrees that much longer.  So the index grows with the number of runs.
"""

from __future__ import annotations

import numpy as np

_PACKED = 7


def _suffix_array(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffixes of all strings in order; equal ones by place.  left: bytes to the string's end."""
    n = len(text)
    key = np.zeros(n, dtype=np.int64)
    for i in range(_PACKED):
        key <<= 8
        inside = left[: n - i] > i
        key[: n - i][inside] += text[i:][inside].astype(np.int64)
        # A string's end sorts before every byte, so a byte needs its length to tell it from an end.
    key = key * (_PACKED + 1) + np.minimum(left, _PACKED)
    depth = _PACKED
    while True:
        order = np.argsort(key, kind="stable")
        in_order = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.append(1, in_order[1:] != in_order[:-1]))
        if depth >= left.max() or in_order.size == rank.max():
            return order
        following = np.zeros(n, dtype=np.int64)
        inside = np.flatnonzero(left > depth)
        following[inside] = rank[inside + depth]
        key = rank * (n + 1) + following
        depth *= 2


class RunIndex:
    """The index of several byte strings, given one after the other with their lengths."""

    def __init__(self, text: np.ndarray, lengths: np.ndarray):
        ends = np.cumsum(lengths)
        self._left = np.repeat(ends, lengths) - np.arange(len(text))
        first = np.zeros(len(text) + 1, dtype=bool)
        first[ends - lengths] = True
        order = _suffix_array(text, self._left)
        before = text[order - 1]
        head = np.append(True, before[1:] != before[:-1])
        starts = first[order]  # a string's first suffix has no byte before it, and is a run of its own
        head |= starts
        head[1:] |= starts[:-1]
        sampled = np.zeros(len(text) + 1, dtype=bool)
        sampled[order[head]] = True
        last = self._left == 1
        self.samples = np.flatnonzero(sampled[1:] | last)
        row = np.empty(len(text), dtype=np.int64)
        row[order] = np.arange(len(text))
        at = row[self.samples]
        self.neighbours = np.where(at > 0, order[at - 1], -1)
        self.agreement = self._agree(text, self.samples, self.neighbours)

    def _agree(self, text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at a and b have in common."""
        most = np.where(b >= 0, np.minimum(self._left[a], self._left[b]), 0)
        agreed = np.zeros(len(a), dtype=np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            at = agreed[going]
            same = text[a[going] + at] == text[b[going] + at]
            going = going[same]
            agreed[going] += 1
            going = going[agreed[going] < most[going]]
        return agreed

    def statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For every position, the place of the suffix sorted before its own, and their agreement."""
        positions = np.arange(len(self._left))
        sample = np.searchsorted(self.samples, positions)
        ahead = self.samples[sample] - positions
        return self.neighbours[sample] - ahead, self.agreement[sample] + ahead

    def seen_earlier(self, length: int) -> np.ndarray:
        """Flags of the positions whose next ``length`` bytes also start at an earlier one."""
        neighbour, agreement = self.statistics()
        positions = np.arange(len(self._left))
        root = np.where(agreement >= length, neighbour, positions)
        while True:  # equal stretches are neighbours in turn: jump to the first of each chain
            further = root[root]
            if (further == root).all():
                break
            root = further
        least = positions.copy()
        np.minimum.at(least, root, positions)
        return positions > least[root]
