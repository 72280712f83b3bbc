"""How far a sequence reads the same from two of its positions on, for many pairs of positions at once.

Only the suffixes at positions of a difference cover are sorted, about a fifth of all. From any two positions,
both reach the cover after the same small number of steps: these are compared word by word, and the rest follows
from the sorted suffixes, whose neighbours' common lengths are kept in a table of range minima.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo the period is one between two of these residues.
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
#: Residue in the cover from which the difference leads to another one.
_MEETING = np.array([next(int(r) for r in COVER if _IN_COVER[(r + d) % PERIOD]) for d in range(PERIOD)])


def equal_steps(sequence: np.ndarray, one: np.ndarray, two: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """Equal elements onward from each pair of positions, at most ``most``; each pair must differ before the end."""
    steps = np.zeros(len(one), np.int64)
    most = np.broadcast_to(most, len(one))
    left = np.flatnonzero(most > 0)
    step = 0
    while len(left):
        left = left[sequence[one[left] + step] == sequence[two[left] + step]]
        step += 1
        steps[left] = step
        left = left[most[left] > step]
    return steps


def _named(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the distinct pairs, in their order."""
    return np.unique(high * (int(low.max(initial=0)) + 2) + low + 1, return_inverse=True)[1]


class CommonPrefixes:
    """Common prefixes of the suffixes of ``sequence``, whole numbers from 0 of which the last occurs only once."""

    def __init__(self, sequence: np.ndarray):
        self.sequence = sequence
        at = np.flatnonzero(_IN_COVER[np.arange(len(sequence)) % PERIOD])
        self.place = np.full(len(sequence) + PERIOD, -1)
        self.place[at] = np.arange(len(at))
        rank = self._sorted(at)
        order = np.argsort(rank)
        self.rank = rank
        self.minima = [self._neighbours(at, order)]
        while 2 << len(self.minima) - 1 <= len(at):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _sorted(self, at: np.ndarray) -> np.ndarray:
        """Rank of each sampled suffix among them: first by ``PERIOD`` elements, then by twice as many each time."""
        padded = np.concatenate([self.sequence, np.full(PERIOD, -1)])
        names = np.zeros(len(at), np.int64)
        for step in range(PERIOD):
            names = _named(names, padded[at + step])
            if names.max(initial=-1) == len(at) - 1:
                break
        self.names, length = [names], PERIOD
        while names.max(initial=-1) < len(at) - 1:
            names = _named(names, self._later(names, at, length))
            self.names.append(names)
            length *= 2
        return names

    def _later(self, names: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        """The name of the sampled suffix ``length`` further on, or -1 beyond the end."""
        inside = at + length < len(self.sequence)
        return np.where(inside, names[self.place[np.where(inside, at + length, at)]], -1)

    def _neighbours(self, at: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Common length of each sorted suffix and the one after it, from equal names of halving lengths."""
        one, two = at[order[:-1]], at[order[1:]]
        common = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.names))):
            names = self.names[level]
            same = names[self.place[one + common]] == names[self.place[two + common]]
            common += np.where(same, PERIOD << level, 0)
        return common + equal_steps(self.sequence, one + common, two + common, PERIOD)

    def lengths(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Common length from each pair of different positions on."""
        steps = (_MEETING[(two - one) % PERIOD] - one) % PERIOD
        common = equal_steps(self.sequence, one, two, steps)
        met = np.flatnonzero(common == steps)
        ranks = np.sort(np.stack([self.rank[self.place[p[met] + steps[met]]] for p in (one, two)]), axis=0)
        level = np.frexp((ranks[1] - ranks[0]).astype(float))[1] - 1
        for value in np.unique(level):
            now = level == value
            minima, low, high = self.minima[value], ranks[0][now], ranks[1][now] - (1 << int(value))
            common[met[now]] += np.minimum(minima[low], minima[high])
        return common
