"""Words with their token ids as a minimal acyclic automaton in one memory-mapped file.

Words that share an ending share its states. A transition carries how many words of the lexicon
come before those it leads to, so the sum along a word's path is the word's rank, and the ranks
index one array of token ids. Many words are looked up together, one byte of each at a time.
"""

from __future__ import annotations

import numpy as np

from .bpe_merge import MergeTable


def _minimal_states(words: list[bytes]) -> tuple[list[dict[int, int]], list[bool], int]:
    """Transitions and end marks of the smallest automaton of these words (ascending, distinct), and its root."""
    states: list[dict[int, int]] = []
    final: list[bool] = []
    known: dict[tuple, int] = {}
    # The path of the last word, not yet shared: a later word can still branch off it.
    path: list[tuple[dict[int, int], bool]] = [({}, False)]

    def settle(depth: int, last: bytes) -> None:
        while len(path) > depth + 1:
            edges, end = path.pop()
            key = (end, *edges.items())
            if key not in known:
                known[key] = len(states)
                states.append(edges)
                final.append(end)
            path[-1][0][last[len(path) - 1]] = known[key]

    last = b""
    for word in words:
        same = 0
        while same < min(len(last), len(word)) and last[same] == word[same]:
            same += 1
        settle(same, last)
        path.extend(({}, i == len(word) - 1) for i in range(same, len(word)))
        last = word
    settle(0, last)
    states.append(path[0][0])
    final.append(False)
    return states, final, len(states) - 1


def compile_lexicon(words: list[bytes], table: MergeTable) -> np.ndarray:
    """The lexicon of these words as one array of 64-bit numbers.

    Empty words are left out and repeated ones count once.
    """
    words = sorted({w for w in words if w})
    states, final, root = _minimal_states(words)
    below = np.zeros(len(states), np.int64)  # words that end at or after each state
    keys, targets, ranks = [], [], []
    for state, edges in enumerate(states):  # a state's targets were settled before it
        passed = int(final[state])
        for byte, target in edges.items():
            keys.append(state * 256 + byte)
            targets.append(target)
            ranks.append(passed)
            passed += int(below[target])
        below[state] = passed
    ids, bounds = table.merge(words)
    order = np.argsort(np.array(keys, np.int64))
    parts = [np.array(keys, np.int64)[order], np.array(targets, np.int64)[order], np.array(ranks, np.int64)[order],
             np.array(final, np.int64), bounds, ids]
    return np.concatenate([[root], [len(p) for p in parts], *parts]).astype(np.int64)


class Lexicon:
    """A compiled lexicon; a memory-mapped one is read page by page as words ask for it."""

    def __init__(self, whole: np.ndarray):
        self.root = int(whole[0])
        ends = 7 + np.cumsum(whole[1:7])
        self.keys, self.targets, self.ranks, self.final, self.bounds, self.ids = (
            whole[end - size: end] for end, size in zip(ends, whole[1:7]))

    def ranks_of(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank in the lexicon, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        rank = np.full(len(words), -1, np.int64)
        at = np.flatnonzero(lengths) if len(self.keys) else np.empty(0, np.int64)
        state, passed, depth = np.full(len(at), self.root), np.zeros(len(at), np.int64), 0
        while len(at):
            key = state * 256 + data[starts[at] + depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            at, edge = at[known], edge[known]
            state, passed, depth = self.targets[edge], passed[known] + self.ranks[edge], depth + 1
            ended = lengths[at] == depth
            whole = ended & (self.final[state] == 1)
            rank[at[whole]] = passed[whole]
            at, state, passed = at[~ended], state[~ended], passed[~ended]
        return rank
