"""Byte-pair merging of many words at once with numpy.

The symbols of all words lie in one flat array. Each round finds the lowest-ranked pair of every
word and merges it everywhere in that word, for all words together, until no word has a pair left.
Ranks are looked up again only where a merge made new neighbours.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

NO_RANK = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte value."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass
class MergeTable:
    """A byte-level BPE vocabulary as arrays; pairs are ``left * size + right``, in ascending order."""

    size: int
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    first_symbols: np.ndarray  # of each byte inside a word
    last_symbols: np.ndarray  # of each byte at a word's end
    special: dict[str, int]  # tokens matched in the raw text before anything else
    tokens: list[str]

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Read a tokenizer file of the ``tokenizers`` library that holds a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model = whole["model"]
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        size = max([*vocabulary.values(), *special.values()]) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocabulary[a] * size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        tokens = [""] * size
        for token, i in [*vocabulary.items(), *special.items()]:
            tokens[i] = token
        return cls(
            size, pairs[order], order.astype(np.int32),
            np.array([vocabulary[a + b] for a, b in merges], np.int32)[order],
            np.array([vocabulary[c] for c in byte_characters()], np.int32),
            np.array([vocabulary[c + suffix] for c in byte_characters()], np.int32), special, tokens)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the bounds: word ``w`` has ``ids[first[w]:first[w + 1]]``."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), lengths)
        symbols = self.first_symbols[data]
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols[ends] = self.last_symbols[data[ends]]
        place = np.full(len(data), -1, np.int64)  # of each symbol's pair with the next one among ``pairs``
        rank = np.full(len(data), NO_RANK, np.int32)
        self._rank(np.arange(len(data)), symbols, word, place, rank)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            spans = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), spans)
            over = lowest == NO_RANK
            if over.any():
                done.append((word[over], symbols[over]))
                word, symbols, place, rank, lowest = (a[~over] for a in (word, symbols, place, rank, lowest))
            at = np.flatnonzero(rank == lowest)
            if len(at):
                # Of overlapping pairs, as in a run of one letter, every second one merges.
                run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], at, 0))
                at = at[(at - run) % 2 == 0]
                symbols[at] = self.results[place[at]]
                left = np.ones(len(symbols), bool)
                left[at + 1] = False
                at = (np.cumsum(left) - 1)[at]
                word, symbols, place, rank = (a[left] for a in (word, symbols, place, rank))
                self._rank(np.r_[at, at[at > 0] - 1], symbols, word, place, rank)
        if not done:
            return np.empty(0, np.int32), np.zeros(len(words) + 1, np.int64)
        word, symbols = (np.concatenate(part) for part in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.r_[0, np.cumsum(np.bincount(word, minlength=len(words)))]

    def _rank(self, at: np.ndarray, symbols: np.ndarray, word: np.ndarray, place: np.ndarray, rank: np.ndarray) -> None:
        """Look up the pairs that start at ``at``."""
        rank[at] = NO_RANK
        at = at[at < len(symbols) - 1]
        at = at[word[at] == word[at + 1]]
        pairs = symbols[at].astype(np.int64) * self.size + symbols[at + 1]
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = self.pairs[found] == pairs
        place[at[known]] = found[known]
        rank[at[known]] = self.ranks[found[known]]
