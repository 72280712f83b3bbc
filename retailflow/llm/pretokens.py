"""Splitting texts into the pieces that byte-pair encoding works on, numbered within a batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex

#: Characters of text that are split and numbered together.
SLICE_CHARACTERS = 1 << 23


def text_slices(column: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded size; a longer text is a list by itself. A null is an empty text."""
    held, size = [], 0
    for text in column:
        text = text.as_py() or ""
        if held and size + len(text) > SLICE_CHARACTERS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def special_pattern(special: dict[str, int]) -> regex.Pattern | None:
    return regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None


def numbered_pieces(texts: list[str], pattern: regex.Pattern, special: dict[str, int],
                    normalise: Callable[[str], str] = str) -> tuple[list[str], list[np.ndarray]]:
    """The distinct pieces, and for each text the numbers of its pieces in order.

    Special tokens are cut out of the raw text first and get the number ``-1 - id``.
    """
    numbers: dict[str, int] = defaultdict(count().__next__)
    cut = special_pattern(special)

    def numbered(text: str) -> np.ndarray:
        pieces = pattern.findall(normalise(text))
        return np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces))

    rows = []
    for text in texts:
        if cut is None or not cut.search(text):
            rows.append(numbered(text))
            continue
        parts = [np.array([-1 - special[p]]) if i % 2 else numbered(p) for i, p in enumerate(cut.split(text))]
        rows.append(np.concatenate(parts))
    return list(numbers), rows
