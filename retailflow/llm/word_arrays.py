"""Words of Arrow text columns as flat numpy arrays, for operators that work on word windows.

A column is cut into slices of about a megabyte (a longer text is one slice by itself, never cut),
so the working memory does not depend on the size of the Arrow batch. Word and window hashes are
64 bits wide: polynomials over the bytes, or over the word hashes, taken from running sums and
then mixed. Equal words always have equal hashes, in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

_BYTES = np.arange(256)
ASCII_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Bytes of words that end at ASCII white space.
SPACED_WORD = ~ASCII_SPACE
#: Bytes of words made of ASCII digits, lower-case ASCII letters and everything beyond ASCII.
ALNUM_WORD = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


@dataclass
class Words:
    """Words of consecutive texts: text ``t`` of the slice has the words ``first[t]:first[t + 1]``."""

    row: int  # position of the slice's first text in the column
    first: np.ndarray
    text: np.ndarray  # of each word, the text it belongs to, counted within the slice
    hash: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``size`` words that lies within one text."""
        if len(self.hash) < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        starts = np.flatnonzero(self.text[: len(self.text) - size + 1] == self.text[size - 1:])
        return starts, _run_hashes(self.hash, starts, starts + size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``, whatever its place in the array."""
    if len(_powers["up"]) < len(values):
        size = 1 << (len(values) - 1).bit_length()
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers["up"][: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers["down"][starts])


def word_slices(column: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """The words of a text column, slice by slice; a null text has none.

    ``word_bytes`` says of each byte value whether it belongs to a word. With ``lower``, the
    ASCII capitals are read as lower-case letters first.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        part = data[offsets[row]: offsets[end]]
        yield _words(row, part, offsets[row: end + 1] - offsets[row], word_bytes, lower)
        row = end


def _words(row: int, data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, lower: bool) -> Words:
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    held = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[held] = False
    after[bounds[1:][bounds[:-1] < bounds[1:]] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    hashes = _run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    first = np.searchsorted(starts, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(row, first, text, hashes)
