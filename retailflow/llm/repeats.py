"""Periodic runs in texts: stretches in which the same few words come again and again.

A run repeats its first ``period`` words at least ``LEAST_TIMES`` times and can't be made longer at either end. Such a
run spans a place of a grid that is three periods wide, and the word there equals the one a period later. So
the places tried for all periods up to n are only about n log n / 3, most of them ruled out by one comparison. Where
the words agree for longer, common prefixes to the right and, in the reversed text, to the left give both ends.

Texts are handled about a megabyte at a time. A longer text comes by itself and is never cut.

Defined results: a null text or one without words has no runs and no words left; repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common_prefixes import PERIOD, CommonPrefixes, equal_steps
from .frames import packed, row_schema, unpacked
from .word_arrays import SPACED_WORD, word_slices

LEAST_TIMES = 4
LEAST_WORDS = 6


def _separated(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The words of all texts with a mark before each text and after the last; no two marks are equal."""
    return np.insert(hashes, first, np.arange(len(first), dtype=np.uint64))


def _grid_matches(sequence: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each period's grid where a word equals the one a period later, and the periods."""
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for period in range(1, longest // LEAST_TIMES + 1):
        width = (LEAST_TIMES - 1) * period
        same = np.flatnonzero(sequence[:-period:width] == sequence[period::width])
        if len(same):
            places.append(same * width)
            periods.append(np.full(len(same), period))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start word within it, length and period of every run, in this order.

    The text ``t`` has the words ``hashes[first[t]:first[t + 1]]``.
    """
    marked = _separated(hashes, first)
    marks = first + np.arange(len(first))
    place, period = _grid_matches(marked, int(np.diff(first).max(initial=0)))
    text = np.searchsorted(marks, place, "right") - 1
    within = place + period < marks[text + 1]
    place, period, text = place[within], period[within], text[within]
    needed = np.maximum(LEAST_TIMES * period, LEAST_WORDS) - period
    # Most matches end within a few words; only texts with others need their suffixes sorted.
    enough = np.minimum(needed, PERIOD)
    right = equal_steps(marked, place, place + period, enough)
    back = marked[::-1]
    mirrored = len(marked) - place
    left = equal_steps(back, mirrored - period, mirrored, enough)
    likely = right + left >= enough
    place, period, needed, text = place[likely], period[likely], needed[likely], text[likely]
    if not len(place):
        return tuple(np.empty(0, np.int64) for _ in range(4))

    # The same places in the sequence of these texts alone.
    texts = np.unique(text)
    sizes = np.diff(first)[texts]
    chosen = np.concatenate([[0], np.cumsum(sizes)])
    words = np.arange(chosen[-1]) + np.repeat(first[texts] - chosen[:-1], sizes)
    numbers = np.unique(_separated(hashes[words], chosen), return_inverse=True)[1]
    begin = chosen[:-1] + np.arange(1, len(texts) + 1)
    own = np.searchsorted(texts, text)
    place = place - marks[text] - 1 + begin[own]
    right = CommonPrefixes(numbers).lengths(place, place + period)
    mirrored = len(numbers) - place
    left = CommonPrefixes(numbers[::-1]).lengths(mirrored - period, mirrored)
    whole = right + left >= needed
    start, length = (place - left - begin[own])[whole], (left + right + period)[whole]
    text, period = text[whole], period[whole]
    # A run is found at several places, and with multiples of its period: the smallest comes first.
    order = np.lexsort((period, length, start, text))
    text, start, length, period = text[order], start[order], length[order], period[order]
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    text, start, length, period = text[new], start[new], length[new], period[new]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def collapse_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``n_words``, their ``runs`` (``start``, ``length``, ``period``, in words) and ``collapsed``.

    ``collapsed`` has the words joined by single spaces, of every run only the first period. Columns of the
    three names are replaced.
    """
    fields = ["start", "length", "period"]

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for words in word_slices(column, SPACED_WORD):
                of, start, length, period = find_runs(words.hash, words.first)
                edges = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(edges, words.first[of] + start + period, 1)
                np.subtract.at(edges, words.first[of] + start + length, 1)
                kept = np.cumsum(edges)[:-1] == 0
                left, repeating = [], set(of.tolist())
                for t in range(words.texts):
                    own = (column[words.row + t].as_py() or "").encode("utf-8").split()
                    if t in repeating:
                        own = compress(own, kept[words.first[t]: words.first[t + 1]].tolist())
                    left.append(b" ".join(own))
                bounds = np.searchsorted(of, np.arange(words.texts + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(a.astype(np.int64)) for a in (start, length, period)], fields)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(words.row, words.texts), pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(pa.array(bounds), runs), pa.array(left, pa.binary()).cast(pa.string())],
                    ["row", "n_words", "runs", "collapsed"])

    work = packed(documents, text=text)
    schema = row_schema(work, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return unpacked(work.mapInArrow(collapsed, schema), "n_words", "runs", "collapsed")
