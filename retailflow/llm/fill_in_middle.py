"""Fill-in-middle texts: each document is cut at two places and its middle moved to the end.

A model trained on such texts learns to write what is missing between two given parts. Cuts fall between units
(runs of ASCII letters and single other characters, or all single characters). Which cuts, and which form a text
takes, is drawn from a hash of the document's id, so that every run and every machine draws alike.

A wavelet matrix holds the class of every byte of about a megabyte of texts. Units begin at bytes of some
of the classes, so the ranks of these classes add up to the number of units before any place, and bisection on that
sum finds where a given number of units ends, for all texts at once. The same ranks count characters.

Defined results: a null text counts as empty; an empty text, or one that contains a mark, stays plain; a null id
draws like an empty one; repeated rows are cut alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import packed, row_schema, unpacked
from .wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
#: Of the cut texts, the share that shows the suffix before the prefix.
SUFFIX_FIRST_PERCENT = 20
SLICE_BYTES = 1 << 20

# Classes of bytes. A character beyond ASCII has one byte of class OTHER and further ones of class INSIDE.
LETTER, INSIDE, FIRST_LETTER, OTHER = range(4)
TOKENS = (FIRST_LETTER, OTHER)
CHARACTERS = (LETTER, FIRST_LETTER, OTHER)

_BYTES = np.arange(256)
_LETTERS = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_CLASSES = np.where(_LETTERS, LETTER, np.where(_BYTES & 0xC0 == 0x80, INSIDE, OTHER)).astype(np.uint8)


def _slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and bounds of about a megabyte of texts at a time; a longer text comes by itself."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


class Units:
    """Where units begin in consecutive texts, the text ``t`` being the bytes ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, begins: tuple[int, ...]):
        classes = _CLASSES[data]
        letters = classes == LETTER
        after = np.zeros(len(data) + 1, bool)
        after[1:] = letters
        after[bounds] = False
        classes[letters & ~after[:-1]] = FIRST_LETTER
        self.begins, self.starts, self.ends = begins, bounds[:-1], bounds[1:]
        self.classes = WaveletMatrix(classes, 2)
        self.before = self._begun(self.starts)
        self.total = self._begun(self.ends) - self.before

    def _begun(self, ends: np.ndarray) -> np.ndarray:
        return sum(self.classes.rank(c, ends) for c in self.begins)

    def after(self, units: np.ndarray) -> np.ndarray:
        """The byte at which each text's first so many units end."""
        low, high = self.starts.copy(), self.ends.copy()
        # The last place with no more units before it than asked for.
        while (open_ := low < high).any():
            middle = (low + high + 1) >> 1
            fits = self._begun(middle) - self.before <= units
            low, high = np.where(open_ & fits, middle, low), np.where(open_ & ~fits, middle - 1, high)
        return low

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Characters between two bytes of each text."""
        inside = self.classes.rank(INSIDE, end) - self.classes.rank(INSIDE, start)
        return end - start - inside


def _draws(doc_id: Column, seed: str) -> Column:
    """Four numbers of 32 bits from a hash of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)))


def move_middles(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: str = "1",
                 units: tuple[int, ...] = TOKENS) -> DataFrame:
    """The documents with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` for a text left
    whole, whose two lengths are null. Columns of the five names are replaced.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = marks
        for batch in batches:
            draws = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
            for row, data, bounds in _slices(batch.column("text")):
                found = Units(data, bounds, units)
                h = draws[row: row + len(found.total)]
                cuts = np.sort(h[:, :2] % (found.total + 1)[:, None], axis=1)
                first, second = found.after(cuts[:, 0]), found.after(cuts[:, 1])
                plain = (found.total == 0) | (h[:, 2] % 100 >= 100 - PLAIN_PERCENT)
                suffix_first = h[:, 3] % 100 < SUFFIX_FIRST_PERCENT
                held, outputs = data.tobytes(), []
                for t, (a, b, c, d) in enumerate(zip(found.starts.tolist(), first.tolist(), second.tolist(), found.ends.tolist())):
                    whole = held[a:d]
                    if plain[t] or any(mark in whole for mark in marks):
                        plain[t] = True
                        outputs.append(whole)
                    elif suffix_first[t]:
                        outputs.append(b"".join((s, held[c:d], p, held[a:b], m, held[b:c])))
                    else:
                        outputs.append(b"".join((p, held[a:b], s, held[c:d], m, held[b:c])))
                form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, len(plain)), pa.array(found.total), pa.array(form, pa.string()),
                     pa.array(found.characters(found.starts, first), mask=plain), pa.array(found.characters(first, second), mask=plain),
                     pa.array(outputs, pa.binary()).cast(pa.string())],
                    ["row", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    work = packed(documents, text=text, doc_id=doc_id)
    work = work.select("row", "text", _draws(F.col("doc_id"), seed).alias("draws"))
    schema = row_schema(work, "n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    return unpacked(work.mapInArrow(moved, schema), "n_units", "form", "prefix_chars", "middle_chars", "output")


def restored(output: Column, form: Column) -> Column:
    """The text that ``move_middles`` made an output of; marks tell the parts of a cut text apart."""
    def between(start: str, end: str) -> Column:
        begin = F.instr(output, start) + len(start)
        return F.substring(output, begin, F.instr(output, end) - begin)

    middle = F.substring(output, F.instr(output, MIDDLE) + len(MIDDLE), F.length(output))
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))
