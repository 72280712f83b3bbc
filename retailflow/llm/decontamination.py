"""Benchmark passages in documents: a prefix-filtered join of word windows.

Every run of 13 words of a benchmark item is a window; a shorter item is one window. Seen as a set
of three-word shingles, a window lies in a document only if all its shingles do, so one necessary
shingle is enough to find it: the one that is rarest in the corpus. The place of that shingle fixes
where the window would start, which must leave room for it inside the document; then its words are
compared one by one.

The benchmark is read in blocks of a bounded size that are shipped to the executors, and documents
are never shuffled. Words are compared by 64-bit hashes.

Defined results: a null text, or one without words, has no words and no hits; an item without words
has no window; repeated items are found together; an empty benchmark contaminates nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import named, packed, row_schema, unpacked
from .shipping import ship, shipped
from .word_arrays import ALNUM_WORD, Words, word_slices

WINDOW = 13
SHINGLE = 3
#: Words of the benchmark that are held in memory together.
BLOCK_WORDS = 1 << 21
_FILTER_BITS = np.uint64((1 << 20) - 1)


class Windows:
    """The distinct windows of a block of items, kept in one array of 64-bit numbers.

    ``words`` holds the items' word hashes in a row; a window is ``words[start:start + length]``, and
    ``key`` is the hash of its necessary shingle, ``offset`` words into it. Windows are in the order of keys.
    """

    FIELDS = ("words", "start", "length", "key", "offset", "owner_bounds", "owners")

    def __init__(self, whole: np.ndarray):
        ends = len(self.FIELDS) + np.cumsum(whole[: len(self.FIELDS)]).astype(np.int64)
        parts = [whole[end - int(size): end] for end, size in zip(ends, whole)]
        self.words, self.start, self.length, self.key, self.offset, self.owner_bounds, self.owners = (
            p if name in ("words", "key") else p.astype(np.int64) for name, p in zip(self.FIELDS, parts))
        self.filter = np.zeros(int(_FILTER_BITS) + 1, bool)
        self.filter[self.key & _FILTER_BITS] = True

    @staticmethod
    def store(*parts: np.ndarray) -> np.ndarray:
        return np.concatenate([np.array([len(p) for p in parts], np.uint64), *(p.astype(np.uint64) for p in parts)])


def _item_windows(items: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and item of each window, repeated ones included."""
    sizes = np.diff(items.first)
    starts, _ = items.windows(WINDOW)
    short = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
    return (np.r_[starts, items.first[short]], np.r_[np.full(len(starts), WINDOW), sizes[short]],
            np.r_[items.text[starts], short])


def _shingles(words: Words, size: int) -> np.ndarray:
    """Hash of the shingle at each word; 0 where it would leave the text."""
    hashes = np.zeros(len(words.hash), np.uint64)
    starts, found = words.windows(size)
    hashes[starts] = found
    return hashes


def _shingle_counts(documents: DataFrame, sizes: dict[int, np.ndarray]) -> dict[int, dict[int, int]]:
    """How often the given shingles (ascending hashes, by size) occur in all documents."""
    spark = documents.sparkSession
    names = {size: ship(spark, hashes) for size, hashes in sizes.items()}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {size: np.array(shipped(name)) for size, name in names.items()}
        total = {size: np.zeros(len(hashes), np.int64) for size, hashes in wanted.items()}
        seen = {size: np.zeros(int(_FILTER_BITS) + 1, bool) for size in wanted}
        for size, hashes in wanted.items():
            seen[size][hashes & _FILTER_BITS] = True
        for batch in batches:
            for words in word_slices(batch.column(0), ALNUM_WORD, lower=True):
                for size, hashes in wanted.items():
                    found = words.windows(size)[1]
                    found = found[seen[size][found & _FILTER_BITS]]
                    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                    total[size] += np.bincount(at[hashes[at] == found], minlength=len(hashes))
        for size, counts in total.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), size, np.int32)), pa.array(some),
                                              pa.array(counts[some])], ["size", "place", "n"])

    parts = documents.select("text").mapInArrow(counted, "size int, place bigint, n bigint")
    counts = {size: np.zeros(len(hashes), np.int64) for size, hashes in sizes.items()}
    for row in parts.groupBy("size", "place").agg(F.sum("n").alias("n")).collect():
        counts[row["size"]][row["place"]] = row["n"]
    return counts


def _block_windows(texts: list[str], documents: DataFrame) -> np.ndarray | None:
    """The stored ``Windows`` of a block of items, each with its rarest shingle; None without any word."""
    slices = list(word_slices(pa.array(texts, pa.large_string()), ALNUM_WORD, lower=True))
    firsts = np.cumsum([0, *(len(s.hash) for s in slices)])
    items = Words(0, np.concatenate([s.first[:-1] + at for s, at in zip(slices, firsts)] + [firsts[-1:]]),
                  np.concatenate([s.text + s.row for s in slices]), np.concatenate([s.hash for s in slices]))
    start, length, item = _item_windows(items)
    if not len(start):
        return None
    # Equal windows are stored once, with all the items that have them.
    whole = np.zeros(len(start), np.uint64)
    for size in np.unique(length):
        whole[length == size] = _shingles(items, int(size))[start[length == size]]
    _, first, same = np.unique(np.c_[whole, length.astype(np.uint64)], axis=0, return_index=True, return_inverse=True)
    owned = np.unique(np.c_[same.ravel(), item], axis=0)
    start, length = start[first], length[first]
    shingle = np.minimum(length, SHINGLE)
    hashes = {int(size): _shingles(items, int(size)) for size in np.unique(shingle)}
    known = {size: np.unique(h[h != 0]) for size, h in hashes.items()}
    counts = _shingle_counts(documents, known)
    key, offset = np.zeros(len(start), np.uint64), np.zeros(len(start), np.int64)
    for size, all_hashes in hashes.items():
        rarity = counts[size][np.minimum(np.searchsorted(known[size], all_hashes), len(known[size]) - 1)]
        for one in np.unique(length[shingle == size]):
            at = np.flatnonzero(length == one)
            places = start[at][:, None] + np.arange(one - size + 1)
            offset[at] = np.argmin(rarity[places], axis=1)
            key[at] = all_hashes[start[at] + offset[at]]
    order = np.argsort(key)
    owners = [owned[slice(*np.searchsorted(owned[:, 0], [w, w + 1])), 1] for w in order]
    return Windows.store(items.hash, start[order], length[order], key[order], offset[order],
                         np.cumsum([0, *map(len, owners)]), np.concatenate(owners))


def _occurrences(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Start word and window of every occurrence in these texts."""
    starts, found = [], []
    shingle = np.minimum(windows.length, SHINGLE)
    for size in np.unique(shingle):
        at, hashes = words.windows(int(size))
        maybe = windows.filter[hashes & _FILTER_BITS]
        at, hashes = at[maybe], hashes[maybe]
        low, high = np.searchsorted(windows.key, hashes, "left"), np.searchsorted(windows.key, hashes, "right")
        at = np.repeat(at, high - low)
        window = np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low) + np.arange(len(at))
        text, start = words.text[at], at - windows.offset[window]
        fits = (shingle[window] == size) & (start >= words.first[text]) & (start + windows.length[window] <= words.first[text + 1])
        start, window = start[fits], window[fits]
        for i in range(WINDOW):
            there = np.minimum(start + i, len(words.hash) - 1)
            word = windows.words[np.minimum(windows.start[window] + i, len(windows.words) - 1)]
            same = (words.hash[there] == word) | (i >= windows.length[window])
            start, window = start[same], window[same]
        starts.append(start)
        found.append(window)
    return np.concatenate(starts), np.concatenate(found)


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list[str], list[str]]]:
    """Item ids and texts, as many at a time as fit in memory."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(named(item_id).cast("string").alias("id"), named(text).alias("text")).toLocalIterator():
        ids.append(row["id"] or "")
        texts.append(row["text"] or "")
        size += len(texts[-1]) // 4 + 1
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``n_hit`` (words inside benchmark windows) and ``items``.

    ``items`` are the ids, as strings in ascending order, of the items with a window in the text.
    Columns of the three names are replaced.
    """
    spark = documents.sparkSession
    work = packed(documents, text=text)
    blocks = []
    for ids, texts in _blocks(benchmark, item_id, item_text):
        stored = _block_windows(texts, work)
        if stored is not None:
            blocks.append((ids, ship(spark, stored)))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[str, Windows] | None = None
        for batch in batches:
            n_words, n_hit, items = [], [], []
            for words in word_slices(batch.column("text"), ALNUM_WORD, lower=True):
                edges = np.zeros(len(words.hash) + 1, np.int64)
                found: list[set[str]] = [set() for _ in range(words.texts)]
                for ids, name in blocks:
                    if last is None or last[0] != name:
                        last = name, Windows(shipped(name))
                    windows = last[1]
                    start, window = _occurrences(words, windows)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + windows.length[window], -1)
                    for t, w in np.unique(np.c_[words.text[start], window], axis=0).tolist():
                        found[t].update(ids[o] for o in windows.owners[windows.owner_bounds[w]: windows.owner_bounds[w + 1]])
                hit = np.cumsum(edges)[:-1] > 0
                n_words.append(np.diff(words.first))
                n_hit.append(np.bincount(words.text[hit], minlength=words.texts))
                items.extend(sorted(f) for f in found)
            if n_words:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_hit)),
                     pa.array(items, pa.list_(pa.string()))], ["row", "n_words", "n_hit", "items"])

    schema = row_schema(work, "n_words bigint, n_hit bigint, items array<string>")
    return unpacked(work.mapInArrow(joined, schema), "n_words", "n_hit", "items")
