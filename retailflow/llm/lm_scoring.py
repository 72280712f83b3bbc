"""Cross-entropy difference: how much better a model of good texts predicts a document than one of all texts.

Two word-bigram models share one vocabulary, order, smoothing and set of word pairs, and differ only in
the texts they were counted on. A document's score is the mean over its words of the target model's loss
minus the background model's; the lower, the more the document is like the target.

Words and pairs are counted over all texts. Both models know those that the target has at least five
times, so that it doesn't merely remember its own texts. Rarer words share one entry, rarer pairs fall back on
the probability of their second word.

A word's loss is a sum of three terms: one for the word, one for the word before it and one for the pair. So the
models are one table of terms that grows with the corpus, and a document's loss is the sum of what is found there.
The most frequent terms, up to a fixed size, are mapped into every executor's memory. If there are more, the keys that
a document has left are joined with the rest of the table.

Defined results: a null text, or one without words, has no words and null losses; without target texts
no word is known and all texts get one score; repeated rows are scored alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.facts import lookup_join
from ..sources.storage import materialize
from .frames import named, packed, row_schema, unpacked
from .key_sketch import may_be_frequent, ship_frequent_cells
from .shipping import least_frequent_shipped, ship, shipped
from .word_arrays import ALNUM_WORD, Words, word_slices

LEAST_IN_TARGET = 5
#: Imagined occurrences of the smoother distribution that are mixed into a word's own counts.
SMOOTHING = 50.0
#: Terms that every executor holds, 24 bytes each.
SHIPPED_TERMS = 1 << 21
#: So many ids of good documents are sent to all tasks, so that texts stay where they are.
BROADCAST_IDS = 1_000_000
#: Pairs that a task holds before it sums them.
_HELD_PAIRS = 1 << 21

# Stand-ins for a word in a pair: before a text's first word, and for the terms of single words.
START, ANY_BEFORE, ANY_AFTER = (np.uint64(0x9E3779B97F4A7C15 + i) for i in range(3))


def _signed(value: np.uint64) -> int:
    return int(value.astype(np.int64))


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return ((before << np.uint64(1)) | (before >> np.uint64(63))) ^ word


def _pair_key(before: Column, word: Column) -> Column:
    """The same as ``_pair_keys``."""
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(word)


def _before(words: Words) -> np.ndarray:
    """The word before each word of its text."""
    before = np.concatenate([words.hash[:1], words.hash[:-1]])
    before[words.first[:-1][np.diff(words.first) > 0]] = START
    return before


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First and second word of all pairs in a batch of texts; each word also follows ``ANY_BEFORE``."""
    for words in word_slices(batch.column(0), ALNUM_WORD, lower=True):
        yield np.concatenate([np.full(len(words.hash), ANY_BEFORE), _before(words)]), np.concatenate([words.hash, words.hash])


def _counted(texts: DataFrame, frequent: str) -> DataFrame:
    """(``before``, ``word``, ``n``): the pairs whose bit is set in ``frequent``, and all words together as one pair of stand-ins."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held, size, total = shipped(frequent), [], 0, 0

        def summed() -> pa.RecordBatch:
            before, word = (np.concatenate(side) for side in zip(*held))
            _, at, n = np.unique(_pair_keys(before, word), return_index=True, return_counts=True)
            return rows(before[at], word[at], n)

        def rows(before: np.ndarray, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(before.view(np.int64)), pa.array(word.view(np.int64)), pa.array(n)], ["before", "word", "n"])

        for batch in batches:
            for before, word in _pairs(batch):
                total += len(word) // 2
                often = may_be_frequent(_pair_keys(before, word), bits)
                held.append((before[often], word[often]))
                size += len(held[-1][0])
                if size >= _HELD_PAIRS:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()
        yield rows(np.array([ANY_BEFORE]), np.array([ANY_AFTER]), np.array([total]))

    pairs = texts.select("text").mapInArrow(counted, "before bigint, word bigint, n bigint")
    return pairs.groupBy("before", "word").agg(F.sum("n").alias("n"))


@dataclass
class Models:
    """Terms of both models. ``unknown`` is a rare word's loss under either; ``rest`` has the terms not shipped."""

    shipped: str
    rest: DataFrame | None
    unknown: tuple[float, float]


def _total(counts: DataFrame) -> int:
    """All words that were counted, those without a row of their own included."""
    return counts.where(F.col("word") == _signed(ANY_AFTER)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def train_models(background: DataFrame, target: DataFrame, least: int = LEAST_IN_TARGET, most_shipped: int = SHIPPED_TERMS) -> Models:
    """Both models; each table has a column ``text``."""
    def keys_of_texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (_pair_keys(*pair) for pair in _pairs(batch))

    def keys_of_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield _pair_keys(*(batch.column(c).to_numpy().view(np.uint64) for c in ("before", "word")))

    # Most pairs are rare and never leave their tasks, first those of the target, then those of all texts.
    size = target.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    often = ship_frequent_cells(target.select("text"), keys_of_texts, least, size // 32)
    own = materialize(_counted(target, often))
    known = own.where(F.col("n") >= least).select("before", "word", F.col("n").alias("target"))
    everywhere = ship_frequent_cells(known.select("before", "word"), keys_of_pairs, 1, known.count())
    counts = _counted(background, everywhere)
    total = F.col("word") == _signed(ANY_AFTER)
    counts = materialize(counts.join(known.where(~total), ["before", "word"], "left").where(F.col("target").isNotNull() | total))
    words = counts.where((F.col("before") == _signed(ANY_BEFORE)) & ~total)
    pairs = counts.where(F.col("before") != _signed(ANY_BEFORE))
    of_known = words.agg(F.count("*").alias("words"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("target", "n"))).first()
    all_words = {"target": _total(own), "n": _total(counts)}
    # One imagined occurrence of every known word and of the shared entry for all others.
    size = {c: all_words[c] + of_known["words"] + 1 for c in all_words}
    unknown = {c: -math.log((all_words[c] - of_known[c] + 1) / size[c]) for c in size}
    chance = {c: (F.col(f"{c}_of_word") + 1) / F.lit(float(size[c])) for c in size}

    words = words.select("word", *(F.col(c).alias(f"{c}_of_word") for c in size))
    of_word = words.select(_pair_key(F.lit(_signed(ANY_BEFORE)), F.col("word")).alias("key"), F.col("n_of_word").alias("count"),
                           *((-F.log(chance[c]) - unknown[c]).alias(c) for c in size))
    of_before = pairs.groupBy("before").agg(*(F.sum(c).alias(c) for c in size)).select(
        _pair_key(F.col("before"), F.lit(_signed(ANY_AFTER))).alias("key"), F.col("n").alias("count"),
        *(F.log((F.col(c) + SMOOTHING) / SMOOTHING).alias(c) for c in size))
    of_pair = pairs.join(words, "word").select(
        _pair_key(F.col("before"), F.col("word")).alias("key"), F.col("n").alias("count"),
        *((-F.log(1 + F.col(c) / (SMOOTHING * chance[c]))).alias(c) for c in size))
    terms = materialize(of_word.union(of_before).union(of_pair))

    frequent = F.col("count") >= least_frequent_shipped(terms, "count", most_shipped)
    table = terms.where(frequent).select("key", *size).toArrow()
    keys = table.column("key").to_numpy()
    order = np.argsort(keys)
    rows = np.stack([keys[order], *(table.column(c).to_numpy()[order].view(np.int64) for c in size)])
    rest = terms.where(~frequent)
    return Models(ship(background.sparkSession, rows), None if rest.isEmpty() else rest, tuple(unknown.values()))


def score_documents(documents: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``target_loss``, ``background_loss`` and their difference ``score``.

    Columns of the four names are replaced.
    """
    name, unknown, partial = models.shipped, models.unknown, models.rest is not None

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shipped(name)
        known, terms = table[0], table[1:].view(np.float64)
        for batch in batches:
            for words in word_slices(batch.column("text"), ALNUM_WORD, lower=True):
                n, before = np.diff(words.first), _before(words)
                sums, left = [n * loss for loss in unknown], []
                for keys in (_pair_keys(ANY_BEFORE, words.hash), _pair_keys(before, ANY_AFTER), _pair_keys(before, words.hash)):
                    keys = keys.view(np.int64)
                    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                    found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                    for model in range(2):
                        sums[model] = sums[model] + np.bincount(words.text[found], terms[model][at[found]], words.texts)
                    if partial:
                        left.append((words.text[~found], keys[~found]))
                columns = [batch.column("row").slice(words.row, words.texts), pa.array(n), *(pa.array(s) for s in sums)]
                if partial:
                    of, keys = (np.concatenate(side) for side in zip(*left))
                    order = np.argsort(of, kind="stable")
                    bounds = np.searchsorted(of[order], np.arange(words.texts + 1)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[order])))
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "target", "background", "left"][: len(columns)])

    work = packed(documents, text=text)
    schema = row_schema(work, "n_words bigint, target double, background double" + (", left array<bigint>" if partial else ""))
    sums = work.mapInArrow(summed, schema)
    if partial:
        sums = _with_rest(sums, models.rest)
    losses = [F.when(F.col("n_words") > 0, F.col(c) / F.col("n_words")) for c in ("target", "background")]
    sums = sums.select("row", "n_words", losses[0].alias("target_loss"), losses[1].alias("background_loss"), (losses[0] - losses[1]).alias("score"))
    return unpacked(sums, "n_words", "target_loss", "background_loss", "score")


def _with_rest(sums: DataFrame, rest: DataFrame) -> DataFrame:
    """Add the terms of the keys that were left, each counted once per document before it moves."""
    sums = materialize(sums.withColumn("at", F.monotonically_increasing_id()))
    keys = sums.select("at", F.explode("left").alias("key")).groupBy("at", "key").agg(F.count("*").alias("times"))
    more = keys.join(rest, "key").groupBy("at").agg(F.sum(F.col("times") * F.col("target")).alias("more_target"),
                                                    F.sum(F.col("times") * F.col("n")).alias("more_background"))
    added = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in ("target", "background")}
    return sums.join(more, "at", "left").withColumns(added)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents labelled as of good quality and not toxic."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select(named("doc_id")).distinct()
    return lookup_join(documents, good, "doc_id", "left_semi", BROADCAST_IDS)
