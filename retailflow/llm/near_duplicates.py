"""Near-duplicate documents: MinHash with tensored banding, and exact comparison of what it finds.

Each document's set of word shingles gets two small collections of hash values, nine on either side.
A table key joins one value of the left with one of the right collection, so 81 tables need 36 MinHash
functions instead of 324. Two sets with a similarity of 0.8 meet in some table but for about one pair
in 5,000, more similar ones almost always.

Documents with the same set form one class and are compared once. A sketch of all table keys tells which ones can have
several classes; only these are moved. In each table one class of a key
stands for the others, so a key with many classes gives one pair for each of them. That is done twice:
first the same few classes are chosen wherever possible, which gathers large groups cheaply; then each key
chooses by itself, and only pairs that would still join two groups are compared. Keys that hold several
groups even then, as pages of one template do, hand their sets to an exact join: sets as similar as asked
share one of their rarest shingles. Comparison is on full sets.

Defined results: a text without words has an empty set and no links; a null id counts as larger than
any other; rows with the same id are linked only if their texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.facts import lookup_join
from ..sources.storage import materialize
from .components import connected_components
from .frames import named
from .key_sketch import may_be_frequent, ship_frequent_cells
from .shipping import ship, shipped
from .word_arrays import SPACED_WORD, Words, mix, word_slices

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Hash values in each of the two collections, and MinHash functions joined in one value.
COLLECTION = 9
JOINED = 2
#: Shingles are counted by the first bits of their hashes, to tell rare ones from common ones.
COUNTED_BITS = 20
#: So many sets are looked for in the scan of the texts; for more, texts move to their ids.
BROADCAST_SETS = 1_000_000
_LAST_ID = (1 << 63) - 1
# Odd multipliers, one for each MinHash function.
_FACTORS = np.random.default_rng(20).integers(1, 1 << 63, 2 * COLLECTION * JOINED, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in a row, and the bounds of each text's. A shorter text is one shingle."""
    starts, hashes = words.windows(size)
    text = words.text[starts]
    lengths = np.diff(words.first)
    for short in range(1, size):
        texts = np.flatnonzero(lengths == short)
        if len(texts):
            at, whole = words.windows(short)
            hashes = np.r_[hashes, whole[np.searchsorted(at, words.first[texts])]]
            text = np.r_[text, texts]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    distinct = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(hashes)]
    return hashes[distinct], np.searchsorted(text[distinct], np.arange(words.texts + 1))


def _profiles(texts: DataFrame, size: int) -> DataFrame:
    """For each text the size of its set, the set's fingerprint and its two collections of hash values."""
    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column("text"), SPACED_WORD, lower=True):
                sets, bounds = shingle_sets(words, size)
                counts = np.diff(bounds)
                some = np.flatnonzero(counts)
                prints, sides = np.zeros(words.texts, np.int64), np.zeros((words.texts, 2 * COLLECTION), np.int64)
                if len(some):
                    at = bounds[:-1][some]
                    prints[some] = np.add.reduceat(sets, at).view(np.int64)
                    least = [np.minimum.reduceat(sets * f, at) for f in _FACTORS]
                    for i in range(2 * COLLECTION):
                        value = least[JOINED * i]
                        for other in least[JOINED * i + 1: JOINED * (i + 1)]:
                            value = value * _FACTORS[0] + other
                        sides[some, i] = value.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(words.row, words.texts), batch.column("text_hash").slice(words.row, words.texts),
                     pa.array(counts), pa.array(prints), pa.FixedSizeListArray.from_arrays(pa.array(sides.ravel()), 2 * COLLECTION)
                     .cast(pa.list_(pa.int64()))], ["id", "text_hash", "n_shingles", "set", "sides"])

    return texts.select("id", "text_hash", "text").mapInArrow(
        profiled, "id bigint, text_hash bigint, n_shingles bigint, set bigint, sides array<bigint>")


def _keys_of(sides: pa.ListArray) -> np.ndarray:
    """The keys of each set in all tables, one row for each set."""
    sides = sides.flatten().to_numpy().view(np.uint64).reshape(-1, 2, COLLECTION)
    left, right = sides[:, 0, :, None] * _FACTORS[0], sides[:, 1, None, :] * _FACTORS[1]
    table = np.arange(COLLECTION ** 2, dtype=np.uint64).reshape(COLLECTION, COLLECTION)
    return mix(mix(left + right) + table).reshape(-1, COLLECTION ** 2)


def _ship_shared_keys(classes: DataFrame) -> str:
    """Bits that are set for every table key of several sets; most keys have one set only and need no further look."""
    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield _keys_of(batch.column(0)).ravel()

    return ship_frequent_cells(classes.select("sides"), keys, 2, classes.count() * COLLECTION ** 2)


def _table_keys(classes: DataFrame, shared: str) -> DataFrame:
    """(``set``, ``group``, ``n_shingles``, ``key``) of each set in each table where its key may have other sets."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shipped(shared)
        for batch in batches:
            keys = _keys_of(batch.column("sides"))
            row, table = np.nonzero(may_be_frequent(keys, bits))
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in ("set", "group", "n_shingles")),
                                              pa.array(keys[row, table].view(np.int64))], ["set", "group", "n_shingles", "key"])

    return classes.select("set", "group", "n_shingles", "sides").mapInArrow(keyed, "set bigint, group bigint, n_shingles bigint, key bigint")


def _grouped(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets with their ``group`` by ``groups`` (``node``, ``component``); a set without links is its own."""
    found = sets.drop("group").join(groups.withColumnRenamed("node", "set"), "set", "left")
    return found.withColumn("group", F.coalesce("component", "set")).drop("component")


def _contested(keys: DataFrame, sets: int) -> DataFrame:
    """The rows of keys that hold several groups and at least so many sets."""
    held = keys.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
    # Spark takes the keys for smaller than they are and would broadcast them.
    return keys.hint("merge").join(held.where((F.col("low") != F.col("high")) & (F.col("n") >= sets)).select("key"), "key", "left_semi")


def _candidates(keys: DataFrame, percent: int, order: Column) -> DataFrame:
    """Pairs (``a``, ``b``) of sets of two groups that share a table key and whose sizes allow the similarity.

    One set of each key, the first by ``order``, stands for all others.
    """
    chosen = keys.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min(F.struct(
        order.alias("order"), F.col("set").alias("other"), F.col("group").alias("other_group"), F.col("n_shingles").alias("n_other"))).alias("one"))
    pairs = keys.hint("merge").join(chosen.where("low <> high").select("key", "one.*"), "key").where("group <> other_group")
    small, large = F.least("n_other", "n_shingles"), F.greatest("n_other", "n_shingles")
    pairs = pairs.where(100 * small >= percent * large)
    return pairs.select(F.least("other", "set").alias("a"), F.greatest("other", "set").alias("b")).distinct()


def _texts_of(sets: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """(``set``, ``text``) with one text for each of the sets."""
    wanted = materialize(classes.select("set", "of.*").join(sets, "set", "left_semi"))
    found = lookup_join(texts, wanted, ["id", "text_hash"], "inner", BROADCAST_SETS)
    return materialize(found.groupBy("set").agg(F.first("text").alias("text")))


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """For each value of a hash's first bits, how many shingles of the texts' sets have it."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for words in word_slices(batch.column(0), SPACED_WORD, lower=True):
                total += np.bincount(_first_bits(shingle_sets(words, size)[0]), minlength=len(total))
        bits = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bits), pa.array(total[bits])], ["bits", "n"])

    sums = texts.select("text").mapInArrow(counted, "bits bigint, n bigint").groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[sums.column("bits").to_numpy()] = sums.column("n").to_numpy()
    return counts


def _first_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def _sharing_rare_shingles(sets: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs (``a``, ``b``) of sets (``set``, ``group``, ``text``) of two groups that can be similar enough.

    With shingles in one order for all sets, rare ones first, similar sets share a shingle near their
    beginnings: a set can miss only so many of its own. From the places of the first one they share follows how
    many they can share at most.
    """
    name = ship(sets.sparkSession, _shingle_counts(sets, size))

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shipped(name)
        for batch in batches:
            for words in word_slices(batch.column("text"), SPACED_WORD, lower=True):
                shingles, bounds = shingle_sets(words, size)
                n = np.diff(bounds)
                text = np.repeat(np.arange(words.texts), n)
                shingles = shingles[np.lexsort((shingles, counts[_first_bits(shingles)], text))]
                place = np.arange(len(shingles)) - bounds[text]
                begins = place <= (n + (-percent * n) // 100)[text]
                rows = pa.array(words.row + text[begins])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set").take(rows), batch.column("group").take(rows), pa.array(shingles[begins].view(np.int64)),
                     pa.array(n[text[begins]]), pa.array((n[text] - place)[begins])], ["set", "group", "shingle", "n", "left"])

    rows = materialize(sets.select("set", "group", "text").mapInArrow(
        beginnings, "set bigint, group bigint, shingle bigint, n bigint, left bigint"))
    # The largest group of a shingle needs no comparison within itself, so only the other groups' sets look for partners.
    largest = rows.groupBy("shingle", "group").count().groupBy("shingle").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    rows = materialize(rows.join(largest.select("shingle", "largest"), "shingle"))
    one, two = rows.where("group <> largest").alias("one"), rows.alias("two")
    enough = f"(100 + {percent}) * least(one.left, two.left) >= {percent} * (one.n + two.n)"
    pairs = one.join(two, F.expr(f"one.shingle = two.shingle AND one.group <> two.group AND (two.group = two.largest OR one.set < two.set) AND {enough}"))
    return pairs.select(F.least("one.set", "two.set").alias("a"), F.greatest("one.set", "two.set").alias("b")).distinct()


def _verified(candidates: DataFrame, classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for side in ("text_a", "text_b"):
                sides.append([sets[a:b] for words in word_slices(batch.column(side), SPACED_WORD, lower=True)
                              for sets, bounds in [shingle_sets(words, size)] for a, b in zip(bounds, bounds[1:])])
            both = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)], np.int64)
            either = np.array([len(a) + len(b) for a, b in zip(*sides)], np.int64) - both
            linked = pa.array(100 * both >= percent * either)
            yield batch.select(["a", "b"]).filter(linked)

    pairs = materialize(candidates)
    found = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), classes, texts)
    joined = pairs.join(found.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
    joined = joined.join(found.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b")
    return materialize(joined.select("a", "b", "text_a", "text_b").mapInArrow(compared, "a bigint, b bigint"))


def _groups(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(``id``, ``text_hash``, ``n_shingles``, ``set``, ``group``) of each row; the group is null for an empty set."""
    profiles = materialize(_profiles(texts, size))
    classes = materialize(profiles.where("n_shingles > 0").groupBy("set").agg(
        F.min(F.struct("id", "text_hash")).alias("of"), F.first("n_shingles").alias("n_shingles"), F.first("sides").alias("sides")))
    shared = _ship_shared_keys(classes)
    keys = materialize(_table_keys(classes.withColumn("group", F.col("set")), shared))
    links = _verified(_candidates(keys, percent, F.xxhash64("set")), classes, texts, size, percent)
    keys = materialize(_contested(_grouped(keys, connected_components(links)), 2))
    links = links.union(_verified(_candidates(keys, percent, F.xxhash64("key", "set")), classes, texts, size, percent))
    groups = connected_components(links)
    # Of two sets, one stood for the other.
    apart = materialize(_contested(_grouped(keys, groups), 3).select("set", "group").distinct())
    if not apart.isEmpty():
        pairs = _sharing_rare_shingles(apart.join(_texts_of(apart, classes, texts), "set"), size, percent)
        groups = connected_components(links.union(_verified(pairs, classes, texts, size, percent)))
    grouped = profiles.join(groups.select(F.col("node").alias("set"), "component"), "set", "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set"))
    return materialize(grouped.select("id", "text_hash", "n_shingles", "set", group.alias("group")))


def _identity(doc_id: str, text: str) -> list[Column]:
    """What tells rows apart: the id and, as ids can repeat, a hash of the text."""
    return [F.coalesce(named(doc_id).cast("bigint"), F.lit(_LAST_ID)).alias("id"), F.xxhash64(named(text)).alias("text_hash")]


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id among the documents that links lead to, itself included, and
    ``kept`` says that it is the document's own.
    """
    rows = _groups(documents.select(*_identity(doc_id, text), named(text).alias("text")), shingle_words, percent)
    first = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("first"))
    component = F.coalesce("first", "id")
    shown = lambda c: F.when(c != _LAST_ID, c)
    return rows.join(first, "group", "left").select(
        shown(F.col("id")).alias("doc_id"), "n_shingles", shown(component).alias("component_id"), (component == F.col("id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents with one of each group left, the one with the smallest id; of repeated rows one stays."""
    rows = _groups(documents.select(*_identity(doc_id, text), named(text).alias("text")), shingle_words, percent)
    kept = rows.groupBy(F.coalesce("group", F.xxhash64("id", "text_hash")).alias("group")).agg(
        F.min(F.struct("id", "text_hash")).alias("one")).select("one.*")
    whole = documents.select(F.struct(*(named(c).alias(c) for c in documents.columns)).alias("row"),
                             *_identity(doc_id, text))
    return whole.join(kept, ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")

