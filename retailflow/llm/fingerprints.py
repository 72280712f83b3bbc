"""Document fingerprints: bottom-k sketches of word shingles, as plain column expressions.

A sketch is the ascending array of the ``SKETCH_SIZE`` smallest 64-bit hashes of a text's distinct shingles.
The smallest hashes of two sketches together are a random sample of both texts' shingles, so resemblance,
containment and the number of distinct shingles follow from the sketches alone. The sketch of
several texts together is the bottom of their sketches' union: ``merged`` joins two of them, and
``merge_sketches`` any number for each group of a table.

Defined results: a null text counts as empty and has an empty sketch; two empty sketches are alike (1),
an empty and another are not (0); a text of fewer words than a shingle is one shingle; equal texts have equal
sketches; a sketch that is not full holds all shingles, so that its figures are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import named, packed, unpacked

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
SPACES = " \t\n\x0b\f\r"


def add_sketches(documents: DataFrame, text: str = "text", name: str = "sketch") -> DataFrame:
    """The documents with one more column ``name``, the sketch of their text; a column of that name is replaced."""
    work = packed(documents, text=text)
    trimmed = F.btrim(F.lower(F.coalesce("text", F.lit(""))), F.lit(SPACES))
    work = work.select("row", (trimmed != "").alias("any"), F.transform(F.split(trimmed, f"[{SPACES}]+"), lambda w: F.xxhash64(w)).alias("words"))
    # Two columns, as Spark would work out an expression inside a lambda function for every word.
    shingles = F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, SHINGLE_WORDS))))
    work = work.select("row", F.when(F.col("any"), F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1))).otherwise(0).alias("n"), shingles.alias("shingles"))
    return unpacked(work.select("row", _bottom(F.array_distinct(F.slice("shingles", 1, F.col("n")))).alias(name)), name)


def _bottom(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, SKETCH_SIZE)


def merged(one: Column, other: Column) -> Column:
    """The sketch of both texts together."""
    return _bottom(F.array_union(one, other))


def merge_sketches(table: DataFrame, group: list[str], sketch: str = "sketch") -> DataFrame:
    """One row for each group with the sketch of all its texts together.

    Hashes are made distinct by group and hash, and every task passes on at most ``SKETCH_SIZE`` of a group, so
    a group that holds most of the table costs no more than others. Groups without any shingle have an empty sketch.
    """
    keys = [named(c).alias(f"k{i}") for i, c in enumerate(group)]
    own = [f"k{i}" for i in range(len(group))]
    hashes = table.select(*keys, F.explode_outer(named(sketch)).alias("hash")).distinct()
    smallest = Window.partitionBy(*own).orderBy(F.asc_nulls_last("hash"))
    lowest = hashes.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= SKETCH_SIZE)
    sketches = lowest.groupBy(*own).agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
    return sketches.select(*(F.col(k).alias(c) for k, c in zip(own, group)), F.col("sketch").alias(sketch))


def _sample(one: Column, other: Column) -> Column:
    """The smallest hashes of both texts together, down from which both sketches are complete."""
    full = (F.size(one) == SKETCH_SIZE) | (F.size(other) == SKETCH_SIZE)
    return F.slice(F.sort_array(F.array_union(one, other)), 1, F.when(full, SKETCH_SIZE).otherwise(2 * SKETCH_SIZE))


def _share(part: Column, whole: Column) -> Column:
    return F.when(F.size(whole) == 0, F.lit(1.0)).otherwise(F.size(part) / F.size(whole))


def resemblance(one: Column, other: Column) -> Column:
    """Estimated share of the shingles of either text that both have, from 0 to 1."""
    sample = _sample(one, other)
    return _share(F.array_intersect(F.array_intersect(one, other), sample), sample)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second has, from 0 to 1; 1 if the sample has none of the first."""
    sample = F.array_intersect(part, _sample(part, whole))
    return _share(F.array_intersect(sample, whole), sample)


def distinct_shingles(sketch: Column) -> Column:
    """Estimated number of distinct shingles: how densely the sketch fills the range of hashes up to its last."""
    filled = (F.element_at(sketch, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketch) < SKETCH_SIZE, F.size(sketch).cast("double")).otherwise((SKETCH_SIZE - 1) / filled)


def printed(sketch: Column) -> Column:
    """The sketch as text: its hashes in hexadecimal digits, joined by dots."""
    return F.array_join(F.transform(sketch, F.hex), ".")
