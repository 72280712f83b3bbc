"""Surrogate keys and global ranks without a single-task window.

A global ``row_number`` or ``rank`` runs in one task. Both helpers here split the
work by value instead: rows are placed in buckets, each bucket is numbered on its
own, and a small table of bucket sizes gives every bucket its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize


def assign_surrogate_keys(rows: DataFrame, key_cols: list[str], sk_col: str,
                          existing: DataFrame | None = None, buckets: int = 256) -> DataFrame:
    """Give each distinct natural key of ``rows`` an integer key.

    Keys already in ``existing`` (which holds ``key_cols`` and ``sk_col``) keep their value.
    New keys get distinct values above the existing maximum that depend only on the key
    values, never on partitioning: the bucket is a hash of the key, the number within
    the bucket follows key order, and the bucket's offset is the count of new keys in
    lower buckets. Returns ``key_cols + [sk_col, 'is_new']``.
    """
    keys = rows.select(*key_cols).distinct()
    base = 0
    if existing is not None:
        keys = keys.join(existing.select(*key_cols), key_cols, "left_anti")
        top = existing.agg(F.max(sk_col)).first()[0]
        base = int(top) if top is not None else 0
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")
    tagged = keys.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most ``buckets`` rows: a window over them is cheap and the result broadcasts safely.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in key_cols]))
    fresh = (
        tagged.withColumn("_rn", within)
        .join(F.broadcast(offsets), "_bucket")
        .select(*key_cols, (F.lit(base) + F.col("_offset") + F.col("_rn")).cast("bigint").alias(sk_col),
                F.lit(True).alias("is_new"))
    )
    if existing is None:
        return fresh
    kept = existing.select(*key_cols, F.col(sk_col).cast("bigint").alias(sk_col), F.lit(False).alias("is_new"))
    return kept.unionByName(fresh)


def global_rank(df: DataFrame, value: str, out: str, descending: bool = True, buckets: int = 64,
                rel_error: float = 0.001) -> DataFrame:
    """``rank()`` over all rows by ``value`` (ties share a rank, gaps follow), computed in parallel.

    Distinct values are counted first, so a value held by many rows costs one row. The
    distinct values are cut into ranges at approximate quantiles; each range is ranked
    in its own task and offset by the number of rows in the ranges above it. The input
    and the counts are each written once, since both are read more than once.
    """
    df = materialize(df)
    counted = materialize(df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_cnt")))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counted.select(F.col(value).cast("double").alias("_v")).approxQuantile("_v", probs, rel_error)
    cuts = sorted(set(c for c in cuts if c is not None))
    v = F.col(value).cast("double")
    # Bucket 0 holds the highest values when ranking descending.
    if cuts:
        above = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < v))
        bucket = (F.lit(len(cuts)) - above) if descending else above
    else:
        bucket = F.lit(0)
    order = F.col(value).desc() if descending else F.col(value).asc()
    tagged = counted.withColumn("_bucket", bucket.cast("int"))
    sizes = tagged.groupBy("_bucket").agg(F.sum("_cnt").alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    w = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        tagged.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
        .join(F.broadcast(offsets), "_bucket")
        .select(value, (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(out))
    )
    return df.join(ranked, value, "left")


def value_at_max(value: Column, *order: Column) -> Column:
    """The value of the row with the greatest ``order`` tuple (a partial aggregate, so a hot key costs nothing)."""
    return F.max_by(value, F.struct(*order))


def ordered_row_number(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """``row_number()`` over all rows of ``df`` in ``order``, without a single-task window.

    Rows are range-partitioned on the ordering and sorted within each partition; a
    small table of partition sizes gives each partition its offset. The numbered
    intermediate is written once so both passes see the same rows.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_seq"))
    tagged = materialize(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    offsets = sizes.select(
        "_part", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int"))
    return numbered.drop("_part", "_seq", "_first", "_offset")
