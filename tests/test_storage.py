"""Versioned Parquet tables and bucketed copy-on-write tables."""

from __future__ import annotations

import os

from retailflow.sources.storage import BucketedTable, Store, scratch_root


def test_versions_skip_unfinished_attempts(spark):
    root = scratch_root(spark, "store-test")
    store = Store(spark, root)
    df = spark.range(10).withColumnRenamed("id", "n")
    store.write(df, "t")
    store.write(df.limit(3), "t")
    assert store.versions("t") == [0, 1] and store.latest_version("t") == 1
    # A folder of an attempt that died before finishing (made up for the test): never read.
    os.makedirs(f"{root}/t/v0000000002-unfinished")
    assert store.latest_version("t") == 1 and not store.exists("t", 2)
    assert store.read("t").count() == 3 and store.read("t", 0).count() == 10
    assert store.write(df.limit(5), "t", 2).count() == 5
    assert store.write(df, "t", 2).count() == 5  # a complete version is left as it is
    assert store.read_all("t").count() == 18


def test_a_bucket_is_one_file_however_many_tasks_had_its_rows(spark):
    table = BucketedTable(Store(spark, scratch_root(spark, "bucket-test")), "s", "n", 4)
    table.write(spark.range(1000).withColumnRenamed("id", "n").repartition(7), 0)
    assert len(table.read(0).inputFiles()) == 4 and table.read(0).count() == 1000


def test_bucketed_table_rewrites_only_touched_buckets(spark):
    store = Store(spark, scratch_root(spark, "bucket-test"))
    table = BucketedTable(store, "s", "coalesce(order_id, h)", 4)
    table.write(spark.createDataFrame([], "order_id string, h string, x int"), 0)
    assert table.read(0).count() == 0 and table.read(0).columns == ["order_id", "h", "x"]
    rows = [(f"o{i}", None, i) for i in range(20)] + [(None, "hash-a", 100)]
    table.write(spark.createDataFrame(rows, "order_id string, h string, x int"), 1, list(range(4)), previous=0)
    assert table.read(1).count() == 21
    bucket = table.read(1).where("order_id = 'o3'").select(table.bucket_of().alias("b")).first()["b"]
    kept = table.read(1, [bucket]).where("order_id <> 'o3' OR order_id IS NULL")
    table.write(kept, 2, [bucket], previous=1)
    after = table.read(2)
    assert after.count() == 20 and after.where("order_id = 'o3'").count() == 0
    assert table.manifest(2)[(bucket + 1) % 4] == table.manifest(1)[(bucket + 1) % 4]
