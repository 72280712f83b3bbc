"""CSV files of the classic feed; their lines are made up for the tests."""

from __future__ import annotations

import gzip
import os
import tempfile

from retailflow.sources.classic_feed import CSV_OPTIONS, CSV_SCHEMA, FIELD_NAMES, csv_lines, number_csv_lines
from retailflow.sources.storage import Store
from retailflow.streaming.classic_streams import load_archive, start_file_ingest

HEADER = ",".join(FIELD_NAMES)


def test_one_file_is_numbered_by_many_tasks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, lines in (("long", 5000), ("short", 3)):
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write("\n".join([HEADER, *(f"{name}-{i},2024-01-01" + ",x" * (i % 12) for i in range(2, lines + 2))]))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        scan = spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).csv(folder)
        assert scan.rdd.getNumPartitions() > 5
        numbered = number_csv_lines(csv_lines(scan)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(numbered) == 5003
    assert all(r["order_id"] == f"{r['source_file'][:-4]}-{r['line_number']}" for r in numbered)


def test_the_stream_goes_on_where_the_archive_ends(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, store = f"{root}/landing", Store(spark, f"{root}/store")
    os.mkdir(landing)

    def land(name, *lines, opened=open):
        with opened(f"{landing}/{name}", "wt") as file:
            file.write("\n".join([HEADER, *lines]) + "\n")

    def loaded():
        return sorted((r["_file_name"], r["_row_number"], r["order_id"], r["profit"]) for r in store.read_all("raw_sales").collect())

    land("a.csv", "a1,2024-01-01", ",2024-01-01", "a3,2024-01-01,c,n,p,k,r,1,2,3,extra")
    land("b.csv.gz", "b1,2024-01-01", opened=gzip.open)
    archive = [("a.csv", 1, "a1", None), ("a.csv", 3, "a3", "3"), ("b.csv.gz", 1, "b1", None)]
    for _ in range(2):
        load_archive(spark, landing, store, f"{root}/checkpoint")
        assert loaded() == archive
    land("c.csv", "c1,2024-01-01")
    start_file_ingest(spark, landing, store, f"{root}/checkpoint", {"availableNow": True})
    assert loaded() == [*archive, ("c.csv", 1, "c1", None)]
    # Even a stream with a checkpoint of its own loads no file again.
    start_file_ingest(spark, landing, store, f"{root}/another", {"availableNow": True})
    assert loaded() == [*archive, ("c.csv", 1, "c1", None)]
    assert [r["_reject_reason"] for r in store.read_all("raw_rejects").collect()] == ["order_id is NULL"]


def test_many_small_files_are_loaded_in_one_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{root}/landing")
    for i in range(30):
        with open(f"{root}/landing/{i}.csv", "w") as file:
            file.write(f"{HEADER}\no{i},2024-01-01\n")
    store = Store(spark, f"{root}/store")
    start_file_ingest(spark, f"{root}/landing", store, f"{root}/checkpoint", {"availableNow": True})
    assert len(store.versions("load_log")) == 1
    assert sorted(r["order_id"] for r in store.read_all("raw_sales").collect()) == sorted(f"o{i}" for i in range(30))


def test_the_stream_takes_what_came_after_the_archive_in_one_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{root}/landing")
    store = Store(spark, f"{root}/store")
    for part, load in (("old", load_archive), ("new", lambda *args: start_file_ingest(*args, {"availableNow": True}))):
        for i in range(12):
            with open(f"{root}/landing/{part}{i}.csv", "w") as file:
                file.write(f"{HEADER}\n{part}{i},2024-01-01,c\n")
        load(spark, f"{root}/landing", store, f"{root}/checkpoint")
    assert len(store.versions("load_log")) == 2
    assert store.read_all("raw_sales").select("order_id").distinct().count() == store.read_all("raw_sales").count() == 24


def test_files_are_not_looked_up_by_a_task_each(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{root}/landing")
    for i in range(150):
        with open(f"{root}/landing/{i}.csv", "w") as file:
            file.write(f"{HEADER}\no{i},2024-01-01\n")
    tracker, store = spark.sparkContext.statusTracker(), Store(spark, f"{root}/store")
    before = {s for s in range(20_000) if tracker.getStageInfo(s)}
    load_archive(spark, f"{root}/landing", store, f"{root}/checkpoint")
    assert store.read_all("raw_sales").count() == 150
    stages = [tracker.getStageInfo(s) for s in range(20_000) if s not in before]
    assert 1 < max(s.numTasks for s in stages if s) < 150
