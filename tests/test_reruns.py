"""Loads, streams and quarantine that run again, are broken off, or get files late; and exact percentages.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailflow.functions.numbers import pct_of
from retailflow.operators.medallion import typed_payloads
from retailflow.operators.staging import profit_ratio
from retailflow.plans.medallion_queries import quarantine_new
from retailflow.operators.gold import SILVER_COLUMNS
from retailflow.sources.classic_feed import FIELD_NAMES
from retailflow.sources.storage import Store
from retailflow.streaming.classic_streams import start_file_ingest

LINE = "{}, 2024-05-01, CUST-1, Ann Lee, Lamp, Home, North, 10.00, 1, 2.00"


def landed(spark, *files):
    rows = [(*[v.strip() for v in LINE.format(name).split(",")], name, 2, dt.datetime(2024, 5, 2)) for name in files]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in FIELD_NAMES)
                                 + ", source_file string, line_number bigint, loaded_at timestamp")


def test_late_and_touched_files_are_loaded_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, store = f"{root}/landing", Store(spark, f"{root}/store")
    os.mkdir(landing)
    day = 86_400

    def land(name, age):
        with open(f"{landing}/{name}.csv", "w") as file:
            file.write(",".join(FIELD_NAMES) + "\n" + LINE.format(name).replace(", ", ",") + "\n")
        os.utime(f"{landing}/{name}.csv", (1_700_000_000 + age * day,) * 2)

    def ingest():
        start_file_ingest(spark, landing, store, f"{root}/checkpoint", {"availableNow": True})
        return sorted(r["order_id"] for r in store.read_all("raw_sales").collect())

    land("first", 0)
    land("newest", 30)
    assert ingest() == ["first", "newest"]
    land("late", 10)
    assert ingest() == ["first", "late", "newest"]
    os.utime(f"{landing}/first.csv", (1_700_000_000 + 40 * day,) * 2)
    assert ingest() == ["first", "late", "newest"]


def test_percentages_are_rounded_once(spark):
    rows = [("1234499.96", "10000000.00", 12.34), ("1.00", "3.00", 33.33), ("-0.05", "1000.00", -0.01), ("1.00", "0.00", None),
            ("0.00", "5.00", 0.0)]
    data = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b, _ in rows], "a decimal(28,2), b decimal(28,2)")
    assert [r[0] for r in data.select(pct_of(F.col("a"), F.col("b"))).collect()] == [r[2] for r in rows]


def test_a_ratio_that_does_not_fit_is_null(spark):
    data = spark.createDataFrame([(Decimal("0.01"), Decimal("9999999999999999"))], "sales decimal(18,2), profit decimal(18,2)")
    assert data.select(profit_ratio(F.col("sales"), F.col("profit"))).first()[0] is None


def test_only_top_level_keys_of_whole_objects_count(spark):
    payloads = ['{"meta":{"order_id":5},"order_id":"A-1"}', '{"order_id":7.10}', '{"order_id":"A-2"} trailing']
    data = spark.createDataFrame([("api", dt.datetime(2024, 5, 2), p) for p in payloads],
                                 "feed string, src_loaded_at timestamp_ntz, payload string")
    assert [r["order_id"] for r in typed_payloads(data).collect()] == ["A-1", "7.10", None]


def test_quarantine_takes_each_bad_row_once(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    now = dt.datetime(2024, 5, 3)

    def silver(*names):
        data = spark.createDataFrame([(n, now) for n in names], "row_hash string, at timestamp_ntz")
        known = {"row_hash": F.col("row_hash"), "event_ts": F.col("at"), "ingested_at": F.col("at")}
        return data.select(*(known.get(c, F.lit(None).cast("string")).alias(c) for c in SILVER_COLUMNS))

    quarantine_new(store, silver("b", "c"), now)
    assert store.read_all("quarantine").count() == 3  # two without an order id, one of them a repeat
    quarantine_new(store, silver("b", "c"), now)
    assert store.read_all("quarantine").count() == 3
    quarantine_new(store, silver("a", "b", "c"), now)
    held = store.read_all("quarantine")
    assert held.groupBy("rule_name").count().orderBy("rule_name").collect() == [("DUPLICATE_ORDER", 2), ("NOT_NULL_ORDER_ID", 3)]
    assert held.select("dq_id").distinct().count() == 5
