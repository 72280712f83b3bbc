"""An erasure leaves no trace of the customers in any stored table, changes no figure, and lasts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailflow.plans.customer_erasure import ERASED, erase_customers, reload_classic
from retailflow.sources.storage import Store, list_dirs, scratch_root
from retailflow.sources.tables import read_table

NOW = dt.datetime(2026, 1, 2)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erasure(spark, data_root, scale):
    feed, changes, *fixed = (read_table(spark, f"{data_root}/{scale}", t)
                             for t in ("order_feed", "order_changes", "holiday_calendar", "region_territories"))
    root = scratch_root(spark, "erasure-test")
    old = Store(spark, f"{root}/old")
    before = reload_classic(old, feed, changes, *fixed, NOW)
    # The account with most orders, one other and one that doesn't exist.
    gone = ["CUST-000000001", before.where("customer_id > 'CUST-000000002'").agg(F.min("customer_id")).first()[0], "nobody"]
    new = Store(spark, f"{root}/new")
    after = erase_customers(old, new, gone, *fixed, NOW)

    def rows(table):
        return Counter(tuple(r) for r in table.collect())

    unknown = {"customer_id": "UNKNOWN", "customer_name": "Unknown Customer", "customer_name_clean": "Unknown Customer"}
    hit = F.col("customer_id").isin(gone)
    expected = before.withColumns({c: F.when(hit, F.lit(v)).otherwise(F.col(c)) for c, v in unknown.items()})
    assert before.where(hit).count() > 0 and rows(after) == rows(expected)

    def holders(store):
        names = [t for t in list_dirs(spark, store.root) if t != ERASED]
        return {t for t in names for v in store.versions(t) if "customer_id" in store.read(t, v).columns
                and store.read(t, v).where(F.trim("customer_id").isin(gone)).count()}

    assert {"landed_lines", "raw_sales", "order_changes", "stg_sales", "dim_customer", "fact_sales"} <= holders(old)
    assert not holders(new)

    # The same files and changes again, and one file more that still names the customers.
    again = feed.where(F.trim("customer_id").isin(gone)).withColumn("source_file", F.lit("again.csv"))
    reloaded = reload_classic(new, feed.unionByName(again), changes, *fixed, NOW)
    assert not holders(new) and reloaded.count() > after.count()
    assert reload_classic(new, feed, changes, *fixed, NOW).count() == reloaded.count()
