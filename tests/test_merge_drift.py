"""Comparisons of staging states; orders and changes are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retailflow.operators import cdc
from retailflow.operators.staging import stage_sales
from retailflow.sources.classic_feed import FIELD_NAMES

NOW = dt.datetime(2026, 1, 1)
TEXT = ", ".join(f"{n} string" for n in FIELD_NAMES)
CHANGES = f"{TEXT}, cdc_action string, is_update boolean, row_id string, change_seq bigint, changed_at timestamp_ntz"


def order(key, sales):
    return (key, "2024-01-01", "c", "n", "p", "k", "r", sales, "1", "0")


def drift(spark, landed, changes):
    raw = spark.createDataFrame(landed, TEXT)
    feed = spark.createDataFrame([(*row, action, update, "i", seq, NOW) for seq, action, update, row in changes], CHANGES)
    merged = cdc.apply_changes(stage_sales(raw, NOW), feed, NOW)
    found = [tuple(r) for r in cdc.merge_drift(merged, raw, feed, NOW).collect()]
    return sorted((k, m, r, int(a), int(b)) for k, m, r, a, b in found)


def test_orders_that_drifted(spark):
    landed = [order("same", "5"), order("same", "5"), order("updated", "1"), order("twice", "3"), order("twice", "3"), order("stale", "8")]
    assert drift(spark, landed, []) == []
    changes = [
        (1, "DELETE", True, order("updated", "1")), (1, "INSERT", True, order("updated", "2")),
        (1, "INSERT", True, order("updated", "2")),  # landed twice
        (2, "DELETE", False, order("twice", "3")),   # one of two equal rows goes, the merge drops both
        (3, "DELETE", True, order("stale", "7")), (3, "INSERT", True, order("stale", "9")),  # the old image is not what landed
        (4, "DELETE", False, order("unknown", "1")), (5, "INSERT", False, order("new", "4")), (6, "INSERT", False, order(None, "4")),
    ]
    assert drift(spark, landed, changes) == [("STALE", 1, 2, 9, 17), ("TWICE", 0, 1, 0, 3)]


def test_changed_values_of_copied_orders(spark):
    def state(*sales):
        return spark.createDataFrame([("o", Decimal(s)) for s in sales], "order_id string, sales decimal(18,2)")

    found = cdc.snapshot_value_diff(state(1, 1, 2), state(2, 2, 2, 1))
    assert sorted((int(r["sales_before"]), int(r["sales_after"]), int(r["difference"])) for r in found.collect()) == [(1, 2, 1)] * 6 + [(2, 1, -1)]


def test_no_changes_wait(spark):
    one = spark.createDataFrame([(*order("a", "1"), "INSERT", False, "i", 7, NOW)], CHANGES)
    assert [cdc.pending_summary(one, after).first()["waiting"] for after in (None, 7, 6)] == [False, False, True]
