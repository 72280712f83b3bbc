"""Company-wide sales over small facts that are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from retailflow.plans.company_mart import write_company_mart
from retailflow.sources.storage import Store


def test_both_tracks_meet_in_one_mart(spark):
    classic = spark.createDataFrame(
        [("o1", 20240105, " east ", "Lamp", 10, 4, 1), ("o1", 20240120, "East", "LAMP ", 5, 1, 1), (None, None, None, "  ", 7, 0, 2)],
        "order_id string, date_sk int, region_name string, product_name string, sales_amount int, profit_amount int, quantity_sold bigint")
    medallion = spark.createDataFrame(
        [("o1", 20240131, "EAST", "p1", 20, 2, 3), ("o2", 20240201, "EAST", "p2", 1, 1, 1)],
        "order_id string, date_sk int, region_code string, product_id string, sales_amount int, profit_amount int, quantity bigint")
    products = spark.createDataFrame([("p1", "lamp"), ("p2", None)], "product_id string, product_name string")
    store = Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for _ in range(2):
        mart = write_company_mart(store, classic, medallion, products)
    d = Decimal
    assert sorted(map(tuple, mart.collect()), key=repr) == sorted([
        (dt.date(2024, 1, 1), "EAST", "LAMP", d(35), d(15), d(20), d(7), 5, 2),
        (dt.date(2024, 2, 1), "EAST", "UNKNOWN PRODUCT", d(1), d(0), d(1), d(1), 1, 1),
        (None, "UNKNOWN", "UNKNOWN PRODUCT", d(7), d(7), d(0), d(0), 2, 0)], key=repr)
    assert store.read("company_sales").count() == 5
