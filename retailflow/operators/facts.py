"""Classic fact table: one row per staged row with surrogate-key lookups.

Lookups are LEFT joins so a miss leaves a NULL key and keeps the row. The calendar
key needs no join: the date dimension holds every day of its range, so the key is the
``yyyymmdd`` of the order date when the date lies in the range, else NULL. The region
dimension is a fixed lookup (checked small before broadcasting). Customer and product
dimensions grow with the data, so their joins are left to adaptive execution, which
broadcasts them when their measured size is small and splits skewed customer keys
otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key

FACT_COLUMNS = [
    "order_id", "customer_id", "product_name", "region_name", "customer_sk", "product_sk", "region_sk",
    "date_sk", "sales_amount", "quantity_sold", "profit_amount", "unit_price", "profit_ratio",
]

# Lookups with at most this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def small_enough(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counts only up to ``limit + 1``)."""
    return df.limit(limit + 1).count() <= limit


def lookup_join(left: DataFrame, right: DataFrame, on, how: str = "left", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join that broadcasts ``right`` only after checking it is small."""
    return left.join(F.broadcast(right) if small_enough(right, limit) else right, on, how)


def fact_sales(stg: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_region: DataFrame,
               calendar_start: dt.date, calendar_end: dt.date, carry: list[str] | None = None) -> DataFrame:
    """Fact rows in the shape of ``FACT_COLUMNS`` (no ``fact_sk``/load time; see ``with_fact_lineage``).

    ``carry`` names further staging columns passed through after them.
    """
    carry = carry or []
    d = F.col("order_date")
    in_calendar = d.between(F.lit(calendar_start), F.lit(calendar_end))
    base = stg.select(
        "order_id", "customer_id", F.col("product").alias("product_name"), F.col("region").alias("region_name"),
        F.when(in_calendar, date_key(d)).alias("date_sk"),
        F.col("sales").alias("sales_amount"), F.col("quantity").alias("quantity_sold"),
        F.col("profit").alias("profit_amount"), "unit_price", "profit_ratio", *carry,
    )
    joined = (
        base.join(dim_customer.select("customer_id", "customer_sk"), "customer_id", "left")
        .join(dim_product.select("product_name", "product_sk"), "product_name", "left")
    )
    joined = lookup_join(joined, dim_region.select("region_name", "region_sk"), "region_name", "left")
    return joined.select(*FACT_COLUMNS, *carry)


def with_fact_lineage(fact: DataFrame, now: dt.datetime) -> DataFrame:
    """Add a distinct ``fact_sk`` and the load time, for the stored fact table."""
    return fact.select(
        F.monotonically_increasing_id().alias("fact_sk"), *FACT_COLUMNS,
        F.lit(now).cast("timestamp_ntz").alias("_load_timestamp"),
    )
