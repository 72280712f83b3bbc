"""Classic staging: clean and type raw sales rows.

One narrow ``where`` + ``select`` with no shuffle: rows with a non-blank order id and a
real Y-M-D date are kept (no deduplication), text gets its defaults and title case,
measures are parsed to decimals, and calendar parts and margin metrics are derived
from a date parsed once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd, quarter_year_label
from ..functions.numbers import MONEY, parse_money, parse_whole
from ..functions.text import title_case, trim_spaces

STAGING_COLUMNS = [
    "order_id", "order_date", "order_year", "order_month", "order_month_name", "order_quarter",
    "order_day_of_week", "customer_id", "customer_name", "customer_name_clean", "product", "category",
    "category_upper", "region", "sales", "quantity", "profit", "unit_price", "profit_ratio",
    "profit_margin_band", "is_profitable", "_load_timestamp", "_source_system", "_transform_version",
]

# Labels written on every staged row.
SOURCE_SYSTEM = "RETAIL_CSV"
TRANSFORM_VERSION = "v1.0"

# Margin bands by the unrounded profit ratio in percent: at least 30 is High, at least 15 Medium.
HIGH_MARGIN_PCT = 30
MEDIUM_MARGIN_PCT = 15


def margin_band(sales: Column, profit: Column) -> Column:
    ratio = F.lit(100) * profit / F.when(sales != 0, sales)
    return (
        F.when(sales == 0, F.lit("No Revenue"))
        .when(ratio >= HIGH_MARGIN_PCT, F.lit("High"))
        .when(ratio >= MEDIUM_MARGIN_PCT, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def unit_price(sales: Column, quantity: Column) -> Column:
    return F.when(quantity > 0, F.round(sales / quantity, 2)).otherwise(F.lit(0)).try_cast(MONEY)


def profit_ratio(sales: Column, profit: Column) -> Column:
    """Profit in percent of sales; NULL where it has too many digits for the column."""
    return F.when(sales > 0, F.round(F.lit(100) * profit / sales, 2)).otherwise(F.lit(0)).try_cast(MONEY)


def valid_row(order_id: Column, order_date: Column) -> Column:
    oid = trim_spaces(order_id)
    return oid.isNotNull() & (oid != "") & parse_ymd(order_date).isNotNull()


def calendar_parts(d: Column) -> list[Column]:
    return [
        F.year(d).alias("order_year"),
        F.month(d).alias("order_month"),
        F.monthname(d).alias("order_month_name"),
        quarter_year_label(d).alias("order_quarter"),
        F.dayname(d).alias("order_day_of_week"),
    ]


def stage_sales(raw: DataFrame, now: dt.datetime, carry: list[str] | None = None) -> DataFrame:
    """Staging rows of raw classic rows (ten text fields); ``now`` is the load time stamped on them.

    ``carry`` names extra input columns passed through unchanged after the staging columns.
    """
    carry = carry or []
    d = parse_ymd("order_date")
    typed = raw.where(valid_row(F.col("order_id"), F.col("order_date"))).select(
        F.upper(trim_spaces("order_id")).alias("order_id"),
        d.alias("order_date"),
        F.coalesce(F.col("customer_id"), F.lit("UNKNOWN")).alias("customer_id"),
        F.coalesce(F.col("customer_name"), F.lit("Unknown Customer")).alias("customer_name"),
        F.coalesce(F.col("product"), F.lit("Unknown Product")).alias("product"),
        F.coalesce(F.col("category"), F.lit("Uncategorized")).alias("category"),
        F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"),
        parse_money("sales").alias("sales"),
        parse_whole("quantity").alias("quantity"),
        parse_money("profit").alias("profit"),
        *carry,
    )
    return typed.select(
        "order_id",
        "order_date",
        *calendar_parts(F.col("order_date")),
        "customer_id",
        "customer_name",
        title_case("customer_name").alias("customer_name_clean"),
        "product",
        "category",
        F.upper("category").alias("category_upper"),
        title_case("region").alias("region"),
        "sales",
        "quantity",
        "profit",
        unit_price(F.col("sales"), F.col("quantity")).alias("unit_price"),
        profit_ratio(F.col("sales"), F.col("profit")).alias("profit_ratio"),
        margin_band(F.col("sales"), F.col("profit")).alias("profit_margin_band"),
        (F.col("profit") > 0).alias("is_profitable"),
        F.lit(now).cast("timestamp_ntz").alias("_load_timestamp"),
        F.lit(SOURCE_SYSTEM).alias("_source_system"),
        F.lit(TRANSFORM_VERSION).alias("_transform_version"),
        *carry,
    )

