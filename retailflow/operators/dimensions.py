"""Classic star-schema dimensions built from staging.

Every dimension is one ``groupBy`` with partial aggregation, so a customer or product
holding a large share of the rows is combined map-side before the shuffle. "Latest"
values use ``max_by`` over an ordering struct that carries the tie-breakers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key, day_of_week0
from ..sources.storage import materialize
from .keys import assign_surrogate_keys

# Customer segments by number of staged rows: at least 3 is High Value, at least 2 Mid Tier.
HIGH_VALUE_ORDERS = 3
MID_TIER_ORDERS = 2


def dim_date(spark: SparkSession, start: dt.date, end: dt.date, holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; ``holidays`` holds ``holiday_date``."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, max(days, 0), numPartitions=max(1, min(8, days // 4000 + 1))).select(d.alias("full_date"))
    if holidays is not None:
        # At most one row per calendar day, so this side is bounded by the date range.
        hol = holidays.select(F.col("holiday_date").alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
        base = base.join(F.broadcast(hol.withColumn("is_holiday", F.lit(True))), "full_date", "left")
    else:
        base = base.withColumn("is_holiday", F.lit(None).cast("boolean"))
    fd = F.col("full_date")
    return base.select(
        date_key(fd).alias("date_sk"),
        fd.alias("full_date"),
        F.dayofmonth(fd).alias("day_of_month"),
        F.dayname(fd).alias("day_name"),
        day_of_week0(fd).alias("day_of_week"),
        day_of_week0(fd).isin(0, 6).alias("is_weekend"),
        F.weekofyear(fd).alias("week_of_year"),
        F.month(fd).alias("month_number"),
        F.monthname(fd).alias("month_name"),
        F.monthname(fd).alias("month_short"),
        F.quarter(fd).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(fd).cast("string")).alias("quarter_label"),
        F.year(fd).alias("year_number"),
        F.concat(F.lit("Q"), F.quarter(fd).cast("string"), F.lit("-"), F.year(fd).cast("string")).alias("year_quarter"),
        F.date_format(fd, "yyyy-MM").alias("year_month"),
        F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
    )


def customer_attributes(stg: DataFrame) -> DataFrame:
    """Per customer id: latest clean name, purchase span, row count and segment (no key yet)."""
    agg = stg.groupBy("customer_id").agg(
        F.max_by("customer_name_clean", F.struct("order_date", "customer_name_clean")).alias("customer_name"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return agg.withColumn(
        "customer_segment",
        F.when(F.col("total_orders") >= HIGH_VALUE_ORDERS, "High Value")
        .when(F.col("total_orders") >= MID_TIER_ORDERS, "Mid Tier")
        .otherwise("Regular"),
    )


def dim_customer(stg: DataFrame, now: dt.datetime, existing: DataFrame | None = None) -> DataFrame:
    """Customer dimension; ids already in ``existing`` keep their ``customer_sk``.

    The per-customer aggregate is written once, so key assignment and the join read it
    instead of scanning staging again.
    """
    attrs = materialize(customer_attributes(stg))
    old = None if existing is None else existing.select("customer_id", "customer_sk")
    keys = assign_surrogate_keys(attrs, ["customer_id"], "customer_sk", old).drop("is_new")
    ts = F.lit(now).cast("timestamp_ntz")
    return attrs.join(keys, "customer_id").select(
        "customer_sk", "customer_id", "customer_name", "first_purchase_date", "last_purchase_date",
        "total_orders", "customer_segment", ts.alias("_created_at"), ts.alias("_updated_at"),
    )


def dim_product(stg: DataFrame, now: dt.datetime, existing: DataFrame | None = None) -> DataFrame:
    """Per product text: category of the latest order, unrounded mean unit price over all its rows.

    Names already in ``existing`` keep their ``product_sk``.
    """
    latest = F.max_by(F.struct("category", "category_upper"), F.struct("order_date", "category", "category_upper"))
    attrs = materialize(stg.groupBy(F.col("product").alias("product_name")).agg(
        latest.alias("_latest"),
        (F.sum("unit_price").cast("double") / F.count(F.lit(1))).alias("avg_unit_price"),
    ))
    old = None if existing is None else existing.select("product_name", "product_sk")
    keys = assign_surrogate_keys(attrs, ["product_name"], "product_sk", old).drop("is_new")
    return attrs.join(keys, "product_name").select(
        "product_sk", "product_name", F.col("_latest.category").alias("category"),
        F.col("_latest.category_upper").alias("category_upper"), "avg_unit_price",
        F.lit(now).cast("timestamp_ntz").alias("_created_at"),
    )


def dim_region(territories: DataFrame, now: dt.datetime) -> DataFrame:
    """Region dimension seeded from the territory lookup (name, group, country)."""
    seed = territories.select("region_name", "region_group", "country").dropDuplicates(["region_name"])
    keys = assign_surrogate_keys(seed, ["region_name"], "region_sk").drop("is_new")
    return seed.join(keys, "region_name").select(
        "region_sk", "region_name", "region_group", "country", F.lit(now).cast("timestamp_ntz").alias("_created_at"),
    )
