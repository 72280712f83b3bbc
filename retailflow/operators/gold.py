"""Medallion gold layer: product, region and date dimensions, the sales fact, the
monthly mart, the quarantine copy, and the dashboard reports.

Fact lookups are inner joins on exact text, so rows without a current customer
version, a product or a region drop out. The date key is computed from the order date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import date_key
from ..functions.numbers import pct_of
from ..sources.storage import materialize
from .keys import assign_surrogate_keys, global_rank, ordered_row_number
from .medallion import SILVER_COLUMNS

GOLD_MONEY = "decimal(22,2)"
GOLD_FACT_COLUMNS = ["sales_sk", "order_id", "date_sk", "customer_sk", "product_sk", "region_sk", "customer_id",
                     "product_id", "region_code", "quantity", "sales_amount", "profit_amount", "event_ts"]
QUARANTINE_COLUMNS = ["dq_id", "rule_name", "order_id", "reason", "payload", "logged_at"]
# Timestamps inside JSON payloads keep their microseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def product_rows(silver: DataFrame) -> DataFrame:
    """One row per product id: name and category of its latest silver row (ties: greatest name, category)."""
    pick = F.max_by(F.struct("product_name", "category"), F.struct("event_ts", "product_name", "category"))
    return silver.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(pick.alias("_p")).select(
        "product_id", F.col("_p.product_name").alias("product_name"), F.col("_p.category").alias("category"))


def add_unseen_products(silver: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows to append to the product dimension: product ids it does not hold yet."""
    # Read several times for the keys, so written once.
    rows = materialize(product_rows(silver))
    if existing is not None:
        rows = rows.join(existing.select("product_id"), "product_id", "left_anti")
    old = None if existing is None else existing.select("product_id", "product_sk")
    keys = assign_surrogate_keys(rows, ["product_id"], "product_sk", old).where("is_new").drop("is_new")
    return rows.join(keys, "product_id").select("product_sk", "product_id", "product_name", "category")


def add_unseen_regions(silver: DataFrame, existing: DataFrame | None) -> DataFrame:
    codes = materialize(silver.where(F.col("region").isNotNull()).select(F.col("region").alias("region_code")).distinct())
    if existing is not None:
        codes = codes.join(existing.select("region_code"), "region_code", "left_anti")
    old = None if existing is None else existing.select("region_code", "region_sk")
    keys = assign_surrogate_keys(codes, ["region_code"], "region_sk", old).where("is_new").drop("is_new")
    return codes.join(keys, "region_code").select("region_sk", "region_code")


def gold_dim_date(spark: SparkSession, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """The calendar from ``start`` to ``end``; without dates, as silver without rows has none, it is empty."""
    days = (end - start).days + 1 if start and end else 0
    fd = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    base = spark.range(0, max(days, 0)).select(fd.alias("full_date"))
    d = F.col("full_date")
    return base.select(date_key(d).alias("date_sk"), d.alias("full_date"), F.year(d).alias("year"),
                       F.month(d).alias("month"), F.dayofmonth(d).alias("day"), F.monthname(d).alias("month_name"),
                       F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"))


def order_date_range(silver: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    r = silver.agg(F.min("order_date"), F.max("order_date")).first()
    return r[0], r[1]


def gold_fact(silver: DataFrame, history: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Fact rows of silver joined to the current customer version, product and region."""
    current = history.where("is_current").select("customer_id", "customer_sk")
    s = silver.select("order_id", "order_date", "customer_id", "product_id", F.col("region").alias("region_code"),
                      "quantity", "sales_amount", "profit_amount", "event_ts")
    joined = (s.join(current, "customer_id")
              .join(products.select("product_id", "product_sk"), "product_id")
              .join(regions.select("region_code", "region_sk"), "region_code"))
    return joined.select(
        F.monotonically_increasing_id().alias("sales_sk"), "order_id", date_key("order_date").alias("date_sk"),
        "customer_sk", "product_sk", "region_sk", "customer_id", "product_id", "region_code", "quantity",
        "sales_amount", "profit_amount", "event_ts")


def monthly_region_mart(fact: DataFrame, dates: DataFrame, regions: DataFrame) -> DataFrame:
    joined = fact.join(F.broadcast(dates.select("date_sk", "full_date")), "date_sk").join(
        regions.select("region_sk", F.col("region_code").alias("_code")), "region_sk")
    return joined.groupBy(F.trunc("full_date", "MM").alias("sales_month"), F.col("_code").alias("region_code")).agg(
        F.sum("sales_amount").cast(GOLD_MONEY).alias("revenue"),
        F.sum("profit_amount").cast(GOLD_MONEY).alias("profit"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def quarantine_rows(silver: DataFrame, now: dt.datetime, added: str | None = None) -> DataFrame:
    """Copies of silver rows with a NULL order id, and of all but the newest row per order id.

    Non-NULL order ids are unique in silver, so only the NULL-id rows can repeat; they
    form one group, numbered with a range-partitioned row number instead of one task.
    ``added`` names a column that marks the rows to copy; without it all are. A row's
    position always counts every row of the group.
    """
    columns = [F.col(c) for c in SILVER_COLUMNS]
    nulls = silver.where(F.col("order_id").isNull())
    marked = F.lit(True) if added is None else F.col(added)
    missing = nulls.where(marked).select(
        F.lit("NOT_NULL_ORDER_ID").alias("rule_name"), "order_id", F.lit("order_id is null").alias("reason"),
        F.to_json(F.struct(*columns), JSON_OPTIONS).alias("payload"))
    order = [F.col("event_ts").desc(), F.col("ingested_at").desc(), F.col("row_hash").asc()]
    dups = ordered_row_number(nulls, order, "rn").where((F.col("rn") > 1) & marked).select(
        F.lit("DUPLICATE_ORDER").alias("rule_name"), "order_id", F.lit("duplicate order_id in silver").alias("reason"),
        F.to_json(F.struct(*columns, F.col("rn")), JSON_OPTIONS).alias("payload"))
    return missing.unionByName(dups).withColumn("logged_at", F.lit(now).cast("timestamp_ntz"))


def number_quarantine(rows: DataFrame, base: int) -> DataFrame:
    return rows.select((F.lit(base + 1) + F.monotonically_increasing_id()).alias("dq_id"), "rule_name", "order_id",
                       "reason", "payload", "logged_at")


# ---- reports --------------------------------------------------------------------------

def gold_kpi_cards(fact: DataFrame) -> DataFrame:
    agg = fact.agg(F.sum("sales_amount").cast(GOLD_MONEY).alias("revenue"),
                   F.sum("profit_amount").cast(GOLD_MONEY).alias("profit"),
                   F.countDistinct("order_id").alias("orders"))
    aov = F.round(F.col("revenue") / F.when(F.col("orders") > 0, F.col("orders")), 2).cast("double")
    return agg.select("revenue", "profit", "orders", aov.alias("avg_order_value"))


def gold_top_products(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    g = fact.join(products.select("product_sk", "product_name"), "product_sk").groupBy("product_name").agg(
        F.sum("sales_amount").cast(GOLD_MONEY).alias("revenue"))
    return g.orderBy(F.col("revenue").desc(), F.col("product_name").asc()).limit(n)


def gold_region_performance(fact: DataFrame, regions: DataFrame) -> DataFrame:
    g = fact.drop("region_code").join(regions, "region_sk").groupBy("region_code").agg(
        F.sum("sales_amount").cast(GOLD_MONEY).alias("revenue"), F.sum("profit_amount").cast(GOLD_MONEY).alias("profit"))
    return g.orderBy(F.col("revenue").desc())


def gold_monthly_trend(fact: DataFrame, dates: DataFrame) -> DataFrame:
    return fact.join(F.broadcast(dates), "date_sk").groupBy("year", "month").agg(
        F.sum("sales_amount").cast(GOLD_MONEY).alias("monthly_revenue")).orderBy("year", "month")


def gold_customer_value(fact: DataFrame, history: DataFrame, dates: DataFrame, as_of: dt.date) -> DataFrame:
    joined = (fact.join(history.select("customer_sk", "customer_name"), "customer_sk")
              .join(F.broadcast(dates.select("date_sk", "full_date")), "date_sk"))
    return joined.groupBy("customer_name").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("sales_amount").cast(GOLD_MONEY).alias("lifetime_value"),
        F.datediff(F.lit(as_of), F.max("full_date")).cast("int").alias("recency_days"),
    )


def gold_customer_rfm(fact: DataFrame, history: DataFrame, dates: DataFrame, as_of: dt.date) -> DataFrame:
    from ..plans.classic_reports import rfm_segment

    joined = (fact.drop("customer_id").join(history.select("customer_sk", "customer_id", "customer_name"), "customer_sk")
              .join(F.broadcast(dates.select("date_sk", "full_date")), "date_sk"))
    m = joined.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("sales_amount").cast(GOLD_MONEY).alias("monetary"),
        F.datediff(F.lit(as_of), F.max("full_date")).cast("int").alias("recency_days"),
    )
    m = m.withColumn("rfm_segment", rfm_segment(F.col("monetary"), F.col("frequency"), F.col("recency_days")))
    return global_rank(m, "monetary", "revenue_rank").select(
        "customer_id", "customer_name", "frequency", "monetary", "recency_days", "rfm_segment", "revenue_rank")


def gold_reporting_table(fact: DataFrame, history: DataFrame, products: DataFrame, regions: DataFrame,
                         dates: DataFrame) -> DataFrame:
    f = fact.drop("customer_id", "product_id", "region_code")
    joined = (f.join(history.select("customer_sk", "customer_id", "customer_name"), "customer_sk", "left")
              .join(products.select("product_sk", "product_id", "product_name", "category"), "product_sk", "left")
              .join(regions.select("region_sk", "region_code"), "region_sk", "left")
              .join(F.broadcast(dates.select("date_sk", "full_date", "year", "month", "quarter")), "date_sk", "left"))
    return joined.select("order_id", "full_date", "year", "month", "quarter", "customer_id", "customer_name",
                         "product_id", "product_name", "category", "region_code", "quantity", "sales_amount",
                         "profit_amount", "event_ts")


def approx_customers_by_region_month(fact: DataFrame, regions: DataFrame, dates: DataFrame,
                                     rsd: float = 0.01) -> DataFrame:
    joined = (fact.drop("region_code").join(regions.select("region_sk", "region_code"), "region_sk")
              .join(F.broadcast(dates.select("date_sk", "full_date")), "date_sk"))
    return joined.groupBy(F.trunc("full_date", "MM").alias("sales_month"), "region_code").agg(
        F.sum("sales_amount").cast(GOLD_MONEY).alias("revenue"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
    )


def region_monthly_growth(mart: DataFrame) -> DataFrame:
    prev = F.lag("revenue").over(Window.partitionBy("region_code").orderBy("sales_month"))
    out = mart.select("sales_month", "region_code", "revenue", prev.alias("prev_revenue"))
    return out.withColumn("growth_pct", pct_of(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")))


def payload_key_drift(payloads: DataFrame, expected: list[str]) -> DataFrame:
    """Per feed and top-level key: payloads holding it; plus ``<invalid>`` rows for non-objects."""
    keys = F.json_object_keys("payload")
    valid = payloads.where(keys.isNotNull()).select("feed", F.explode(F.array_distinct(keys)).alias("key"))
    counted = valid.groupBy("feed", "key").agg(F.count(F.lit(1)).alias("payloads"))
    counted = counted.withColumn("expected", F.col("key").isin(expected))
    invalid = payloads.where(keys.isNull()).groupBy("feed").agg(F.count(F.lit(1)).alias("payloads")).select(
        "feed", F.lit("<invalid>").alias("key"), "payloads", F.lit(False).alias("expected"))
    return counted.unionByName(invalid)
