"""Business reports over the classic star schema.

Each report joins the fact only to the dimensions it reads, inner on surrogate keys,
so fact rows with a NULL or unmatched key drop out of that report. Windows over the
aggregated result run on few rows (regions, months, quarters, the top ``n``);
customer-level ranks use the parallel ``global_rank``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import months_between_starts
from ..functions.numbers import pct_of
from ..operators.keys import global_rank
from .classic_star import ClassicStar

MONEY_SUM = "decimal(28,2)"

# Default evaluation day for recency.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

# RFM rules in order, first match wins: (monetary >=, frequency >=) for Champions,
# (monetary >=, recency <=) for Loyal Customers, recency <= for New Customers with one order,
# recency >= for At Risk; everything else is Potential Loyalist.
CHAMPION_MONETARY, CHAMPION_FREQUENCY = 400, 2
LOYAL_MONETARY, LOYAL_RECENCY_DAYS = 200, 60
NEW_RECENCY_DAYS = 30
AT_RISK_RECENCY_DAYS = 90


def mean2(c: str | Column) -> Column:
    """round(mean, 2) as double, from the exact decimal sum and the row count."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(F.try_divide(F.sum(c), F.count(c)), 2).cast("double")


def money_sum(c: str) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def rfm_segment(m: Column, f: Column, r: Column) -> Column:
    return (
        F.when((m >= CHAMPION_MONETARY) & (f >= CHAMPION_FREQUENCY), "Champions")
        .when((m >= LOYAL_MONETARY) & (r <= LOYAL_RECENCY_DAYS), "Loyal Customers")
        .when((r <= NEW_RECENCY_DAYS) & (f == 1), "New Customers")
        .when(r >= AT_RISK_RECENCY_DAYS, "At Risk")
        .otherwise("Potential Loyalist")
    )


def _with_product(star: ClassicStar, fact: DataFrame | None = None) -> DataFrame:
    fact = star.fact if fact is None else fact
    return fact.join(star.dim_product.select("product_sk", F.col("product_name").alias("p_name"), "category"), "product_sk")


def _with_date(star: ClassicStar, fact: DataFrame) -> DataFrame:
    # The calendar is bounded by its date range, so it is always broadcast.
    cal = star.dim_date.select("date_sk", "full_date", "year_number", "month_number", "month_name", "year_month",
                               "year_quarter", "day_of_week", "day_name", "is_holiday", "is_weekend")
    return fact.join(F.broadcast(cal), "date_sk")


def _with_region(star: ClassicStar, fact: DataFrame) -> DataFrame:
    return fact.join(F.broadcast(star.dim_region.select("region_sk", F.col("region_name").alias("r_name"))), "region_sk")


def top_products(star: ClassicStar, n: int = 10) -> DataFrame:
    grouped = _with_product(star).groupBy(F.col("p_name").alias("product_name"), "category").agg(
        money_sum("sales_amount").alias("total_revenue"),
        F.sum("quantity_sold").cast("bigint").alias("total_units"),
        money_sum("profit_amount").alias("total_profit"),
        mean2("profit_ratio").alias("avg_profit_pct"),
        F.countDistinct("order_id").alias("number_of_orders"),
    )
    # Every group ranked above a top-n row is itself in the top n, so ranking after the
    # limit gives the global rank without a single-task window over all products.
    top = grouped.orderBy(F.col("total_revenue").desc(), "product_name", "category").limit(n)
    return top.withColumn("overall_rank", F.rank().over(Window.orderBy(F.col("total_revenue").desc())).cast("int"))


def region_performance(star: ClassicStar) -> DataFrame:
    grouped = _with_region(star, star.fact).groupBy(F.col("r_name").alias("region_name")).agg(
        F.countDistinct("order_id").alias("total_orders"),
        money_sum("sales_amount").alias("total_revenue"),
        money_sum("profit_amount").alias("total_profit"),
        mean2("profit_ratio").alias("avg_profit_margin_pct"),
    )
    everything = Window.partitionBy()
    return grouped.select(
        "region_name", "total_orders", "total_revenue", "total_profit",
        pct_of(F.col("total_revenue"), F.sum("total_revenue").over(everything)).alias("revenue_pct_of_total"),
        "avg_profit_margin_pct",
        F.rank().over(Window.orderBy(F.col("total_profit").desc())).cast("int").alias("profit_rank"),
    ).orderBy(F.col("total_profit").desc())


def monthly_trend(star: ClassicStar) -> DataFrame:
    grouped = _with_date(star, star.fact).groupBy("year_number", "month_number", "month_name", "year_month").agg(
        F.countDistinct("order_id").alias("orders_count"),
        money_sum("sales_amount").alias("monthly_revenue"),
        money_sum("profit_amount").alias("monthly_profit"),
        mean2("profit_ratio").alias("avg_profit_margin"),
    )
    prev = F.lag("monthly_revenue").over(Window.orderBy("year_number", "month_number"))
    out = grouped.withColumn("prev_month_revenue", prev)
    growth = pct_of(F.col("monthly_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue"))
    return out.withColumn("mom_growth_pct", growth).orderBy("year_number", "month_number")


def customer_metrics(star: ClassicStar) -> DataFrame:
    cust = star.dim_customer.select("customer_sk", "customer_id", "customer_name", "customer_segment")
    joined = _with_date(star, star.fact.drop("customer_id").join(cust, "customer_sk"))
    return joined.groupBy("customer_id", "customer_name", "customer_segment").agg(
        F.countDistinct("order_id").alias("frequency"),
        money_sum("sales_amount").alias("monetary"),
        F.max("full_date").alias("last_order_date"),
    )


def customer_rfm(star: ClassicStar, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    m = customer_metrics(star).withColumn("recency_days", F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int"))
    seg = rfm_segment(F.col("monetary"), F.col("frequency"), F.col("recency_days"))
    ranked = global_rank(m.withColumn("rfm_segment", seg), "monetary", "revenue_rank")
    return ranked.select("customer_id", "customer_name", "frequency", "monetary", "recency_days", "customer_segment",
                         "rfm_segment", "revenue_rank")


def category_quarter_share(star: ClassicStar) -> DataFrame:
    grouped = _with_date(star, _with_product(star)).groupBy("year_quarter", "category").agg(
        money_sum("sales_amount").alias("revenue"),
        money_sum("profit_amount").alias("profit"),
        F.countDistinct("order_id").alias("orders"),
    )
    quarter_total = F.sum("revenue").over(Window.partitionBy("year_quarter"))
    return grouped.withColumn("category_share_pct", pct_of(F.col("revenue"), quarter_total)).orderBy(
        "year_quarter", F.col("revenue").desc())


def kpi_summary(fact: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Headline figures over every fact row; ``approximate`` swaps exact distinct counts for HyperLogLog++."""
    if approximate:
        orders = F.approx_count_distinct("order_id", rsd)
        customers = F.approx_count_distinct("customer_sk", rsd)
    else:
        orders = F.countDistinct("order_id")
        customers = F.countDistinct("customer_sk")
    agg = fact.agg(
        orders.alias("total_orders"),
        customers.alias("unique_customers"),
        F.round(F.sum("sales_amount"), 2).cast(MONEY_SUM).alias("total_revenue"),
        F.round(F.sum("profit_amount"), 2).cast(MONEY_SUM).alias("total_profit"),
        mean2("profit_ratio").alias("avg_profit_margin_pct"),
        F.sum("quantity_sold").cast("bigint").alias("total_units_sold"),
    )
    aov = F.round(F.try_divide(F.col("total_revenue"), F.when(F.col("total_orders") > 0, F.col("total_orders"))), 2)
    return agg.select("total_orders", "unique_customers", "total_revenue", "total_profit", "avg_profit_margin_pct",
                      aov.cast("double").alias("avg_order_value"), "total_units_sold")


def order_detail(star: ClassicStar) -> DataFrame:
    joined = _with_date(star, _with_region(star, _with_product(star)))
    return joined.select(
        "order_id", F.col("p_name").alias("product_name"), "category", F.col("r_name").alias("region_name"),
        "year_quarter", "sales_amount", "profit_amount", "profit_ratio", "quantity_sold",
    ).orderBy(F.col("sales_amount").desc())


def category_revenue(star: ClassicStar) -> DataFrame:
    return _with_product(star).groupBy("category").agg(money_sum("sales_amount").alias("revenue"))


def staging_null_profile(stg: DataFrame, raw: DataFrame) -> DataFrame:
    s = stg.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if(F.col("order_date").isNull()).alias("null_order_dates"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_ids"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        F.count_if(F.col("sales") < 0).alias("negative_sales"),
        F.lit(1).alias("_k"),
    )
    r = raw.agg(F.count_if(F.col("order_id").isNull()).alias("raw_null_order_ids"), F.lit(1).alias("_k"))
    cols = ["total_rows", "null_order_ids", "null_order_dates", "null_customer_ids", "null_sales", "negative_sales"]
    return s.join(r, "_k").select(*[F.col(c).cast("bigint") for c in cols], F.col("raw_null_order_ids").cast("bigint"))


def margin_band_distribution(stg: DataFrame) -> DataFrame:
    return stg.groupBy("profit_margin_band").agg(
        F.count(F.lit(1)).alias("cnt"), mean2("profit_ratio").alias("avg_profit_pct"))


def customer_cohort_revenue(star: ClassicStar) -> DataFrame:
    cust = star.dim_customer.select("customer_sk", F.col("customer_id").alias("c_id"), "first_purchase_date")
    joined = _with_date(star, star.fact.join(cust, "customer_sk"))
    cohort = F.trunc("first_purchase_date", "MM")
    return (
        joined.select(cohort.alias("cohort_month"),
                      months_between_starts(F.col("first_purchase_date"), F.col("full_date")).alias("months_since"),
                      "c_id", "order_id", "sales_amount")
        .groupBy("cohort_month", "months_since")
        .agg(F.countDistinct("c_id").alias("customers"), F.countDistinct("order_id").alias("orders"),
             money_sum("sales_amount").alias("revenue"))
    )


def holiday_revenue_comparison(star: ClassicStar) -> DataFrame:
    g = _with_date(star, star.fact).groupBy("is_holiday", "is_weekend").agg(
        F.countDistinct("full_date").alias("selling_days"),
        F.countDistinct("order_id").alias("orders"),
        money_sum("sales_amount").alias("revenue"),
    )
    return g.withColumn("revenue_per_day", F.round(F.col("revenue") / F.col("selling_days"), 2).cast("double"))


def weekday_revenue_profile(star: ClassicStar) -> DataFrame:
    g = _with_date(star, star.fact).groupBy("day_of_week", "day_name").agg(
        F.countDistinct("order_id").alias("orders"), money_sum("sales_amount").alias("revenue"))
    days = star.dim_date.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("calendar_days"))
    return g.join(F.broadcast(days), "day_of_week").select(
        "day_of_week", "day_name", "orders", "revenue", "calendar_days",
        F.round(F.col("revenue") / F.col("calendar_days"), 2).cast("double").alias("avg_revenue_per_day"),
    )


def product_category_conflicts(stg: DataFrame, dim_prod: DataFrame) -> DataFrame:
    g = stg.groupBy("product").agg(
        F.countDistinct("category").alias("category_count"),
        F.array_join(F.array_sort(F.collect_set("category")), ", ").alias("categories"),
        F.count(F.lit(1)).alias("rows"),
    ).where(F.col("category_count") >= 2)
    latest = dim_prod.select(F.col("product_name").alias("product"), F.col("category").alias("latest_category"))
    return g.join(latest, "product", "left")


def customer_name_conflicts(stg: DataFrame, dim_cust: DataFrame) -> DataFrame:
    g = stg.groupBy("customer_id").agg(
        F.countDistinct("customer_name_clean").alias("name_count"),
        F.array_join(F.array_sort(F.collect_set("customer_name_clean")), " | ").alias("names"),
        F.count(F.lit(1)).alias("rows"),
    ).where(F.col("name_count") >= 2)
    kept = dim_cust.select("customer_id", F.col("customer_name").alias("kept_name"))
    return g.join(kept, "customer_id", "left")


def duplicate_order_report(raw: DataFrame) -> DataFrame:
    from ..sources.classic_feed import FIELD_NAMES

    key = F.upper(F.trim("order_id"))
    content = F.struct(key.alias("k"), *[F.col(c) for c in FIELD_NAMES if c != "order_id"])
    return (
        raw.select(key.alias("order_id"), content.alias("_content"), "_file_name", "_load_timestamp")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_file_name").alias("files"),
             F.countDistinct("_content").alias("versions"), F.min("_load_timestamp").alias("first_loaded"),
             F.max("_load_timestamp").alias("last_loaded"))
        .where(F.col("rows") >= 2)
    )


def table_row_counts(star: ClassicStar) -> DataFrame:
    parts = [("raw_sales", star.raw), ("stg_sales", star.stg), ("dim_date", star.dim_date),
             ("dim_customer", star.dim_customer), ("dim_product", star.dim_product),
             ("dim_region", star.dim_region), ("fact_sales", star.fact)]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def rfm_threshold_quartiles(star: ClassicStar, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most n / ``accuracy``) of the per-customer RFM inputs."""
    m = customer_metrics(star).select(
        F.col("frequency").cast("double").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        F.datediff(F.col("last_order_date"), F.lit(dt.date(1970, 1, 1))).cast("double").alias("last_order_day"),
    )
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = m.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.percentile_approx(c, probs, accuracy).alias(c) for c in ["frequency", "monetary", "last_order_day"]],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).alias("q")) for c in ["frequency", "monetary", "last_order_day"]
    ]))
    return q.select("customers", stacked.alias("s")).select(
        F.col("s.measure").alias("measure"), F.col("customers").cast("bigint").alias("customers"),
        F.col("s.q")[0].cast("double").alias("q25"), F.col("s.q")[1].cast("double").alias("q50"),
        F.col("s.q")[2].cast("double").alias("q75"),
    )
