"""Medallion-track queries as functions of ``(spark, data_dir)``.

The silver upsert over all load batches of ``sales_payloads`` is computed once per
query (see :mod:`retailflow.operators.medallion`); gold tables derive from it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gold
from ..operators.co_purchase import bought_together
from ..operators.customer_history import customer_history, history_as_of, sales_by_version
from ..operators.demand import demand_forecast
from ..operators.medallion import PAYLOAD_FIELDS, SilverRun
from ..operators.restatement import revenue_restatement as restated_months
from ..session import shuffling_to
from ..sources.storage import Store, materialize, scratch_root
from ..sources.tables import read_table
from .classic_star import clock

DEFAULT_AS_OF = dt.date(2026, 1, 1)
HISTORY_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59)
FORECAST_CUTOFF = dt.date(2025, 11, 30)


def _keep(df: DataFrame) -> DataFrame:
    return materialize(df)


@dataclass
class MedallionStar:
    run: SilverRun
    silver: DataFrame
    history: DataFrame
    products: DataFrame
    regions: DataFrame
    dates: DataFrame
    fact: DataFrame


def medallion_star(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                   end: dt.date | None = None) -> MedallionStar:
    run = SilverRun(read_table(spark, data_dir, "sales_payloads"), _keep)
    silver = run.silver()
    with shuffling_to(spark, run.tasks):
        history = _keep(customer_history(run.versions, run.times, run.n_batches))
        products = _keep(gold.add_unseen_products(silver, None))
        regions = _keep(gold.add_unseen_regions(silver, None))
        if start is None or end is None:
            lo, hi = gold.order_date_range(silver)
            start, end = start or lo, end or hi
        dates = _keep(gold.gold_dim_date(spark, start, end))
        fact = _keep(gold.gold_fact(silver, history, products, regions))
    return MedallionStar(run, silver, history, products, regions, dates, fact)


def medallion_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    run = SilverRun(read_table(spark, data_dir, "sales_payloads"), _keep)
    return run.silver()


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    run = SilverRun(read_table(spark, data_dir, "sales_payloads"), _keep)
    return run.audit()


def medallion_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    run = SilverRun(read_table(spark, data_dir, "sales_payloads"), _keep)
    return customer_history(run.versions, run.times, run.n_batches)


def sales_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    run = SilverRun(read_table(spark, data_dir, "sales_payloads"), _keep)
    history = _keep(customer_history(run.versions, run.times, run.n_batches))
    return sales_by_version(run.silver(), history)


def medallion_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.add_unseen_products(medallion_silver_upsert(spark, data_dir), None)


def medallion_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.add_unseen_regions(medallion_silver_upsert(spark, data_dir), None)


def medallion_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = gold.order_date_range(medallion_silver_upsert(spark, data_dir))
    return gold.gold_dim_date(spark, lo, hi)


def medallion_gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return medallion_star(spark, data_dir).fact


def medallion_monthly_region_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    st = medallion_star(spark, data_dir)
    return gold.monthly_region_mart(st.fact, st.dates, st.regions)


def medallion_quarantine(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    silver = _keep(medallion_silver_upsert(spark, data_dir))
    return gold.number_quarantine(gold.quarantine_rows(silver, now or clock()), 0)


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    st = medallion_star(spark, data_dir)
    return gold.gold_top_products(st.fact, st.products)


def gold_region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    st = medallion_star(spark, data_dir)
    return gold.gold_region_performance(st.fact, st.regions)


def gold_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    st = medallion_star(spark, data_dir)
    return gold.gold_monthly_trend(st.fact, st.dates)


def gold_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    st = medallion_star(spark, data_dir)
    return gold.gold_customer_value(st.fact, st.history, st.dates, DEFAULT_AS_OF)


def gold_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    st = medallion_star(spark, data_dir)
    return gold.gold_customer_rfm(st.fact, st.history, st.dates, DEFAULT_AS_OF)


def gold_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.gold_kpi_cards(medallion_star(spark, data_dir).fact)


def gold_reporting_table(spark: SparkSession, data_dir: str) -> DataFrame:
    st = medallion_star(spark, data_dir)
    table = gold.gold_reporting_table(st.fact, st.history, st.products, st.regions, st.dates)
    with shuffling_to(spark, st.run.tasks):
        return Store(spark, scratch_root(spark, "reporting")).write(table, "gold_reporting")


def approx_customers_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    st = medallion_star(spark, data_dir)
    return gold.approx_customers_by_region_month(st.fact, st.regions, st.dates)


def region_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    st = medallion_star(spark, data_dir)
    return gold.region_monthly_growth(gold.monthly_region_mart(st.fact, st.dates, st.regions))


def payload_key_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.payload_key_drift(read_table(spark, data_dir, "sales_payloads"), PAYLOAD_FIELDS)


def medallion_full_refresh(spark: SparkSession, data_dir: str, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Bronze -> silver -> gold dimensions, fact and mart -> quarantine; answers with the KPI cards.

    Tables are written as new versions, dimensions only gain unseen keys, and a bad row is
    copied to quarantine once, so a rerun adds no duplicates.
    """
    now = now or clock()
    store = Store(spark, root)
    run = SilverRun(read_table(spark, data_dir, "sales_payloads"), _keep)
    with shuffling_to(spark, run.tasks):
        silver = store.write(run.silver(), "silver_sales")
        history = store.write(customer_history(run.versions, run.times, run.n_batches), "dim_customer")
        old_products = store.read("dim_product") if store.exists("dim_product") else None
        added = gold.add_unseen_products(silver, old_products)
        products = store.write(added if old_products is None else old_products.unionByName(added), "dim_product")
        old_regions = store.read("dim_region") if store.exists("dim_region") else None
        added_r = gold.add_unseen_regions(silver, old_regions)
        regions = store.write(added_r if old_regions is None else old_regions.unionByName(added_r), "dim_region")
        lo, hi = gold.order_date_range(silver)
        dates = store.write(gold.gold_dim_date(spark, lo, hi), "dim_date")
        fact = store.write(gold.gold_fact(silver, history, products, regions), "fact_sales")
        store.write(gold.monthly_region_mart(fact, dates, regions), "agg_monthly_region_sales")
        quarantine_new(store, silver, now)
    return gold.gold_kpi_cards(fact)


def quarantine_new(store: Store, silver: DataFrame, now: dt.datetime) -> None:
    """Append the quarantine copies that aren't there yet, compared by rule and row.

    A duplicate's position among the rows of its order id moves when others land, so it isn't compared.
    """
    row = F.regexp_replace("payload", r',\s*"rn"\s*:\s*\d+\s*\}$', "}")
    rows, base = gold.quarantine_rows(silver, now).withColumn("_row", row), 0
    if store.exists("quarantine"):
        held = store.read_all("quarantine")
        base = int(held.agg(F.max("dq_id")).first()[0] or 0)
        rows = rows.join(held.select("rule_name", row.alias("_row")), ["rule_name", "_row"], "left_anti")
    store.write(gold.number_quarantine(rows, base), "quarantine")


def medallion_full_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return medallion_full_refresh(spark, data_dir, scratch_root(spark, "medallion-refresh"))


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row silver held per order id: when its load batch wrote it and when a later one replaced it."""
    run = SilverRun(read_table(spark, data_dir, "sales_payloads"), _keep)
    times = run.times.select("batch_pos", "batch_time")
    written = times.withColumnRenamed("batch_pos", "from_pos").withColumnRenamed("batch_time", "written_at")
    replaced = times.withColumnRenamed("batch_pos", "to_pos").withColumnRenamed("batch_time", "replaced_at")
    return (run.versions.join(written, "from_pos").join(replaced, "to_pos", "left")
            .select("order_id", "event_ts", "sales_amount", "profit_amount", "customer_id", "record_source",
                    "row_hash", "written_at", "replaced_at"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For cross-selling: the ten products that most customers of a product also bought."""
    return bought_together(medallion_star(spark, data_dir).fact)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late orders and corrections changed about each month's revenue since it closed."""
    run = SilverRun(read_table(spark, data_dir, "sales_payloads"), _keep)
    return restated_months(run.versions, run.times, run.n_batches)


def product_demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF) -> DataFrame:
    """For stock planning: expected units per product in each of the four weeks after the cutoff."""
    return demand_forecast(medallion_star(spark, data_dir).fact, cutoff)


def customer_history_as_of(spark: SparkSession, data_dir: str, ts: dt.datetime = HISTORY_AS_OF) -> DataFrame:
    """The customer dimension as it stood at ``ts``, for audits and for repeating old reports."""
    return history_as_of(medallion_customer_history(spark, data_dir), ts)
