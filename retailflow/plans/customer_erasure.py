"""Erasing customers on request from every stored table of the classic track, while sales figures stay.

A store keeps all versions of its tables, and a version is never changed. So an erasure writes the current state of all
tables to a new store without the named customers' ids and names; the old store is then to be deleted as a whole by
whoever owns it. The new store also keeps digests of the erased ids. Every load into it looks them up, so that files
or change rows that still name these customers come in without their data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_spaces
from ..operators.cdc import apply_changes
from ..operators.facts import lookup_join
from ..operators.staging import stage_sales
from ..sources.storage import Store, materialize, scratch_root
from ..sources.tables import read_table
from .classic_jobs import load_raw_job, star_load_job
from .classic_star import clock

#: Digests of the erased ids, one version for each request.
ERASED = "erased_customers"
#: What each load appended, with the customer's id and name in every row.
APPENDED = ["landed_lines", "raw_sales", "raw_rejects"]
DEFAULT_CUSTOMERS = 3


def _digest(customer_id: Column) -> Column:
    return F.sha2(trim_spaces(customer_id), 256)


def without_customers(rows: DataFrame, erased: DataFrame, missing: dict[str, str | None]) -> DataFrame:
    """The rows with the columns of ``missing`` set to its values where the customer's digest is among ``erased``."""
    marks = erased.select(F.col("digest").alias("_digest")).distinct().withColumn("_gone", F.lit(True))
    marked = lookup_join(rows.withColumn("_digest", _digest(F.col("customer_id"))), marks, "_digest")
    return marked.select(*(F.when(F.col("_gone"), F.lit(missing[c])).otherwise(F.col(c)).alias(c) if c in missing else F.col(c)
                           for c in rows.columns))


def forget(store: Store, rows: DataFrame) -> DataFrame:
    """Landed lines or change rows on their way into ``store``, without the customers erased from it."""
    if not store.exists(ERASED):
        return rows
    return without_customers(rows, store.read_all(ERASED), {"customer_id": None, "customer_name": None})


def reload_classic(store: Store, lines: DataFrame, changes: DataFrame, holidays: DataFrame, territories: DataFrame, now: dt.datetime) -> DataFrame:
    """Load the landed files that are new to the store, merge all changes and rebuild the star; gives the staging."""
    raw = load_raw_job(store, forget(store, lines))
    kept = store.write(forget(store, changes), "order_changes")
    stg = store.write(apply_changes(materialize(stage_sales(raw, now)), kept, now), "stg_sales")
    star_load_job(store.spark, store, stg, holidays, territories, now, raw=raw)
    return stg


def erase_customers(old: Store, new: Store, customer_ids: list[str], holidays: DataFrame, territories: DataFrame, now: dt.datetime) -> DataFrame:
    """Write the tables of ``old`` to the empty store ``new`` without the customers' ids and names; gives the staging.

    Ids that occur nowhere change nothing, and neither does a second run.
    """
    spark = old.spark
    wanted = spark.createDataFrame([(i,) for i in customer_ids], "customer_id string").select(_digest(F.col("customer_id")).alias("digest"))
    erased = new.write(old.read_all(ERASED).union(wanted).distinct() if old.exists(ERASED) else wanted, ERASED)
    nothing = {"customer_id": None, "customer_name": None}
    for table in APPENDED:
        new.write(without_customers(old.read_all(table), erased, nothing), table, read_back=False)
    new.write(old.read_all("load_log"), "load_log", read_back=False)
    new.write(without_customers(old.read("order_changes"), erased, nothing), "order_changes", read_back=False)
    unknown = {"customer_id": "UNKNOWN", "customer_name": "Unknown Customer", "customer_name_clean": "Unknown Customer"}
    stg = new.write(without_customers(old.read("stg_sales"), erased, unknown), "stg_sales")
    star_load_job(spark, new, stg, holidays, territories, now)
    return stg


def customer_erasure(spark: SparkSession, data_dir: str, customer_ids: list[str] | None = None) -> DataFrame:
    """Load the classic track, erase some customers from all its tables and give the staging that is left.

    Without ``customer_ids`` the three smallest ids are erased.
    """
    now = clock()
    fixed = [read_table(spark, data_dir, t) for t in ("holiday_calendar", "region_territories")]
    root = scratch_root(spark, "erasure")
    old = Store(spark, f"{root}/before")
    stg = reload_classic(old, read_table(spark, data_dir, "order_feed"), read_table(spark, data_dir, "order_changes"), *fixed, now)
    if customer_ids is None:
        known = stg.where(F.col("customer_id") != "UNKNOWN").select("customer_id").distinct()
        customer_ids = [r[0] for r in known.orderBy("customer_id").limit(DEFAULT_CUSTOMERS).collect()]
    return erase_customers(old, Store(spark, f"{root}/after"), customer_ids, *fixed, now)
