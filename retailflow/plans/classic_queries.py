"""Classic-track queries as functions of ``(spark, data_dir)``.

``data_dir`` holds the landed tables (``order_feed``, ``order_changes``,
``holiday_calendar``, ``region_territories``, ...). Queries that must store tables
write them under a fresh folder of the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc
from ..operators.dimensions import dim_customer, dim_date, dim_product
from ..operators.facts import FACT_COLUMNS
from ..operators.keys import assign_surrogate_keys
from ..operators.quality import classic_checks
from ..operators.staging import stage_sales
from ..sources.classic_feed import RAW_COLUMNS, load_raw, tag_landed_lines
from ..sources.storage import Store, scratch_root
from ..sources.tables import read_table
from . import classic_reports as R
from .classic_jobs import append_fact_job, classic_full_refresh, file_load_summary, load_raw_job
from .classic_star import CALENDAR_END, CALENDAR_START, classic_star, clock, materialize, star_from_staging

# Default past time for as-of reconstructions.
DEFAULT_AS_OF_TS = dt.datetime(2025, 6, 30, 23, 59, 59)


def _store(spark: SparkSession, label: str) -> Store:
    return Store(spark, scratch_root(spark, label))


# ---- loading and staging -------------------------------------------------------------

def classic_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table after loading every landed file once (rejects kept apart)."""
    return load_raw_job(_store(spark, "raw"), read_table(spark, data_dir, "order_feed")).select(*RAW_COLUMNS)


def classic_stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, "stage")
    raw = load_raw(read_table(spark, data_dir, "order_feed"))
    return store.write(stage_sales(raw, clock()), "stg_sales")


def load_history_report(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2025, 12, 1)) -> DataFrame:
    lines = read_table(spark, data_dir, "order_feed").where(F.col("loaded_at") >= F.lit(since))
    return file_load_summary(tag_landed_lines(lines))


def staging_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_raw(read_table(spark, data_dir, "order_feed"))
    return R.staging_null_profile(stage_sales(raw, clock()), raw)


def margin_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_raw(read_table(spark, data_dir, "order_feed"))
    return R.margin_band_distribution(stage_sales(raw, clock()))


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_order_report(load_raw(read_table(spark, data_dir, "order_feed")))


def raw_bulk_correction(spark: SparkSession, data_dir: str, order_ids: list[str] | None = None,
                        sales: str = "55.99", profit: str = "18.00") -> DataFrame:
    raw = load_raw(read_table(spark, data_dir, "order_feed"))
    if order_ids is None:
        ids = raw.where(F.trim("order_id") != "").select("order_id").distinct().orderBy("order_id").limit(3)
        order_ids = [r[0] for r in ids.collect()]
    fixed = cdc.correct_rows(raw, "order_id", order_ids, {"sales": sales, "profit": profit})
    return _store(spark, "raw-fix").write(fixed, "raw_sales")


# ---- dimensions and star ---------------------------------------------------------------

def classic_dim_date(spark: SparkSession, data_dir: str, start: dt.date = CALENDAR_START,
                     end: dt.date = CALENDAR_END) -> DataFrame:
    return _store(spark, "dim-date").write(dim_date(spark, start, end, read_table(spark, data_dir, "holiday_calendar")),
                                           "dim_date")


def classic_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    now = clock()
    stg = stage_sales(load_raw(read_table(spark, data_dir, "order_feed")), now)
    return _store(spark, "dim-customer").write(dim_customer(stg, now), "dim_customer")


def classic_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    now = clock()
    stg = stage_sales(load_raw(read_table(spark, data_dir, "order_feed")), now)
    return _store(spark, "dim-product").write(dim_product(stg, now), "dim_product")


def classic_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from .classic_jobs import star_load_job

    now = clock()
    store = _store(spark, "star")
    raw = load_raw(read_table(spark, data_dir, "order_feed"))
    stg = store.write(stage_sales(raw, now), "stg_sales")
    star = star_load_job(spark, store, stg, read_table(spark, data_dir, "holiday_calendar"),
                         read_table(spark, data_dir, "region_territories"), now, raw=raw)
    return star.fact.select(*FACT_COLUMNS)


def classic_full_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return classic_full_refresh(spark, data_dir, scratch_root(spark, "classic-refresh"))


def classic_quality_checks(spark: SparkSession, data_dir: str, now: dt.datetime = dt.datetime(2026, 1, 2)) -> DataFrame:
    star = classic_star(spark, data_dir)
    from ..operators.quality import append_check_log

    log = append_check_log(_store(spark, "checks"), classic_checks(star.stg, star.fact, star.raw, now))
    return log.where(F.col("run_timestamp") == F.lit(now)).drop("check_id", "check_query")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.table_row_counts(classic_star(spark, data_dir))


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return classic_star(spark, data_dir).fact


# ---- reports over the star ---------------------------------------------------------------

def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products(classic_star(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_performance(classic_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_trend(classic_star(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_rfm(classic_star(spark, data_dir))


def category_quarter_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_quarter_share(classic_star(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_summary(classic_star(spark, data_dir).fact)


def kpi_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.kpi_summary(classic_star(spark, data_dir).fact, approximate=True)


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_detail(classic_star(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_revenue(classic_star(spark, data_dir))


def customer_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_cohort_revenue(classic_star(spark, data_dir))


def holiday_revenue_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.holiday_revenue_comparison(classic_star(spark, data_dir))


def weekday_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekday_revenue_profile(classic_star(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    star = classic_star(spark, data_dir)
    return R.product_category_conflicts(star.stg, star.dim_product)


def customer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    star = classic_star(spark, data_dir)
    return R.customer_name_conflicts(star.stg, star.dim_customer)


def rfm_threshold_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rfm_threshold_quartiles(classic_star(spark, data_dir))


# ---- change capture -----------------------------------------------------------------------

def staging_before_and_after(spark: SparkSession, data_dir: str, now: dt.datetime | None = None):
    """Staging of the landed feed, and that staging after every change is merged."""
    now = now or clock()
    before = materialize(stage_sales(load_raw(read_table(spark, data_dir, "order_feed")), now))
    after = materialize(cdc.apply_changes(before, read_table(spark, data_dir, "order_changes"), now))
    return before, after


def classic_cdc_merge(spark: SparkSession, data_dir: str, update_cols: list[str] | None = None) -> DataFrame:
    """Merge every pending change into staging, store the new state and the consumed ``change_seq``."""
    now = clock()
    store = _store(spark, "cdc")
    stg = store.write(stage_sales(load_raw(read_table(spark, data_dir, "order_feed")), now), "stg_sales")
    return merge_pending_job(store, stg, read_table(spark, data_dir, "order_changes"), now, update_cols)


def merge_pending_job(store: Store, stg: DataFrame, changes: DataFrame, now: dt.datetime,
                      update_cols: list[str] | None = None) -> DataFrame:
    consumed = None
    if store.exists("cdc_offset"):
        consumed = store.read("cdc_offset").first()["change_seq"]
    pending = cdc.pending_changes(changes, consumed) if consumed is not None else changes
    pending = materialize(pending)
    if pending.isEmpty():
        return stg
    top = pending.agg(F.max("change_seq").alias("change_seq"))
    merged = store.write(cdc.apply_changes(stg, pending, now, update_cols), "stg_sales")
    store.write(top, "cdc_offset")
    return merged


def classic_cdc_merge_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    return classic_cdc_merge(spark, data_dir, cdc.PARTIAL_UPDATE_COLUMNS)


def staging_as_of_frame(spark: SparkSession, data_dir: str, ts: dt.datetime = DEFAULT_AS_OF_TS,
                        now: dt.datetime | None = None) -> DataFrame:
    """Staging as it stood at ``ts``: files loaded by then, merged with changes made by then."""
    now = now or clock()
    feed = read_table(spark, data_dir, "order_feed").where(F.col("loaded_at") <= F.lit(ts))
    changes = read_table(spark, data_dir, "order_changes").where(F.col("changed_at") <= F.lit(ts))
    return cdc.apply_changes(stage_sales(load_raw(feed), now), changes, now)


def staging_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_as_of_frame(spark, data_dir)


def restore_staging_as_of(spark: SparkSession, data_dir: str, table: str = "stg_sales_restored",
                          root: str | None = None, ts: dt.datetime = DEFAULT_AS_OF_TS) -> DataFrame:
    """Save staging as of ``ts`` as a new table ``table``; an existing table of that name is refused."""
    store = Store(spark, root) if root else _store(spark, "restore")
    if store.exists(table):
        raise FileExistsError(f"table {table} already exists under {store.root}")
    return store.write(staging_as_of_frame(spark, data_dir, ts), table)


def snapshot_value_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    before, after = staging_before_and_after(spark, data_dir)
    return cdc.snapshot_value_diff(before, after)


def cdc_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    before, after = staging_before_and_after(spark, data_dir)
    return cdc.snapshot_changes(before, after)


def merge_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders on which the merged staging and a full reload of the changed raw table disagree."""
    now = clock()
    _, merged = staging_before_and_after(spark, data_dir, now)
    return cdc.merge_drift(merged, load_raw(read_table(spark, data_dir, "order_feed")),
                           read_table(spark, data_dir, "order_changes"), now)


def cdc_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    before, after = staging_before_and_after(spark, data_dir)
    return cdc.new_rows(before, after)


def cdc_pending_changes(spark: SparkSession, data_dir: str, after_seq: int | None = None) -> DataFrame:
    changes = read_table(spark, data_dir, "order_changes")
    if after_seq is None:
        after_seq = changes.agg(F.min("change_seq")).first()[0]
    return cdc.pending_changes(changes, after_seq)


def cdc_pending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether changes wait after the first one in the feed, without consuming any."""
    return cdc.pending_summary(read_table(spark, data_dir, "order_changes"))


def customer_segment_migration(spark: SparkSession, data_dir: str, ts: dt.datetime = DEFAULT_AS_OF_TS) -> DataFrame:
    now = clock()
    past = dim_customer(staging_as_of_frame(spark, data_dir, ts, now), now)
    _, after = staging_before_and_after(spark, data_dir, now)
    current = dim_customer(after, now)
    b = past.select("customer_id", F.col("customer_segment").alias("segment_before"))
    a = current.select("customer_id", F.col("customer_segment").alias("segment_after"))
    both = b.join(a, "customer_id", "full_outer").select(
        "customer_id", F.coalesce("segment_before", F.lit("None")).alias("segment_before"),
        F.coalesce("segment_after", F.lit("None")).alias("segment_after"))
    return both.groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("customers"))


def surrogate_key_assignment(spark: SparkSession, data_dir: str, ts: dt.datetime = DEFAULT_AS_OF_TS) -> DataFrame:
    now = clock()
    existing = materialize(dim_customer(staging_as_of_frame(spark, data_dir, ts, now), now))
    _, after = staging_before_and_after(spark, data_dir, now)
    return assign_surrogate_keys(after, ["customer_id"], "customer_sk",
                                 existing.select("customer_id", "customer_sk"))


def classic_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only fact refresh: old fact rows stay; orders missing from it are added."""
    now = clock()
    holidays = read_table(spark, data_dir, "holiday_calendar")
    territories = read_table(spark, data_dir, "region_territories")
    before, after = staging_before_and_after(spark, data_dir, now)
    old = star_from_staging(spark, before, holidays, territories, now)
    store = _store(spark, "fact-append")
    store.write(old.fact, "fact_sales", read_back=False)
    return append_fact_job(store, after, dim_customer(after, now, existing=old.dim_customer),
                           dim_product(after, now, existing=old.dim_product), old.dim_region)


def load_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected classic lines per landed file and rule, with the first and last rejected line numbers."""
    tagged = tag_landed_lines(read_table(spark, data_dir, "order_feed"))
    return tagged.where(F.col("_reject_reason").isNotNull()).groupBy(
        F.col("_file_name").alias("file_name"), F.col("_reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("rejected_lines"), F.min("_line_number").alias("first_line"),
        F.max("_line_number").alias("last_line"), F.max("_load_timestamp").alias("loaded_at"))
