"""Change capture and merges for classic staging.

A change row is a raw-table row image with ``cdc_action`` (INSERT or DELETE),
``is_update`` (both halves of an update), ``row_id``, ``change_seq`` (shared by the
two halves of an update) and ``changed_at``. Merging keeps one net change per order
id (highest ``change_seq``, INSERT over DELETE on a tie) and applies it to every
staging row with that id. Parquet has no MERGE, so the merge returns the next table
state as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.classic_feed import FIELD_NAMES, RAW_FIELDS, reject_reason
from ..functions.text import clean_field
from ..sources.storage import materialize
from .facts import small_enough
from .staging import STAGING_COLUMNS, stage_sales

CHANGE_META = ["cdc_action", "is_update", "row_id", "change_seq", "changed_at"]
NON_KEY_COLUMNS = [c for c in STAGING_COLUMNS if c != "order_id"]

# Columns a scheduled (partial) merge takes from a change that matches a staged order.
PARTIAL_UPDATE_COLUMNS = ["order_date", "sales", "quantity", "profit", "unit_price", "profit_ratio",
                          "profit_margin_band", "_load_timestamp"]


def staged_changes(changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Staging columns of every change row that survives cleaning, plus the change metadata."""
    raw_like = changes.select(*[clean_field(c).alias(c) for c in FIELD_NAMES], *CHANGE_META)
    raw_like = raw_like.where(reject_reason(RAW_FIELDS).isNull())
    return stage_sales(raw_like, now, carry=CHANGE_META)


def net_changes(staged: DataFrame) -> DataFrame:
    """One change per order id: the highest ``change_seq``, INSERT before DELETE on a tie.

    A partial aggregate (``max_by``), so a hot order id is combined before the shuffle;
    exact repeated change rows pick the same winner and so count once. ``_rank`` says which change it was.
    """
    rank = F.struct("change_seq", F.when(F.col("cdc_action") == "INSERT", 1).otherwise(0).alias("insert"))
    winner = F.max_by(F.struct(F.col("cdc_action").alias("_action"), *[F.col(c) for c in NON_KEY_COLUMNS]), rank)
    return staged.groupBy("order_id").agg(winner.alias("_w"), F.max(rank).alias("_rank")).select("order_id", "_w.*", "_rank")


def newer_than_applied(net: DataFrame, applied: DataFrame | None) -> DataFrame:
    """The net changes of orders to which no later change was applied; ``applied`` has ``order_id`` and ``_rank``."""
    if applied is None:
        return net
    last = applied.join(net.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(F.max("_rank").alias("_last"))
    return net.join(last, "order_id", "left").where(F.col("_last").isNull() | (F.col("_rank") > F.col("_last"))).drop("_last")


def merge_changes(target: DataFrame, net: DataFrame, update_cols: list[str] | None = None) -> DataFrame:
    """Apply net changes to staging rows.

    Net INSERT on a staged id: every staged row of that id takes the change's columns
    (all of them, or only ``update_cols``); on a new id: one row is added. Net DELETE:
    all rows of that id go; a DELETE of an unknown id does nothing.
    """
    update_cols = NON_KEY_COLUMNS if update_cols is None else update_cols
    side = net.select("order_id", "_action", F.struct(*[F.col(c) for c in NON_KEY_COLUMNS]).alias("_new"))
    # Broadcast the net changes when they are checked small, so the large target is never shuffled.
    side = F.broadcast(side) if small_enough(side) else side
    joined = target.join(side, "order_id", "left")
    ins = F.col("_action") == "INSERT"
    merged = joined.where(F.col("_action").isNull() | ins).select(
        "order_id",
        *[(F.when(ins, F.col(f"_new.{c}")).otherwise(F.col(c)) if c in update_cols else F.col(c)).alias(c)
          for c in NON_KEY_COLUMNS],
    )
    matched = target.select("order_id").join(side.select("order_id"), "order_id", "left_semi").distinct()
    added = net.where(F.col("_action") == "INSERT").join(matched, "order_id", "left_anti").select(*STAGING_COLUMNS)
    return merged.select(*STAGING_COLUMNS).unionByName(added)


def apply_changes(target: DataFrame, changes: DataFrame, now: dt.datetime,
                  update_cols: list[str] | None = None) -> DataFrame:
    """Clean, net and merge a batch of change rows into staging rows.

    The net changes are written once: the merge checks their size and then joins them.
    """
    return merge_changes(target, materialize(net_changes(staged_changes(changes, now))), update_cols)


def snapshot_value_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per (before row, after row) pair with one order id and different sales.

    Rows are first counted per (order id, sales) on each side, so the join compares
    distinct values only and repeated rows are multiplied back out at the end, one side after the other.
    """
    b = before.groupBy("order_id", F.col("sales").alias("sales_before")).agg(F.count(F.lit(1)).alias("_nb"))
    a = after.groupBy("order_id", F.col("sales").alias("sales_after")).agg(F.count(F.lit(1)).alias("_na"))
    pairs = b.join(a, "order_id").where(F.col("sales_before") != F.col("sales_after"))
    return pairs.select(
        "order_id", "sales_before", "sales_after",
        (F.col("sales_after") - F.col("sales_before")).cast("decimal(19,2)").alias("difference"),
        F.explode(F.array_repeat("_na", F.col("_nb").cast("int"))).alias("_copies"),
    ).select("order_id", "sales_before", "sales_after", "difference",
             F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy")).drop("_copy")


DIFF_COLUMNS = [c for c in STAGING_COLUMNS if c != "_load_timestamp"]


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change feed between two staging snapshots, keyed by order id.

    Rows are compared on every column but the load time, NULL equal to NULL. A key whose
    multiset of rows differs gives its before rows as DELETE and its after rows as INSERT
    (``is_update`` when it is on both sides); identical keys give nothing.
    """
    content = F.struct(*[F.col(c) for c in DIFF_COLUMNS if c != "order_id"])
    bc = before.select(F.col("order_id").alias("_bk"), content.alias("_br")).groupBy("_bk", "_br").agg(
        F.count(F.lit(1)).alias("_nb"))
    ac = after.select(F.col("order_id").alias("_ak"), content.alias("_ar")).groupBy("_ak", "_ar").agg(
        F.count(F.lit(1)).alias("_na"))
    cond = F.col("_bk").eqNullSafe(F.col("_ak")) & F.col("_br").eqNullSafe(F.col("_ar"))
    both = bc.join(ac, cond, "full_outer").select(
        F.coalesce(F.col("_bk"), F.col("_ak")).alias("order_id"),
        F.coalesce(F.col("_nb"), F.lit(0)).alias("_nb"), F.coalesce(F.col("_na"), F.lit(0)).alias("_na"))
    per_key = both.groupBy("order_id").agg(
        F.max(F.when(F.col("_nb") != F.col("_na"), 1).otherwise(0)).alias("_differs"),
        F.max(F.when(F.col("_nb") > 0, 1).otherwise(0)).alias("_in_before"),
        F.max(F.when(F.col("_na") > 0, 1).otherwise(0)).alias("_in_after"),
    ).where(F.col("_differs") == 1)
    flag = ((F.col("_in_before") == 1) & (F.col("_in_after") == 1)).alias("is_update")
    changed = per_key.select("order_id", flag)
    deletes = before.join(changed, "order_id").select(*DIFF_COLUMNS, F.lit("DELETE").alias("cdc_action"), "is_update")
    inserts = after.join(changed, "order_id").select(*DIFF_COLUMNS, F.lit("INSERT").alias("cdc_action"), "is_update")
    return deletes.unionByName(inserts)


def replay_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """The raw table after all changes, as distinct rows of the ten fields and how many ``copies`` each has.

    A row exists as often as it landed, plus once for each INSERT of it, minus once for each DELETE. A change
    landed twice counts once; changes that a load would reject count nothing.
    """
    images = changes.distinct().select(*[clean_field(c).alias(c) for c in FIELD_NAMES],
                                       F.when(F.col("cdc_action") == "INSERT", 1).otherwise(-1).alias("n"))
    rows = raw.select(*FIELD_NAMES, F.lit(1).alias("n")).unionByName(images.where(reject_reason(RAW_FIELDS).isNull()))
    return rows.groupBy(*FIELD_NAMES).agg(F.sum("n").alias("copies")).where(F.col("copies") > 0)


def merge_drift(merged: DataFrame, raw: DataFrame, changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Orders whose merged staging rows differ from a reload of the changed raw table, in number or content.

    Both sides are counted per distinct row, the load time left out, so copies are never written out.
    """
    reloaded = stage_sales(replay_changes(raw, changes), now, carry=["copies"])
    none = F.lit(0).cast("bigint")
    both = merged.select(*DIFF_COLUMNS, F.lit(1).cast("bigint").alias("m"), none.alias("r")).unionByName(
        reloaded.select(*DIFF_COLUMNS, none.alias("m"), F.col("copies").alias("r")))
    counted = both.groupBy(*DIFF_COLUMNS).agg(F.sum("m").alias("m"), F.sum("r").alias("r"))

    def sales(copies: str) -> F.Column:
        return F.sum(F.col("sales") * F.col(copies)).cast("decimal(28,2)")

    per_order = counted.groupBy("order_id").agg(
        F.sum("m").alias("merged_rows"), F.sum("r").alias("reloaded_rows"), sales("m").alias("merged_sales"),
        sales("r").alias("reloaded_sales"), F.bool_or(F.col("m") != F.col("r")).alias("_differs"))
    return per_order.where("_differs").drop("_differs")


def new_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Append-only change feed: after rows whose order id the before state lacks."""
    return after.join(before.select("order_id"), "order_id", "left_anti").select(
        *DIFF_COLUMNS, F.lit("INSERT").alias("cdc_action"), F.lit(False).alias("is_update"))


def pending_changes(changes: DataFrame, after_seq: int | None = None) -> DataFrame:
    """Change rows after ``after_seq`` (default: the least ``change_seq``), unchanged; consumes nothing."""
    if after_seq is None:
        lowest = changes.agg(F.min("change_seq").alias("_low"))
        return changes.join(F.broadcast(lowest), F.col("change_seq") > F.col("_low")).drop("_low")
    return changes.where(F.col("change_seq") > F.lit(after_seq))


def pending_summary(changes: DataFrame, after_seq: int | None = None) -> DataFrame:
    """One row that says whether changes wait after ``after_seq``, how many, for how many orders and since when."""
    return pending_changes(changes, after_seq).agg(
        (F.count(F.lit(1)) > 0).alias("waiting"), F.count(F.lit(1)).alias("change_rows"),
        F.countDistinct("order_id").alias("orders"), F.min("change_seq").alias("first_seq"),
        F.max("change_seq").alias("last_seq"), F.min("changed_at").alias("waiting_since"))


def correct_rows(df: DataFrame, key: str, values: list, assignments: dict) -> DataFrame:
    """Bulk update: rows whose ``key`` is in ``values`` take ``assignments``; other rows are unchanged."""
    hit = F.col(key).isin(values)
    return df.select(*[F.when(hit, F.lit(assignments[c])).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])
