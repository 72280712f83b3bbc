"""Versioned (type 2) customer dimension over the silver load batches.

After each batch, a customer's name is the one on its latest silver row by event time
among rows with a name (ties: greatest name). When that name differs from the current
version's, the current version closes at the batch time and the next opens then.

Silver rows come and go (a later version of an order replaces the earlier one, and
may even move the order to another customer), so "the latest row of a customer after
batch b" is a maximum over the rows held at b. Each stored row is held over an
interval of batch positions, and nearly always the latest row so far is still held,
so a running maximum finds it. Where it was replaced, the maximum over the intervals
that contain a batch is
answered with a segment tree written as DataFrame operations: every interval is
split into at most two aligned blocks per level, blocks are aggregated per customer,
and a batch position reads one block per level. That is ``O(log batches)`` rows per
stored row and per change, with no per-customer loop, so a customer holding a large
share of the orders is spread over many blocks instead of one task.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize
from .keys import assign_surrogate_keys
from .medallion import MISSING_MARK

OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)
HISTORY_COLUMNS = ["customer_sk", "customer_id", "customer_name", "effective_from", "effective_to", "is_current",
                   "customer_hash"]


def _levels(n_batches: int) -> int:
    return max(1, math.ceil(math.log2(n_batches + 1))) + 1


def interval_blocks(lo: str, hi: str, levels: int) -> F.Column:
    """Aligned blocks ``(lvl, node)`` whose union is the positions ``[lo, hi)``."""
    out = []
    for k in range(levels):
        left = F.shiftright(F.col(lo) + F.lit((1 << k) - 1), k)
        right = F.shiftright(F.col(hi), k)
        live = left < right
        out.append(F.when(live & (left % 2 == 1), F.struct(F.lit(k).alias("lvl"), left.alias("node"))))
        out.append(F.when(live & (right % 2 == 1), F.struct(F.lit(k).alias("lvl"), (right - 1).alias("node"))))
    return F.filter(F.array(*out), lambda x: x.isNotNull())


def point_blocks(pos: str, levels: int) -> F.Column:
    """The block of every level that contains position ``pos``."""
    return F.array(*[F.struct(F.lit(k).alias("lvl"), F.shiftright(F.col(pos), k).alias("node")) for k in range(levels)])


def names_at_changes(versions: DataFrame, n_batches: int) -> DataFrame:
    """Per customer and batch position where its rows change: whether it is in silver, and its latest name.

    The latest row up to a position is a running maximum. It counts if it is still held there. Otherwise the latest of
    the rows held to the end is compared with the intervals of the customer's replaced rows.
    """
    rows = versions.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "from_pos", "to_pos", F.when(F.col("customer_name").isNotNull(), F.struct("event_ts", "customer_name")).alias("_named"))
    replaced = F.col("to_pos") < n_batches
    latest = F.when(F.col("_named").isNotNull(), F.struct("_named", "to_pos"))
    arrivals = rows.select("customer_id", F.col("from_pos").alias("pos"), F.lit(1).alias("_rows"),
                           F.when(~replaced, F.col("_named")).alias("_kept"), latest.alias("_top"))
    none = (F.lit(None).cast(arrivals.schema[c].dataType).alias(c) for c in ("_kept", "_top"))
    events = arrivals.unionByName(rows.where(replaced).select("customer_id", F.col("to_pos").alias("pos"), F.lit(-1).alias("_rows"), *none))
    # Positions per customer are bounded by the number of batches.
    so_far = Window.partitionBy("customer_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    points = materialize(events.groupBy("customer_id", "pos").agg(
        F.sum("_rows").alias("_rows"), F.max("_kept").alias("_kept"), F.max("_top").alias("_top")).select(
        "customer_id", "pos", (F.sum("_rows").over(so_far) > 0).alias("present"),
        F.max("_kept").over(so_far).alias("_kept"), F.max("_top").over(so_far).alias("_top")).withColumn(
        "unsure", F.coalesce(F.col("present") & (F.col("_top.to_pos") <= F.col("pos")), F.lit(False))))

    levels = _levels(n_batches)
    unsure = points.where("unsure")
    blocks = (
        rows.where(replaced).join(unsure.select("customer_id").distinct(), "customer_id", "left_semi")
        .select("customer_id", F.explode(interval_blocks("from_pos", "to_pos", levels)).alias("b"), "_named")
        .groupBy("customer_id", F.col("b.lvl").alias("lvl"), F.col("b.node").alias("node")).agg(F.max("_named").alias("_best"))
    )
    probes = unsure.select(
        "customer_id", "pos", "_kept", F.explode(point_blocks("pos", levels)).alias("b")).select(
        "customer_id", "pos", "_kept", F.col("b.lvl").alias("lvl"), F.col("b.node").alias("node"))
    searched = probes.join(blocks, ["customer_id", "lvl", "node"], "left").groupBy("customer_id", "pos").agg(
        F.lit(True).alias("present"), F.greatest(F.max("_kept"), F.max("_best")).alias("_latest"))
    sure = points.where("not unsure").select("customer_id", "pos", "present", F.col("_top._named").alias("_latest"))
    return sure.unionByName(searched).select("customer_id", "pos", "present", F.col("_latest.customer_name").alias("customer_name"))


def _open_versions(seen: DataFrame, times: DataFrame, baseline: DataFrame | None) -> DataFrame:
    """Version starts: positions where a present customer's name differs from its previous one.

    ``baseline`` (customer_id, customer_name at position -1) is the name of the current
    stored version, for customers that already have one.
    """
    points = seen.select("customer_id", "pos", "customer_name")
    if baseline is not None:
        points = points.unionByName(baseline.select("customer_id", F.lit(-1).alias("pos"), "customer_name"))
    # Positions per customer are bounded by the number of batches.
    by_pos = Window.partitionBy("customer_id").orderBy("pos")
    prev = F.lag("customer_name").over(by_pos)
    first = F.row_number().over(by_pos) == 1
    starts = points.withColumn("_opens", first | ~prev.eqNullSafe(F.col("customer_name"))).where(
        F.col("_opens") & (F.col("pos") >= 0))
    return starts.join(times.select(F.col("batch_pos").alias("pos"), F.col("batch_time").alias("effective_from")), "pos")


def _with_ends(starts: DataFrame) -> DataFrame:
    nxt = F.lead("effective_from").over(Window.partitionBy("customer_id").orderBy("effective_from"))
    return starts.select(
        "customer_id", "customer_name", "effective_from",
        F.coalesce(nxt, F.lit(OPEN_END).cast("timestamp_ntz")).alias("effective_to"),
        nxt.isNull().alias("is_current"),
        F.sha2(F.concat_ws("|", "customer_id", F.coalesce("customer_name", F.lit(MISSING_MARK))), 256).alias("customer_hash"),
    )


def customer_history(versions: DataFrame, times: DataFrame, n_batches: int,
                     stored_history: DataFrame | None = None, stored_silver: DataFrame | None = None) -> DataFrame:
    """All customer versions after the last batch (one current version per customer).

    ``versions`` are the silver rows of a run with their ``[from_pos, to_pos)``. With
    ``stored_history`` and ``stored_silver`` the run continues an existing dimension:
    untouched stored rows of the customers the run touches stay held throughout, and
    each such customer's current version is the starting name.
    """
    if stored_history is None:
        rows = versions.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_name", "event_ts", "from_pos", "to_pos")
        # A customer whose rows only ever carry one name (NULL counts as a name) has exactly
        # one version, opened at its first batch; only the others need the batch-by-batch maximum.
        names = rows.groupBy("customer_id", "customer_name").agg(F.min("from_pos").alias("_first"))
        spread = materialize(names.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("_names"), F.min("_first").alias("_first"), F.first("customer_name", ignorenulls=True).alias("_name")))
        single = (spread.where(F.col("_names") == 1)
                  .join(times.select(F.col("batch_pos").alias("_first"), F.col("batch_time").alias("effective_from")),
                        "_first")
                  .select("customer_id", F.col("_name").alias("customer_name"), "effective_from"))
        # Few of all rows, and read several times.
        multi = materialize(rows.join(spread.where(F.col("_names") > 1).select("customer_id"), "customer_id", "left_semi"))
        seen = names_at_changes(multi, n_batches).where("present")
        # Read several times for the keys, so written once.
        hist = materialize(_with_ends(_open_versions(seen, times, None).select("customer_id", "customer_name", "effective_from")
                                      .unionByName(single)))
        keys = assign_surrogate_keys(hist, ["customer_id", "effective_from"], "customer_sk").drop("is_new")
        return hist.join(keys, ["customer_id", "effective_from"]).select(*HISTORY_COLUMNS)

    touched = versions.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    run_orders = versions.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    held = (stored_silver.join(touched, "customer_id", "left_semi")
            .join(run_orders, "order_id", "left_anti")
            .select("customer_id", F.lit(0).alias("from_pos"), F.lit(n_batches).alias("to_pos"), "event_ts",
                    "customer_name"))
    rows = versions.select("customer_id", "from_pos", "to_pos", "event_ts", "customer_name").unionByName(held)
    seen = names_at_changes(rows, n_batches).where(F.col("present") & (F.col("pos") >= 1))
    current = stored_history.where("is_current")
    baseline = current.join(touched, "customer_id", "left_semi").select("customer_id", "customer_name")
    starts = materialize(_open_versions(seen, times, baseline))
    first_new = starts.groupBy("customer_id").agg(F.min("effective_from").alias("_close_at"))
    closed = stored_history.join(first_new, "customer_id", "left").select(
        "customer_sk", "customer_id", "customer_name", "effective_from",
        F.when(F.col("is_current") & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("effective_to")).alias("effective_to"),
        (F.col("is_current") & F.col("_close_at").isNull()).alias("is_current"), "customer_hash")
    fresh = _with_ends(starts)
    keys = assign_surrogate_keys(fresh, ["customer_id", "effective_from"], "customer_sk",
                                 stored_history.select("customer_id", "effective_from", "customer_sk"))
    fresh = fresh.join(keys.where("is_new").drop("is_new"), ["customer_id", "effective_from"])
    return closed.select(*HISTORY_COLUMNS).unionByName(fresh.select(*HISTORY_COLUMNS))


def sales_by_version(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Final silver rows attributed to the customer version in force when each was written.

    A range join on customer id; a customer has only as many versions as name changes.
    """
    s = silver.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_cid"), "order_id", "sales_amount", "profit_amount", F.col("ingested_at").alias("_t"))
    h = history.select("customer_id", "effective_from", "effective_to", "customer_name")
    cond = (s["_cid"] == h["customer_id"]) & (h["effective_from"] <= s["_t"]) & (s["_t"] < h["effective_to"])
    return s.join(h, cond).groupBy("customer_id", "effective_from", "customer_name").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("sales_amount").cast("decimal(22,2)").alias("revenue"),
        F.sum("profit_amount").cast("decimal(22,2)").alias("profit"),
    )


def history_as_of(history: DataFrame, ts: dt.datetime) -> DataFrame:
    """The versions opened by ``ts``; one that was closed later is shown as the current one it then was."""
    open_then = F.col("effective_to") > F.lit(ts)
    return history.where(F.col("effective_from") <= F.lit(ts)).withColumns({
        "effective_to": F.when(open_then, F.lit(OPEN_END).cast("timestamp_ntz")).otherwise(F.col("effective_to")),
        "is_current": open_then})
