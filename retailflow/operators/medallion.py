"""Medallion track: bronze payloads -> silver upsert -> versioned customers.

Payloads arrive in five-minute load batches. Silver is upserted batch after batch:
per batch and order id only the latest event survives; a surviving row replaces the
stored row only if its event time is not older and its fingerprint (the raw order
id, event time and sales texts) differs.

Running thousands of small batches one after another would make a backfill take
thousands of jobs, so the sequence is computed set-based instead:

1. every payload is typed once and sent to the task of its order id;
2. sorted there, an order id's winner in each batch is the first row of the batch;
3. the replace-or-ignore decision depends only on the stored row of the same order id.
   That is the latest event so far, so a running maximum over the sorted winners finds it.
   Only where a repeated row came with a later time, as it can without an event time of its
   own, or where silver already holds rows, are an order's winners gathered in an array and
   folded. It holds at most one row per load batch, so its size is bounded by the number
   of batches, not by the data volume.

The accepted rows of every order form the versions silver held and when, which the
customer history, the audit and the name-history report all read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_any_date, parse_event_ts
from ..functions.numbers import parse_money, parse_whole
from ..functions.text import title_case
from ..session import tasks_for
from .facts import lookup_join

# The thirteen payload fields of a medallion sales record, in CSV order.
PAYLOAD_FIELDS = ["order_id", "order_date", "customer_id", "customer_name", "product_id", "product_name",
                  "category", "region", "quantity", "unit_price", "sales_amount", "profit_amount", "event_ts"]
SILVER_COLUMNS = ["order_id", "order_date", "customer_id", "customer_name", "product_id", "product_name",
                  "category", "region", "quantity", "unit_price", "sales_amount", "profit_amount", "event_ts",
                  "record_source", "ingested_at", "row_hash"]
MONEY12 = "decimal(12,2)"
# Batch position of rows already stored when a run starts from an existing silver table;
# load batches take positions 1, 2, ...
SEED_POS = 0
# Outcomes of rows that silver stored.
HELD = ["stored", "inserted", "updated"]
BATCH_MICROS = 5 * 60 * 1_000_000
# Stand-in for a missing field inside the row fingerprint, so a missing value still hashes.
MISSING_MARK = "\u0000missing"

_SCHEMA = ", ".join(f"`{f}` string" for f in [*PAYLOAD_FIELDS, "_malformed"])
# Only standard JSON numbers count; the text of any other payload comes back as ``_malformed``.
_PARSE = {"columnNameOfCorruptRecord": "_malformed", "allowNonNumericNumbers": "false"}


def _number_token(field: str) -> Column:
    """The JSON number of ``field`` exactly as written in the payload text, else NULL; ``_numbers`` says whether it holds any.

    Quotes inside JSON strings are escaped, so an unescaped ``"field"`` followed by a colon
    can only be the key itself. Starting the pattern with that literal lets the regex
    engine skip ahead instead of trying every position.
    """
    pattern = r'"' + field + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)'
    return F.when(F.col("_numbers"), F.nullif(F.regexp_extract(F.col("payload"), pattern, 1), F.lit("")))


# Fields that may arrive as JSON numbers; their text is taken as written, not re-printed.
NUMERIC_FIELDS = ["order_id", "quantity", "unit_price", "sales_amount", "profit_amount", "event_ts"]


def payload_texts(bronze: DataFrame) -> DataFrame:
    """Field texts of each payload: strings unescaped, numbers as written; all NULL when not a JSON object.

    The JSON is parsed once in its own projection, which Spark keeps apart because the
    parse is referenced by every field.
    """
    # Most objects end with their brace; only for the others is the text searched.
    closed = F.endswith("payload", F.lit("}")) | F.col("payload").rlike(r"\}\s*$")
    # Some feeds send every value as a string.
    searched = bronze.withColumn("_numbers", F.col("payload").rlike(r'"\s*:\s*-?[0-9]'))
    parsed = searched.select("*", F.from_json("payload", _SCHEMA, _PARSE).alias("_j"), closed.alias("_closed"),
                           *(_number_token(f).alias(f"_n_{f}") for f in NUMERIC_FIELDS))
    texts = []
    for f in PAYLOAD_FIELDS:
        value = F.col("_j")[f]
        if f in NUMERIC_FIELDS:
            # A key of this name inside a nested object can come first in the text; its number differs.
            own = F.col(f"_n_{f}").try_cast("double") == value.try_cast("double")
            value = F.when(own, F.col(f"_n_{f}")).otherwise(value)
        texts.append(F.when(F.col("_closed") & F.col("_j._malformed").isNull(), value).alias(f"t_{f}"))
    return parsed.select(*bronze.columns, *texts)


def batch_of(ts: Column) -> Column:
    """Five-minute load batch number of a load time."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(BATCH_MICROS)).cast("bigint")


def typed_payloads(bronze: DataFrame) -> DataFrame:
    """Silver columns of every bronze row, plus ``batch_id``, ``src_loaded_at`` and ``payload``.

    Bronze rows hold ``feed``, ``src_loaded_at`` and ``payload``.
    """
    t = payload_texts(bronze)
    hashed = F.sha2(F.concat_ws("|", *[F.coalesce(F.col(f"t_{f}"), F.lit(MISSING_MARK))
                                       for f in ("order_id", "event_ts", "sales_amount")]), 256)
    return t.select(
        F.col("t_order_id").alias("order_id"),
        parse_any_date("t_order_date").alias("order_date"),
        F.col("t_customer_id").alias("customer_id"),
        title_case("t_customer_name").alias("customer_name"),
        F.col("t_product_id").alias("product_id"),
        F.col("t_product_name").alias("product_name"),
        F.col("t_category").alias("category"),
        F.upper("t_region").alias("region"),
        parse_whole("t_quantity").alias("quantity"),
        parse_money("t_unit_price", MONEY12).alias("unit_price"),
        parse_money("t_sales_amount", MONEY12).alias("sales_amount"),
        parse_money("t_profit_amount", MONEY12).alias("profit_amount"),
        F.coalesce(parse_event_ts("t_event_ts"), F.col("src_loaded_at").cast("timestamp_ntz")).alias("event_ts"),
        F.upper("feed").alias("record_source"),
        hashed.alias("row_hash"),
        F.col("src_loaded_at").cast("timestamp_ntz").alias("src_loaded_at"),
        batch_of(F.col("src_loaded_at")).alias("batch_id"),
        F.col("payload"),
    )


def batch_times(bronze: DataFrame, first_pos: int = 0) -> DataFrame:
    """Per load batch: its time (latest load time in it), its number of rows and its position in load order.

    One row per five-minute window that received data, so this table is bounded by the
    time span covered, not by the number of rows; numbering it in one window is cheap.
    """
    loaded = bronze.select(F.col("src_loaded_at").cast("timestamp_ntz").alias("src_loaded_at"), batch_of(F.col("src_loaded_at")).alias("batch_id"))
    b = loaded.groupBy("batch_id").agg(F.max("src_loaded_at").alias("batch_time"), F.count(F.lit(1)).alias("batch_rows"))
    pos = F.row_number().over(Window.orderBy("batch_id")) - 1 + first_pos
    return b.withColumn("batch_pos", pos.cast("int"))


# More than ten years of load batches are still sent to every task.
BATCHES_SENT = 1_200_000


def batch_winners(typed: DataFrame, times: DataFrame, tasks: int | None = None) -> DataFrame:
    """The surviving row per (batch, order id): latest event, then later load, then greater payload.

    A row repeated under two feeds ties on all three, so the greater source name decides last.
    NULL order ids form one group per batch. The rows are dealt over ``tasks``, by default as many as the session shuffles to.

    ``outcome`` and ``next_pos`` are those of :func:`winner_outcomes` on an empty silver, except for the order ids marked ``fold``.
    """
    # All rows of an order id meet in one task, so one shuffle and one sort serve every step up to the stored rows.
    # A number is sorted faster than order ids, which mostly begin alike.
    place = F.xxhash64(F.coalesce("order_id", F.col("batch_id").cast("string")))
    placed = typed.withColumn("_place", place).repartition(*([tasks] if tasks else []), "_place")
    latest = [F.col(c).desc() for c in ("event_ts", "src_loaded_at", "payload", "record_source")]
    in_batch = Window.partitionBy("_place", "order_id", "batch_id").orderBy(*latest)
    w = placed.withColumn("_rank", F.row_number().over(in_batch)).where(F.col("_rank") == 1).drop("_rank", "payload", "src_loaded_at")
    w = lookup_join(w, times, "batch_id", "inner", BATCHES_SENT).withColumnRenamed("batch_time", "ingested_at")

    by_batch = Window.partitionBy("_place", "order_id").orderBy("batch_id")
    named, held = F.col("order_id").isNotNull(), F.col("_held")
    w = w.withColumn("_held", F.max(F.struct("event_ts", "batch_id", "row_hash")).over(by_batch.rowsBetween(Window.unboundedPreceding, -1)))
    same = F.col("row_hash") == held["row_hash"]
    w = w.withColumns({
        "outcome": F.when(~named | held.isNull(), "inserted").when(F.col("event_ts") < held["event_ts"], "stale").when(same, "unchanged").otherwise("updated"),
        # The stored row keeps its own time when it is repeated with a later one, so it is no longer the latest.
        "_later": F.coalesce(named & same & (F.col("event_ts") > held["event_ts"]), F.lit(False))})
    w = w.withColumn("_stored_pos", F.when(F.col("outcome").isin(HELD) & named, F.col("batch_pos")))
    return w.withColumns({
        "next_pos": F.expr("lead(_stored_pos) IGNORE NULLS OVER (PARTITION BY _place, order_id ORDER BY batch_id)"),
        "fold": F.max("_later").over(by_batch.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    }).drop("_place", "_held", "_later", "_stored_pos")


def winner_outcomes(winners: DataFrame, seeds: DataFrame | None = None, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """``winners`` with an ``outcome``: inserted, updated, stale or unchanged.

    NULL order ids never match stored rows, so they are always inserted; the winners of order ids that
    :func:`batch_winners` could not settle are folded in the order of their batches.
    ``seeds`` are rows already stored for some of the order ids (position ``SEED_POS``,
    outcome ``stored``); the fold starts from them. ``next_pos`` is the batch position at which the order's
    next row was stored, NULL if none was. ``keep`` writes the folded rows, which are costly and read more than once.
    """
    # A stored row may meet any order id's winner, so with seeds only the rows without one are settled at once.
    alone = F.col("order_id").isNull() if seeds is not None else ~F.col("fold")
    settled = winners.where(alone).drop("fold")
    winners = winners.where(~alone).drop("fold", "outcome", "next_pos")
    if seeds is not None:
        winners = winners.unionByName(seeds)

    def decide(held, version):
        row = version["row"]
        # Of two rows with one event time the later loaded stays, also when the other's file comes afterwards.
        older = F.struct(row["event_ts"], row["ingested_at"]) < F.struct(held["event_ts"], held["ingested_at"])
        outcome = (
            F.when(row["batch_pos"] == SEED_POS, "stored")
            .when(F.size(held["outcomes"]) == 0, "inserted")
            .when(older, "stale")
            .when(row["row_hash"] == held["row_hash"], "unchanged")
            .otherwise("updated")
        )
        replaces = outcome.isin(HELD)
        return F.struct(
            *(F.when(replaces, row[c]).otherwise(held[c]).alias(c) for c in ("event_ts", "ingested_at")),
            F.when(replaces, row["row_hash"]).otherwise(held["row_hash"]).alias("row_hash"),
            F.array_append(held["outcomes"], outcome).alias("outcomes"),
        )

    # An order id has at most one row per batch, so its versions fit in one array.
    version = F.struct("batch_pos", F.struct(*winners.columns).alias("row"))
    keyed = winners.groupBy("order_id").agg(F.array_sort(F.collect_list(version)).alias("versions"))
    nothing = F.struct(*(F.lit(None).cast("timestamp_ntz").alias(c) for c in ("event_ts", "ingested_at")), F.lit(None).cast("string").alias("row_hash"),
                       F.array().cast("array<string>").alias("outcomes"))
    keyed = keyed.select("versions", F.aggregate("versions", nothing, decide)["outcomes"].alias("outcomes"))
    # From the last version back, each one ends where the stored one after it begins.
    stored = F.zip_with("versions", "outcomes", lambda v, o: F.when(o.isin(HELD), v["batch_pos"]))
    last = F.struct(F.lit(None).cast("int").alias("next"), F.array().cast("array<int>").alias("ends"))
    ends = F.aggregate(F.reverse(stored), last, lambda after, pos: F.struct(
        F.coalesce(pos, after["next"]).alias("next"), F.array_append(after["ends"], after["next"]).alias("ends")))["ends"]
    keyed = keyed.select("versions", "outcomes", F.reverse(ends).alias("ends"))
    folded = keyed.select(F.inline(F.arrays_zip("versions", "outcomes", "ends"))).select(
        "versions.row.*", F.col("outcomes").alias("outcome"), F.col("ends").alias("next_pos"))
    return settled.unionByName(keep(folded))


def silver_versions(outcomes: DataFrame, n_batches: int) -> DataFrame:
    """Every row silver ever stored, with the batch positions ``[from_pos, to_pos)`` it was held.

    ``to_pos`` is ``n_batches`` for rows still held at the end.
    """
    return outcomes.where(F.col("outcome").isin(HELD)).withColumn(
        "to_pos", F.coalesce("next_pos", F.lit(n_batches))).drop("next_pos").withColumnRenamed("batch_pos", "from_pos")


def final_silver(versions: DataFrame, n_batches: int) -> DataFrame:
    return versions.where(F.col("to_pos") == n_batches).select(*SILVER_COLUMNS)


def upsert_audit(outcomes: DataFrame, typed: DataFrame) -> DataFrame:
    """Per load day: rows received and how they fared (the five outcomes sum to ``received``)."""
    per_batch = outcomes.groupBy("batch_id").agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("inserted", "updated", "stale", "unchanged")],
        F.count(F.lit(1)).alias("_winners"),
    )
    late = F.col("src_loaded_at") > F.col("event_ts") + F.expr("INTERVAL 24 HOURS")
    rows = typed.groupBy("batch_id").agg(F.to_date(F.min("src_loaded_at")).alias("load_date"),
                                         F.count(F.lit(1)).alias("received"), F.count_if(late).alias("late_rows"))
    joined = rows.join(per_batch, "batch_id", "left").fillna(0)
    return joined.groupBy("load_date").agg(
        F.sum("received").cast("bigint").alias("received"),
        *[F.sum(o).cast("bigint").alias(o) for o in ("inserted", "updated", "stale", "unchanged")],
        F.sum(F.col("received") - F.col("_winners")).cast("bigint").alias("superseded"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    )


def seed_rows(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored silver rows of the order ids a run touches, shaped like batch winners at ``SEED_POS``."""
    keys = winners.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return stored.join(keys, "order_id", "left_semi").select(
        F.lit(None).cast("bigint").alias("batch_id"), *[F.col(c) for c in SILVER_COLUMNS],
        F.lit(SEED_POS).cast("int").alias("batch_pos"))


class SilverRun:
    """The silver upsert over a sequence of load batches, computed once and shared.

    With ``stored`` (the current silver table) the batches are applied on top of it:
    stored rows take position ``SEED_POS`` and the new batches follow. ``stored`` may also be
    a function that picks them for the batch winners.
    """

    def __init__(self, bronze: DataFrame, checkpoint=None, stored: DataFrame | Callable[[DataFrame], DataFrame] | None = None):
        keep = checkpoint or (lambda df: df)
        first = SEED_POS + 1
        self.typed = typed_payloads(bronze)
        times = keep(batch_times(bronze, first))
        batches, rows = times.agg(F.count(F.lit(1)), F.sum("batch_rows")).first()
        self.times = times.drop("batch_rows")
        self.n_batches = batches + first
        self.tasks = tasks_for(bronze.sparkSession, rows or 0)
        self.winners = keep(batch_winners(self.typed, self.times, self.tasks))
        self.stored = stored = stored(self.winners) if callable(stored) else stored
        seeds = seed_rows(stored, self.winners) if stored is not None else None
        self.outcomes = winner_outcomes(self.winners, seeds, keep)
        self.versions = silver_versions(self.outcomes, self.n_batches)

    def touched_keys(self) -> DataFrame:
        return self.winners.where(F.col("order_id").isNotNull()).select("order_id").distinct()

    def silver(self) -> DataFrame:
        fresh = final_silver(self.versions, self.n_batches)
        if self.stored is None:
            return fresh
        untouched = self.stored.join(self.touched_keys(), "order_id", "left_anti")
        return untouched.select(*SILVER_COLUMNS).unionByName(fresh)

    def audit(self) -> DataFrame:
        return upsert_audit(self.outcomes, self.typed)
