"""Co-purchases, restated months, demand and past customer states against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from retailflow.operators.co_purchase import bought_together
from retailflow.operators.customer_history import customer_history, history_as_of
from retailflow.operators.demand import demand_forecast
from retailflow.operators.medallion import SilverRun
from retailflow.operators.restatement import revenue_restatement
from retailflow.plans.medallion_queries import medallion_gold_load
from retailflow.sources.storage import materialize
from retailflow.sources.tables import read_table


def partners(rows, most=10):
    """Made pair by pair from each product's set of customers."""
    buyers = defaultdict(set)
    for customer, product in rows:
        if customer and product:
            buyers[product].add(customer)
    result = set()
    for p, own in buyers.items():
        others = sorted((-len(own & theirs), len(theirs), q) for q, theirs in buyers.items() if q != p and own & theirs)
        result |= {(p, i + 1, q, -shared, len(own), -shared / len(own)) for i, (shared, _, q) in enumerate(others[:most])}
    return result


@pytest.mark.parametrize("large", [3, 12, 1000])
def test_bought_together(spark, large):
    dice = random.Random(large)
    products = [f"P{i}" for i in range(60)]
    rows = [("all", p) for p in products] + [("half", p) for p in products[::2]] + [(None, "P1"), ("x", None), ("single", "P999")]
    rows += [(f"c{c}", dice.choice(products[:40])) for c in range(60) for _ in range(dice.randint(1, 9))]
    fact = spark.createDataFrame(rows + rows[:50], "customer_id string, product_id string")
    found = {tuple(r) for r in bought_together(fact, large=large).collect()}
    assert found == partners(rows)


def test_products_of_many_blocks_and_many_large_accounts(spark):
    dice = random.Random(5)
    rows = [(f"c{c}", f"P{p}") for c in range(90) for p in dice.sample(range(120), dice.choice([2, 5, 70]))]
    fact = spark.createDataFrame(rows, "customer_id string, product_id string")
    assert {tuple(r) for r in bought_together(fact, block=25).collect()} == partners(rows)


def test_bought_together_of_nothing(spark):
    assert bought_together(spark.createDataFrame([], "customer_id string, product_id string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_past_states_match_a_replay_of_the_batches_until_then(spark, data_root, scale):
    run = SilverRun(read_table(spark, f"{data_root}/{scale}", "sales_payloads"), materialize)
    batches = defaultdict(list)
    for r in run.typed.collect():
        batches[r["batch_id"]].append(r)
    batches = [batches[b] for b in sorted(batches)]

    def months(silver):
        counts, sums = Counter(), Counter()
        for r in silver:
            if r["order_date"]:
                counts[r["order_date"].replace(day=1)] += 1
                sums[r["order_date"].replace(day=1)] += r["sales_amount"] or Decimal(0)
        return counts, sums

    # Applied batch by batch, with a look at the table whenever a new month begins.
    silver, nulls, closed = {}, [], {}
    for rows, later in zip(batches, batches[1:] + [None]):
        groups = defaultdict(list)
        for r in rows:
            groups[r["order_id"]].append(r)
        for key, group in groups.items():
            row = max(group, key=lambda r: (r["event_ts"], r["src_loaded_at"], r["payload"], r["record_source"]))
            if key is None:
                nulls.append(row)
            elif key not in silver or row["event_ts"] >= silver[key]["event_ts"] and row["row_hash"] != silver[key]["row_hash"]:
                silver[key] = row
        month = rows[0]["src_loaded_at"].date().replace(day=1)
        end = later[0]["src_loaded_at"].date().replace(day=1) if later else dt.date(2027, 1, 1)
        while month < end:
            counts, sums = months([*silver.values(), *nulls])
            closed[month] = counts[month], sums[month]
            month = (month + dt.timedelta(days=32)).replace(day=1)

    counts, sums = months([*silver.values(), *nulls])
    want = {}
    for month in {*counts, *(m for m, (n, _) in closed.items() if n)}:
        then = closed.get(month, (0, Decimal(0)))
        want[month] = (*then, counts[month], sums[month], sums[month] - then[1])
    assert {r[0]: tuple(r)[1:] for r in revenue_restatement(run.versions, run.times, run.n_batches).collect()} == want

    history = materialize(customer_history(run.versions, run.times, run.n_batches))
    times = sorted(r["batch_time"] for r in run.times.collect())
    for ts in (times[0] - dt.timedelta(1), times[len(times) // 3], times[-1]):
        part = SilverRun(read_table(spark, f"{data_root}/{scale}", "sales_payloads").where(f"src_loaded_at <= timestamp_ntz'{ts}'"), materialize)
        want = customer_history(part.versions, part.times, part.n_batches).drop("customer_sk").collect() if ts >= times[0] else []
        got = history_as_of(history, ts).drop("customer_sk").collect()
        assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_demand_forecast(spark, data_root):
    fact = materialize(medallion_gold_load(spark, f"{data_root}/sf0.01"))
    rows = [(r["product_id"], dt.datetime.strptime(str(r["date_sk"]), "%Y%m%d").date(), r["quantity"] or 0)
            for r in fact.where("date_sk IS NOT NULL").collect()]
    for cutoff in (dt.date(2025, 11, 30), dt.date(2025, 6, 29)):
        found = {(r["product_id"], r["week_start"]): r["forecast_units"] for r in demand_forecast(fact, cutoff).collect()}
        known = demand_forecast(fact.where(f"date_sk <= {cutoff:%Y%m%d}"), cutoff)
        assert {(r["product_id"], r["week_start"]): r["forecast_units"] for r in known.collect()} == found
        assert {p for p, _ in found} == {p for p, day, _ in rows if day <= cutoff} and all(v >= 0 for v in found.values())
        units = Counter()
        for p, day, n in rows:
            units[p, day - dt.timedelta(day.weekday())] += n
        actual = {k: units[k] for k in found}
        last = {(p, w): units[p, cutoff - dt.timedelta(6)] for p, w in found}
        errors = [sum((guess[k] - actual[k]) ** 2 for k in found) for guess in (found, last)]
        assert errors[0] < errors[1]
        assert abs(sum(found.values()) - sum(actual.values())) < 0.25 * sum(actual.values())


def test_gaps_count_as_weeks_without_sales(spark):
    fact = spark.createDataFrame([("a", 20250106, 8), ("b", 20250202, 3), ("c", 20250203, 5), ("d", None, 5), ("e", 20250120, -4)],
                                 "product_id string, date_sk int, quantity bigint")
    found = {r["product_id"]: r["forecast_units"] for r in demand_forecast(fact, dt.date(2025, 2, 2)).collect()}
    assert found == {"a": pytest.approx(8 / 2 * 0.6 * 0.6), "b": 3, "e": 0}
    with pytest.raises(ValueError):
        demand_forecast(fact, dt.date(2025, 2, 3))
