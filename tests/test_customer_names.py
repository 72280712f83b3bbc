"""Latest names per customer and batch, against a look at every row held; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from retailflow.operators import customer_history
from retailflow.operators.customer_history import names_at_changes

BATCHES = 40


def test_names_of_kept_and_replaced_rows(spark):
    dice, rows = random.Random(3), []
    for i in range(400):
        start = dice.randrange(BATCHES - 1)
        end = dice.choice([BATCHES, dice.randint(start + 1, BATCHES)])
        rows.append((f"c{i % 12}", start, end, dt.datetime(2025, 1, dice.randint(1, 20)), dice.choice(["Ann", "Bo", "Cy", None])))
    versions = spark.createDataFrame(rows, "customer_id string, from_pos int, to_pos int, event_ts timestamp_ntz, customer_name string")
    want = set()
    for customer, pos in {(r[0], p) for r in rows for p in r[1:3] if p < BATCHES}:
        held = [r for r in rows if r[0] == customer and r[1] <= pos < r[2]]
        names = [r[3:] for r in held if r[4]]
        want.add((customer, pos, bool(held), max(names)[1] if names else None))
    found = names_at_changes(versions, BATCHES).collect()
    assert {(r["customer_id"], r["pos"], r["present"], r["customer_name"] if r["present"] else None) for r in found} == want
    assert len(found) == len(want)


def test_intervals_are_searched_only_where_the_latest_row_was_replaced(spark, monkeypatch):
    # Customer a's order is corrected twice; the only named order of b moves to another customer.
    day = dt.datetime(2025, 1, 1)
    rows = [("a", 1, 3, day, "Ann"), ("a", 3, 5, day, "Ann"), ("a", 5, 9, day, "Anna"), ("b", 1, 4, day, "Bo"), ("b", 1, 9, day, None)]
    written = []
    monkeypatch.setattr(customer_history, "materialize", lambda df: written.append(df) or df)
    names_at_changes(spark.createDataFrame(rows, "customer_id string, from_pos int, to_pos int, event_ts timestamp_ntz, customer_name string"), 9)
    assert [(r["customer_id"], r["pos"]) for r in written[0].where("unsure").collect()] == [("b", 4)]
