"""How much work the silver upsert does for each row; the payloads are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from retailflow.operators.medallion import SilverRun


def test_rows_are_sorted_once_and_only_orders_with_several_rows_are_written_again(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [("api", start + dt.timedelta(minutes=10 * batch), json.dumps({"order_id": order, "event_ts": f"2025-01-01 0{batch}:00:00"}))
            for order, batch in (("A", 0), ("A", 1), ("B", 0), ("C", 1), (None, 0), (None, 0), (None, 1))]
    # Without an event time of its own a repeated row has a later one than the stored row; the last row's time is in between.
    rows += [("api", start + dt.timedelta(minutes=10 * batch), json.dumps({"order_id": "D", **more}))
             for batch, more in enumerate([{}, {}, {"event_ts": "2025-01-01 00:05:00"}])]
    written = []

    def keep(df):
        written.append((df._jdf.queryExecution().executedPlan().toString(), df.collect()))
        return df

    run = SilverRun(spark.createDataFrame(rows, "feed string, src_loaded_at timestamp_ntz, payload string"), keep)
    (_, winners), (_, folded) = written[1:]
    assert sorted(r["order_id"] or "" for r in winners) == ["", "", "A", "A", "B", "C", "D", "D", "D"]
    assert [(r["order_id"], r["outcome"]) for r in folded] == [("D", "inserted"), ("D", "unchanged"), ("D", "updated")]
    plan = written[1][0]
    # Rows are sorted after they are sent to their order id's task and not again for a later step.
    assert plan.count("Exchange hashpartitioning(_place") == 1 and plan.count("Sort [_place") == 1
    assert sorted(r["outcome"] for r in run.outcomes.collect()) == ["inserted"] * 6 + ["unchanged"] + ["updated"] * 2
