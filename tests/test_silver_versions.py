"""The rows silver held and when; the payloads are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from retailflow.operators.medallion import SilverRun


def test_a_version_ends_where_the_next_stored_one_begins(spark):
    start, rows = dt.datetime(2025, 1, 1), []
    # The third event is older than the stored one, so it replaces nothing.
    for batch, hour in enumerate([1, 2, 0, 3]):
        event = f"2025-01-01 0{hour}:00:00"
        rows.append(("api", start + dt.timedelta(minutes=10 * batch), json.dumps({"order_id": "A", "event_ts": event})))
    rows.append(("api", start, json.dumps({"order_id": "B", "event_ts": "2025-01-01 01:00:00"})))
    rows.append(("api", start, json.dumps({"event_ts": "2025-01-01 01:00:00"})))
    written = []

    def keep(df):
        written.append(df.columns)
        return df

    run = SilverRun(spark.createDataFrame(rows, "feed string, src_loaded_at timestamp_ntz, payload string"), keep)
    held = {(r["order_id"], r["from_pos"], r["to_pos"]) for r in run.versions.collect()}
    assert held == {("A", 1, 2), ("A", 2, 4), ("A", 4, 5), ("B", 1, 5), (None, 1, 5)}
    # Batch times, winners and outcomes: the versions need no table of their own.
    assert len(written) == 3
