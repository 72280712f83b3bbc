"""The set-based medallion upsert and customer history against a plain batch-by-batch loop.

The typed payload rows come from the library (parsing is checked elsewhere); this test
replays the load batches one after another in Python, exactly as the rules read, and
compares the final silver table, the per-day audit and the customer versions.
"""

from __future__ import annotations

import datetime as dt

import pytest

from retailflow.operators.customer_history import OPEN_END, customer_history
from retailflow.operators.medallion import SilverRun
from retailflow.sources.tables import read_table


def replay(typed_rows):
    batches = {}
    for r in typed_rows:
        batches.setdefault(r["batch_id"], []).append(r)
    silver, null_rows, history, audit, written = {}, [], {}, {}, []
    for b in sorted(batches):
        rows = batches[b]
        batch_time = max(r["src_loaded_at"] for r in rows)
        day = rows[0]["src_loaded_at"].date()
        a = audit.setdefault(day, {"received": 0, "inserted": 0, "updated": 0, "stale": 0, "unchanged": 0,
                                   "superseded": 0})
        groups = {}
        for r in rows:
            groups.setdefault(r["order_id"], []).append(r)
        for key, g in groups.items():
            a["received"] += len(g)
            a["superseded"] += len(g) - 1
            w = max(g, key=lambda r: (r["event_ts"], r["src_loaded_at"], r["payload"], r["record_source"]))
            w = dict(w, ingested_at=batch_time)
            if key is None:
                null_rows.append(w)
                a["inserted"] += 1
            elif key not in silver:
                silver[key] = w
                a["inserted"] += 1
                written.append((key, w["row_hash"], batch_time))
            elif w["event_ts"] < silver[key]["event_ts"]:
                a["stale"] += 1
            elif w["row_hash"] == silver[key]["row_hash"]:
                a["unchanged"] += 1
            else:
                silver[key] = w
                a["updated"] += 1
                written.append((key, w["row_hash"], batch_time))
        latest = {}
        for r in list(silver.values()) + null_rows:
            c = r["customer_id"]
            if c is None:
                continue
            best = latest.setdefault(c, None)
            if r["customer_name"] is not None and (best is None or (r["event_ts"], r["customer_name"]) > best):
                latest[c] = (r["event_ts"], r["customer_name"])
        for c, best in latest.items():
            name = best[1] if best else None
            versions = history.setdefault(c, [])
            if not versions:
                versions.append([name, batch_time, OPEN_END])
            elif versions[-1][0] != name:
                versions[-1][2] = batch_time
                versions.append([name, batch_time, OPEN_END])
    return silver, null_rows, history, audit, written


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silver_and_history_match_replay(spark, data_root, scale):
    bronze = read_table(spark, f"{data_root}/{scale}", "sales_payloads")
    run = SilverRun(bronze, lambda df: df.checkpoint(eager=True))
    typed = [r.asDict() for r in run.typed.collect()]
    silver, null_rows, history, audit, written = replay(typed)

    got = [r.asDict() for r in run.silver().collect()]
    want = list(silver.values()) + null_rows
    cols = ["order_id", "event_ts", "row_hash", "sales_amount", "customer_name", "ingested_at", "record_source"]
    assert sorted(([r[c] for c in cols] for r in got), key=repr) == sorted(([r[c] for c in cols] for r in want), key=repr)
    assert len(got) == len(want)

    got_audit = {r.load_date: r.asDict() for r in run.audit().collect()}
    for day, counts in audit.items():
        for k, v in counts.items():
            assert got_audit[day][k] == v, (day, k)

    hist = customer_history(run.versions, run.times, run.n_batches).collect()
    got_h = sorted(((r.customer_id, r.customer_name, r.effective_from, r.effective_to, r.is_current) for r in hist),
                   key=repr)
    want_h = sorted(((c, v[0], v[1], v[2], i == len(vs) - 1) for c, vs in history.items() for i, v in enumerate(vs)),
                    key=repr)
    assert got_h == want_h
    assert all(isinstance(v[2], dt.datetime) for v in want_h)


def test_version_history_matches_replay(spark, data_root):
    from retailflow.plans.medallion_queries import silver_version_history

    data_dir = f"{data_root}/sf0.001"
    run = SilverRun(read_table(spark, data_dir, "sales_payloads"))
    *_, written = replay([r.asDict() for r in run.typed.collect()])
    got = silver_version_history(spark, data_dir).where("order_id IS NOT NULL").collect()
    assert sorted((r.order_id, r.row_hash, r.written_at) for r in got) == sorted(written)
    by_key = {}
    for r in got:
        by_key.setdefault(r.order_id, []).append(r)
    for rows in by_key.values():
        rows.sort(key=lambda r: r.written_at)
        assert all(a.replaced_at == b.written_at for a, b in zip(rows, rows[1:]))
        assert rows[-1].replaced_at is None
