"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ["order_feed", "order_changes", "holiday_calendar", "region_territories", "sales_payloads",
          "pipeline_runs", "query_history", "check_history"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [dict(zip(names, r)) for r in cur.fetchall()]
    columns = columns or names
    got = [r.asDict() for r in spark_df.collect()]
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
