"""Small hand-built cases for the cleaning, merge, key and quality rules, including odd rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailflow.functions.numbers import parse_money, parse_whole
from retailflow.functions.text import clean_field, title_case
from retailflow.operators import cdc
from retailflow.operators.customer_history import interval_blocks, point_blocks
from retailflow.operators.keys import assign_surrogate_keys, global_rank, ordered_row_number
from retailflow.operators.staging import stage_sales
from retailflow.sources.classic_feed import FIELD_NAMES, load_raw, rejected, tag_landed_lines

NOW = dt.datetime(2026, 1, 1)
LOADED = dt.datetime(2025, 1, 1, 8, 0)


def landed(spark, rows):
    """Landed lines from (ten fields) tuples; file and line numbers are made up for the test."""
    data = [tuple(r) + ("f.csv", i + 2, LOADED) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ", ".join(f"{n} string" for n in FIELD_NAMES)
                                 + ", source_file string, line_number bigint, loaded_at timestamp_ntz")


def row(oid="ORD-1", date="2024-01-05", cust="C1", name="ann lee", product="Mouse", cat="Tech", region="north",
        sales="45.99", qty="2", profit="12.50"):
    return (oid, date, cust, name, product, cat, region, sales, qty, profit)


def test_title_case_and_tokens(spark):
    df = spark.createDataFrame([("o'dwyer-hahn",), ("  MARY-jane ",), ("3rd",), ("élodie",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["O'Dwyer-Hahn", "  Mary-Jane ", "3Rd", "Élodie"]
    toks = spark.createDataFrame([(t,) for t in ["NULL", "null", "N/A", "NA", "", " x ", "\tNA", "Null"]], "s string")
    assert [r[0] for r in toks.select(clean_field("s")).collect()] == [None, None, None, None, None, "x", "\tNA", "Null"]


def test_number_parsing(spark):
    df = spark.createDataFrame([(s,) for s in ["abc", "12.345", "1e3", "NaN", "$4", "-2.5", "2.5", None]], "s string")
    got = df.select(parse_money("s").alias("m"), parse_whole("s").alias("q")).collect()
    assert [float(r.m) for r in got] == [0.0, 12.35, 1000.0, 0.0, 0.0, -2.5, 2.5, 0.0]
    assert [r.q for r in got] == [0, 12, 1000, 0, 0, -3, 3, 0]


def test_reject_rules(spark):
    lines = landed(spark, [row(), row(oid=None), row(oid="X" * 21), row(name="n" * 101),
                           ("ORD-9", "2024-01-05") + (None,) * 8, row(oid="NA")])
    tagged = tag_landed_lines(lines)
    assert load_raw(lines).count() == 2
    reasons = sorted(r["_reject_reason"] for r in rejected(tagged).collect())
    assert reasons == ["customer_name longer than 100 characters", "order_id is NULL", "order_id is NULL",
                       "order_id longer than 20 characters"]


def test_staging_rules(spark):
    lines = landed(spark, [
        row(), row(oid=" ord-2 ", date="2024-3-7", sales="abc", qty="2.5"), row(oid="ORD-3", date="2024-02-30"),
        row(oid="ORD-4", date="03/07/2024"), row(oid="ORD-5", sales="100", profit="30"),
        row(oid="ORD-6", sales="100", profit="29.99"), row(oid="ORD-7", sales="0"),
        row(oid="ORD-8", sales="-100", profit="-40", qty="0"), row(oid="ORD-9", name=None, region=None, cat=None),
    ])
    stg = {r.order_id: r for r in stage_sales(load_raw(lines), NOW).collect()}
    assert sorted(stg) == ["ORD-1", "ORD-2", "ORD-5", "ORD-6", "ORD-7", "ORD-8", "ORD-9"]
    assert float(stg["ORD-1"].unit_price) == 23.0 and stg["ORD-1"].profit_margin_band == "Medium"
    assert stg["ORD-1"].order_quarter == "Q1-2024" and stg["ORD-1"].order_month_name == "Jan"
    assert stg["ORD-2"].order_date == dt.date(2024, 3, 7) and float(stg["ORD-2"].sales) == 0 and stg["ORD-2"].quantity == 3
    assert stg["ORD-5"].profit_margin_band == "High" and stg["ORD-6"].profit_margin_band == "Medium"
    assert stg["ORD-7"].profit_margin_band == "No Revenue"
    assert stg["ORD-8"].profit_margin_band == "High" and float(stg["ORD-8"].profit_ratio) == 0
    assert float(stg["ORD-8"].unit_price) == 0
    assert stg["ORD-9"].customer_name == "Unknown Customer" and stg["ORD-9"].region == "Unknown"
    assert stg["ORD-9"].category == "Uncategorized" and stg["ORD-1"].region == "North"


def changes_frame(spark, rows):
    """Change rows made up for the test: (ten fields, action, is_update, seq)."""
    data = [r[:10] + (r[10], r[11], f"row{i}", r[12], LOADED) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ", ".join(f"{n} string" for n in FIELD_NAMES)
                                 + ", cdc_action string, is_update boolean, row_id string, change_seq bigint,"
                                   " changed_at timestamp_ntz")


def test_cdc_merge_cases(spark):
    target = stage_sales(load_raw(landed(spark, [row(oid="A"), row(oid="A"), row(oid="B"), row(oid="C"),
                                                 row(oid="D")])), NOW)
    ch = changes_frame(spark, [
        row(oid="A") + ("DELETE", True, 1), row(oid="A", sales="55.99") + ("INSERT", True, 1),
        row(oid="B") + ("DELETE", False, 2),
        row(oid="Z") + ("DELETE", False, 3),
        row(oid="C") + ("DELETE", True, 4), row(oid="C", date="2024-02-30") + ("INSERT", True, 4),
        row(oid="N", sales="10") + ("INSERT", False, 5), row(oid="N", sales="10") + ("INSERT", False, 5),
        row(oid="D", sales="1") + ("INSERT", True, 6), row(oid="D", sales="2") + ("INSERT", True, 7),
    ])
    merged = cdc.apply_changes(target, ch, NOW).collect()
    by = {}
    for r in merged:
        by.setdefault(r.order_id, []).append(float(r.sales))
    assert by == {"A": [55.99, 55.99], "N": [10.0], "D": [2.0]}
    partial = cdc.apply_changes(target, ch, NOW, cdc.PARTIAL_UPDATE_COLUMNS).collect()
    assert sorted(r.order_id for r in partial) == ["A", "A", "D", "N"]


def test_snapshot_changes_law(spark):
    before = stage_sales(load_raw(landed(spark, [row(oid="A"), row(oid="A"), row(oid="B"), row(oid="C")])), NOW)
    after = stage_sales(load_raw(landed(spark, [row(oid="A"), row(oid="B", sales="9"), row(oid="D")])), NOW)
    feed = cdc.snapshot_changes(before, after)
    cols = cdc.DIFF_COLUMNS
    dels = feed.where("cdc_action = 'DELETE'").select(*cols)
    ins = feed.where("cdc_action = 'INSERT'").select(*cols)
    rebuilt = before.select(*cols).exceptAll(dels).unionByName(ins)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, after.select(*cols).collect()), key=repr)
    flags = {(r.order_id, r.cdc_action): r.is_update for r in feed.collect()}
    assert flags[("B", "INSERT")] is True and flags[("D", "INSERT")] is False and flags[("C", "DELETE")] is False


def test_global_rank_matches_window_rank(spark):
    rnd = random.Random(7)
    vals = [(i, rnd.choice([1.0, 2.0, 2.0, 5.0, 7.5]) * rnd.randint(1, 40)) for i in range(3000)]
    df = spark.createDataFrame(vals, "id int, v double")
    ours = {r.id: r.r for r in global_rank(df, "v", "r", buckets=16).collect()}
    ref = {r.id: r.r for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc()))).collect()}
    assert ours == ref


def test_surrogate_keys_stable_and_distinct(spark):
    names = [(f"C{i:05d}",) for i in range(2000)]
    a = spark.createDataFrame(names, "customer_id string").repartition(3)
    b = spark.createDataFrame(list(reversed(names)), "customer_id string").repartition(11)
    ka = {r.customer_id: r.sk for r in assign_surrogate_keys(a, ["customer_id"], "sk").collect()}
    kb = {r.customer_id: r.sk for r in assign_surrogate_keys(b, ["customer_id"], "sk").collect()}
    assert ka == kb and len(set(ka.values())) == len(ka)
    existing = spark.createDataFrame([("C00001", 500), ("OLD", 900)], "customer_id string, sk bigint")
    kc = {r.customer_id: (r.sk, r.is_new) for r in assign_surrogate_keys(a, ["customer_id"], "sk", existing).collect()}
    assert kc["C00001"] == (500, False) and kc["OLD"] == (900, False)
    assert min(v for v, new in kc.values() if new) > 900


def test_ordered_row_number(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(i, rnd.randint(0, 50), f"h{rnd.randint(0, 9)}") for i in range(1500)],
                               "id int, t int, h string")
    order = [F.col("t").desc(), F.col("h").asc(), F.col("id").asc()]
    ours = {r.id: r.rn for r in ordered_row_number(df, order, "rn").collect()}
    ref = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert ours == ref


def test_interval_blocks_cover_exactly(spark):
    n = 37
    pairs = [(lo, hi) for lo in range(n) for hi in range(lo, n + 1)]
    df = spark.createDataFrame(pairs, "lo int, hi int")
    levels = 7
    blocks = df.select("lo", "hi", interval_blocks("lo", "hi", levels).alias("b")).collect()
    for r in blocks:
        covered = set()
        for b in r.b:
            covered |= set(range(b.node << b.lvl, (b.node + 1) << b.lvl))
        assert covered == set(range(r.lo, r.hi)), (r.lo, r.hi)
    probes = spark.createDataFrame([(p,) for p in range(n)], "pos int").select(
        "pos", point_blocks("pos", levels).alias("b")).collect()
    for r in probes:
        assert all((b.node << b.lvl) <= r.pos < ((b.node + 1) << b.lvl) for b in r.b)
