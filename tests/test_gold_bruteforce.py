"""Gold fact, KPI cards and quarantine against plain Python over the same silver and customer history."""

from __future__ import annotations

import json

import pytest

from retailflow.operators import gold
from retailflow.operators.customer_history import customer_history
from retailflow.operators.medallion import SilverRun
from retailflow.sources.storage import materialize
from retailflow.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gold_fact_kpis_and_quarantine(spark, data_root, scale):
    run = SilverRun(read_table(spark, f"{data_root}/{scale}", "sales_payloads"), materialize)
    silver = materialize(run.silver())
    history = materialize(customer_history(run.versions, run.times, run.n_batches))
    products = materialize(gold.add_unseen_products(silver, None))
    regions = materialize(gold.add_unseen_regions(silver, None))
    fact = gold.gold_fact(silver, history, products, regions)

    s_rows = [r.asDict() for r in silver.collect()]
    current = {r.customer_id for r in history.collect() if r.is_current}
    product_ids = {r.product_id for r in products.collect()}
    region_codes = {r.region_code for r in regions.collect()}
    want = [r for r in s_rows if r["customer_id"] in current and r["product_id"] in product_ids
            and r["region"] in region_codes]
    got = fact.collect()
    assert sorted((r.order_id or "", r.sales_amount, r.event_ts) for r in got) == \
        sorted((r["order_id"] or "", r["sales_amount"], r["event_ts"]) for r in want)
    assert len({r.sales_sk for r in got}) == len(got)

    cards = gold.gold_kpi_cards(fact).first()
    assert cards.revenue == sum(r["sales_amount"] for r in want)
    orders = len({r["order_id"] for r in want if r["order_id"] is not None})
    assert cards.orders == orders

    q = gold.quarantine_rows(silver, None).collect()
    nulls = [r for r in s_rows if r["order_id"] is None]
    ordered = sorted(nulls, key=lambda r: r["row_hash"])
    ordered = sorted(ordered, key=lambda r: (r["event_ts"], r["ingested_at"]), reverse=True)
    assert sum(1 for r in q if r.rule_name == "NOT_NULL_ORDER_ID") == len(nulls)
    dups = [json.loads(r.payload) for r in q if r.rule_name == "DUPLICATE_ORDER"]
    assert len(dups) == max(len(nulls) - 1, 0)
    by_rn = {d["rn"]: d["row_hash"] for d in dups}
    for i, r in enumerate(ordered[1:], start=2):
        assert by_rn[i] == r["row_hash"]
