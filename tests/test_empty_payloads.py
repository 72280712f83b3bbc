"""The medallion track on a day before any payload has landed."""

from __future__ import annotations

from retailflow.plans import medallion_queries as mq
from retailflow.sources.storage import scratch_root
from retailflow.sources.tables import read_table


def test_no_payloads(spark, data_root):
    data_dir = scratch_root(spark, "no-payloads")
    read_table(spark, f"{data_root}/sf0.001", "sales_payloads").limit(0).write.parquet(f"{data_dir}/sales_payloads.parquet")
    assert [tuple(r)[2] for r in mq.medallion_full_refresh(spark, data_dir, f"{data_dir}/tables").collect()] == [0]
    for query in (mq.medallion_dim_date, mq.gold_monthly_trend, mq.product_demand_forecast, mq.revenue_restatement):
        assert query(spark, data_dir).count() == 0
