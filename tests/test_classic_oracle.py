"""Classic queries against independent DuckDB SQL over the same landed tables."""

from __future__ import annotations

import pytest

from retailflow.plans import classic_queries as cq
from retailflow.plans import classic_sql as S

from .compare import assert_same, duck

CASES = [
    ("classic_stage_sales", cq.classic_stage_sales, S.STAGE_SALES_SQL),
    ("margin_band_distribution", cq.margin_band_distribution, S.MARGIN_BAND_DISTRIBUTION_SQL),
    ("classic_dim_customer", cq.classic_dim_customer, S.DIM_CUSTOMER_SQL),
    ("classic_dim_product", cq.classic_dim_product, S.DIM_PRODUCT_SQL),
    ("top_products", cq.top_products, S.TOP_PRODUCTS_SQL),
    ("category_revenue", cq.category_revenue, S.CATEGORY_REVENUE_SQL),
    ("region_performance", cq.region_performance, S.REGION_PERFORMANCE_SQL),
    ("monthly_trend", cq.monthly_trend, S.MONTHLY_TREND_SQL),
    ("kpi_summary", cq.kpi_summary, S.KPI_SUMMARY_SQL),
    ("staging_null_profile", cq.staging_null_profile, S.STAGING_NULL_PROFILE_SQL),
    ("duplicate_order_report", cq.duplicate_order_report, S.DUPLICATE_ORDER_REPORT_SQL),
    ("load_reject_summary", cq.load_reject_summary, S.LOAD_REJECT_SUMMARY_SQL),
    ("classic_dim_date", cq.classic_dim_date, S.DIM_DATE_SQL),
    ("customer_rfm", cq.customer_rfm, S.CUSTOMER_RFM_SQL),
    ("category_quarter_share", cq.category_quarter_share, S.CATEGORY_QUARTER_SHARE_SQL),
    ("weekday_revenue_profile", cq.weekday_revenue_profile, S.WEEKDAY_REVENUE_PROFILE_SQL),
    ("holiday_revenue_comparison", cq.holiday_revenue_comparison, S.HOLIDAY_REVENUE_COMPARISON_SQL),
    ("customer_cohort_revenue", cq.customer_cohort_revenue, S.CUSTOMER_COHORT_REVENUE_SQL),
    ("customer_name_conflicts", cq.customer_name_conflicts, S.CUSTOMER_NAME_CONFLICTS_SQL),
    ("cdc_pending_summary", cq.cdc_pending_summary, S.PENDING_SUMMARY_SQL),
    ("product_category_conflicts", cq.product_category_conflicts, S.PRODUCT_CATEGORY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, data_root, scale, name, query, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)
