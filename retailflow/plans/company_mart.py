"""Company-wide sales: both tracks' facts in one stored table and its monthly mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import company_sales as ops
from ..sources.storage import Store, scratch_root
from .classic_star import classic_star
from .medallion_queries import medallion_star


def write_company_mart(store: Store, classic: DataFrame, medallion: DataFrame, medallion_products: DataFrame) -> DataFrame:
    """Replace ``company_sales`` and ``company_sales_mart``; a rerun duplicates nothing."""
    sales = store.write(ops.company_sales(classic, medallion, medallion_products), "company_sales")
    return store.write(ops.company_mart(sales), "company_sales_mart")


def company_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    star = medallion_star(spark, data_dir)
    store = Store(spark, scratch_root(spark, "company-mart"))
    return write_company_mart(store, classic_star(spark, data_dir).fact, star.fact, star.products)
