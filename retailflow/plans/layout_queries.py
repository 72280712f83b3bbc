"""Physical layout of the classic fact for range scans and point lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.facts import FACT_COLUMNS
from ..sources.storage import Store, scratch_root
from .classic_star import classic_star

CLUSTERED_COLUMNS = ["order_id", "customer_sk", "product_sk", "region_sk", "date_sk", "sales_amount", "quantity_sold",
                     "profit_amount", "unit_price", "profit_ratio"]
LOOKUP_COLUMNS = ["order_id", "customer_id", "product_name"]


def write_clustered(store: Store, fact: DataFrame, key: str = "date_sk", table: str = "fact_sales_clustered") -> DataFrame:
    """Write ``fact`` range-partitioned and sorted on ``key``, then on the order id.

    Each output file then covers a contiguous key range (NULL keys first), so Parquet
    min/max statistics let a range filter on ``key`` skip every file outside the range.
    The order id lets a busy date, or all rows without one, spread over several files.
    """
    order = [F.col(key).asc_nulls_first(), F.col("order_id").asc_nulls_first()]
    laid_out = fact.repartitionByRange(*order).sortWithinPartitions(*order)
    return store.write(laid_out, table)


def write_with_lookup_indexes(store: Store, fact: DataFrame, columns: list[str] = LOOKUP_COLUMNS,
                              table: str = "fact_sales_indexed") -> DataFrame:
    """Write ``fact`` with a Parquet bloom filter per row group on each lookup column.

    An equality or IN filter on one of them is pushed to the scan, which skips row groups
    whose bloom filter rules the values out.
    """
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}
    return store.write(fact, table, options=options)


def point_lookup(indexed: DataFrame, column: str, values: list[str]) -> DataFrame:
    if column not in LOOKUP_COLUMNS:
        raise ValueError(f"lookups are indexed on {LOOKUP_COLUMNS}, not {column}")
    return indexed.where(F.col(column).isin(values))


def fact_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = classic_star(spark, data_dir).fact.select(*CLUSTERED_COLUMNS)
    return write_clustered(Store(spark, scratch_root(spark, "clustered")), fact)


def fact_point_lookup(spark: SparkSession, data_dir: str, column: str = "customer_id",
                      values: tuple[str, ...] = ("CUST-000000001", "CUST-000001000")) -> DataFrame:
    fact = classic_star(spark, data_dir).fact.select(*FACT_COLUMNS)
    indexed = write_with_lookup_indexes(Store(spark, scratch_root(spark, "indexed")), fact)
    return point_lookup(indexed, column, list(values))
