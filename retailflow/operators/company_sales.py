"""Sales of the classic and the medallion track in one table, and their monthly mart by region and product.

The tracks hold different orders, even where order ids coincide, so every row says which track it is from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_spaces

MONEY = "decimal(28,2)"


def _label(name: str, missing: str) -> Column:
    """The name in upper case without surrounding spaces; ``missing`` for NULL and blank."""
    text = F.upper(trim_spaces(name))
    return F.when(text != "", text).otherwise(F.lit(missing))


def company_sales(classic: DataFrame, medallion: DataFrame, medallion_products: DataFrame) -> DataFrame:
    """Every row of both facts, marked by track, with region and product under common names."""
    named = medallion.join(medallion_products.select("product_id", "product_name"), "product_id", "left")

    def rows(track: str, fact: DataFrame, region: str, quantity: str) -> DataFrame:
        return fact.select(
            F.lit(track).alias("track"), "order_id", F.col("date_sk").cast("int").alias("date_sk"),
            _label(region, "UNKNOWN").alias("region"), _label("product_name", "UNKNOWN PRODUCT").alias("product_name"),
            F.col("sales_amount").cast("decimal(18,2)").alias("sales"), F.col("profit_amount").cast("decimal(18,2)").alias("profit"),
            F.col(quantity).cast("bigint").alias("quantity"))

    return rows("classic", classic, "region_name", "quantity_sold").unionByName(rows("medallion", named, "region_code", "quantity"))


def company_mart(sales: DataFrame) -> DataFrame:
    """Revenue, profit, units and orders per month, region and product; rows without a date have a NULL month."""
    day = F.col("date_sk")
    month = F.make_date((day / 10000).cast("int"), (day % 10000 / 100).cast("int"), F.lit(1))

    def revenue(track: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("track") == track, F.col("sales"))), F.lit(0)).cast(MONEY).alias(f"{track}_revenue")

    return sales.groupBy(month.alias("sales_month"), "region", "product_name").agg(
        F.sum("sales").cast(MONEY).alias("revenue"), revenue("classic"), revenue("medallion"),
        F.sum("profit").cast(MONEY).alias("profit"), F.sum("quantity").alias("units"),
        F.countDistinct(F.when(F.col("order_id").isNotNull(), F.struct("track", "order_id"))).alias("orders"))
