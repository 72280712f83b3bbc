"""Where landed lines and their money go on the way to the star, file by file.

Every row keeps the name of the file it came from through raw, staging and fact, so the counts come from the rows
of the star themselves and not from a second calculation beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import MONEY
from ..operators.dimensions import dim_customer, dim_product, dim_region
from ..operators.facts import fact_sales
from ..operators.staging import stage_sales
from ..sources.classic_feed import accepted, tag_landed_lines
from ..sources.storage import materialize
from ..sources.tables import read_table
from .classic_star import CALENDAR_END, CALENDAR_START, clock

TOTAL = "decimal(28,2)"


def reconcile_files(lines: DataFrame, territories: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per landed file: its lines, those refused or dropped, and what the fact holds of it.

    ``dropped_rows`` passed the raw load but have no order id or no date to stage them by. ``zeroed_rows`` have a sales
    text that is no amount and counts as 0. ``orphan_rows`` miss at least one dimension.
    """
    now = clock()
    tagged = tag_landed_lines(lines)
    unread = F.col("sales").isNotNull() & F.col("sales").try_cast(MONEY).isNull()
    staged = materialize(stage_sales(accepted(tagged).withColumn("_zeroed", unread), now, carry=["_file_name", "_zeroed"]))
    fact = fact_sales(staged, dim_customer(staged, now), dim_product(staged, now), dim_region(territories, now), start, end,
                      carry=["_file_name", "_zeroed"])
    orphan = F.greatest(*(F.col(k).isNull() for k in ("customer_sk", "product_sk", "region_sk", "date_sk")))
    landed = tagged.groupBy("_file_name").agg(F.count("*").alias("landed_rows"), F.count("_reject_reason").alias("rejected_rows"))
    reached = fact.groupBy("_file_name").agg(
        F.count("*").alias("staged_rows"), F.count_if("_zeroed").alias("zeroed_rows"), F.sum("sales_amount").alias("staged_sales"),
        F.count_if(orphan).alias("orphan_rows"), F.sum(F.when(orphan, F.col("sales_amount"))).alias("orphan_sales"))

    def shown(name: str, kind: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return landed.join(reached, "_file_name", "left").select(
        F.col("_file_name").alias("file_name"), "landed_rows", "rejected_rows",
        (F.col("landed_rows") - F.col("rejected_rows") - F.coalesce("staged_rows", F.lit(0))).alias("dropped_rows"),
        shown("staged_rows", "bigint"), shown("zeroed_rows", "bigint"), shown("staged_sales", TOTAL),
        shown("orphan_rows", "bigint"), shown("orphan_sales", TOTAL))


def feed_to_star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_files(read_table(spark, data_dir, "order_feed"), read_table(spark, data_dir, "region_territories"))
