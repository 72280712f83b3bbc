"""Monthly revenue as it was known when the month closed, beside what is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .facts import lookup_join


def revenue_restatement(versions: DataFrame, times: DataFrame, n_batches: int) -> DataFrame:
    """One row per month of orders held at its close or held now.

    ``versions`` are the rows silver ever stored with the load batches that wrote and replaced them. A row counts
    for the month of its own order date, so only that month's close has to lie between the two, and each version
    is looked at once. A batch belongs to the close if it was loaded before the next month began.
    """
    replaced = times.select(F.col("batch_pos").alias("to_pos"), F.col("batch_time").alias("replaced_at"))
    rows = lookup_join(versions.where(F.col("order_date").isNotNull()), replaced, "to_pos")
    month = F.trunc("order_date", "MM")
    close = F.add_months(month, 1).cast("timestamp_ntz")
    at_close = (F.col("ingested_at") < close) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= close))
    now = F.col("to_pos") == n_batches

    def revenue(held) -> F.Column:
        return F.coalesce(F.sum(F.when(held, F.col("sales_amount"))), F.lit(0)).cast("decimal(22,2)")

    months = rows.where(at_close | now).groupBy(month.alias("sales_month")).agg(
        F.count_if(at_close).alias("orders_at_close"), revenue(at_close).alias("revenue_at_close"),
        F.count_if(now).alias("orders_now"), revenue(now).alias("revenue_now"))
    return months.withColumn("restated", (F.col("revenue_now") - F.col("revenue_at_close")).cast("decimal(23,2)"))
