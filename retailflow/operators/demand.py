"""Weekly demand per product: exponential smoothing, fitted to each product's own weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS_AHEAD = 4
#: Weights of the latest week to choose from. Small ones average over many weeks, large ones follow changes.
WEIGHTS = [0.02, 0.05, 0.1, 0.2, 0.4]


def _smoothed(weight: float) -> Column:
    """The squared errors that this weight would have made so far, and the level it ends at."""
    start = F.struct(F.lit(0.0).alias("error"), F.lit(0.0).alias("level"), F.lit(0.0).alias("weeks"))

    def step(state: Column, units: Column) -> Column:
        miss = units - state["level"]
        # The first weeks count alike, until the weight of the latest is down to the one chosen.
        gain = F.greatest(F.lit(weight), 1 / (state["weeks"] + 1))
        return F.struct((state["error"] + F.when(state["weeks"] > 0, miss * miss).otherwise(0.0)).alias("error"),
                        (state["level"] + gain * miss).alias("level"), (state["weeks"] + 1).alias("weeks"))

    return F.aggregate("units", start, step)


def demand_forecast(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Units per product and week for the four weeks after ``cutoff``, a Sunday.

    Every product sold up to then gets four rows. Its weeks run from its first sale to the cutoff, weeks without
    sales counting as 0, and only they are used. A series is as long as the calendar, however much is sold.
    ``fact`` needs ``product_id``, ``date_sk`` (``yyyymmdd``) and ``quantity``.
    """
    if cutoff.isoweekday() != 7:
        raise ValueError(f"{cutoff} is not a Sunday")
    day = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
    sold = fact.select("product_id", "quantity", day.alias("day")).where(F.col("day") <= F.lit(cutoff))
    ago = F.floor(F.datediff(F.lit(cutoff), "day") / 7).cast("int")
    weekly = sold.groupBy("product_id", ago.alias("ago")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
    series = weekly.groupBy("product_id").agg(F.max("ago").alias("first"), F.map_from_entries(F.collect_list(F.struct("ago", "units"))).alias("sold"))
    series = series.select("product_id", F.transform(F.sequence("first", F.lit(0), F.lit(-1)), lambda w: F.coalesce(
        F.try_element_at("sold", w), F.lit(0.0))).alias("units"))
    best = F.array_min(F.array(*(_smoothed(w) for w in WEIGHTS)))["level"]
    level = series.select("product_id", F.greatest(best, F.lit(0.0)).alias("forecast_units"))
    weeks = F.explode(F.array(*(F.lit(cutoff + dt.timedelta(days=1 + 7 * i)) for i in range(WEEKS_AHEAD))))
    return level.select("product_id", weeks.alias("week_start"), "forecast_units")
