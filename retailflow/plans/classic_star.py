"""The classic track end to end: landed feed -> raw -> staging -> star schema."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.dimensions import dim_customer, dim_date, dim_product, dim_region
from ..operators.facts import fact_sales
from ..operators.staging import stage_sales
from ..sources.classic_feed import load_raw
from ..sources.storage import materialize as write_once
from ..sources.tables import read_table

# Calendar range of the classic date dimension, both ends included.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass
class ClassicStar:
    raw: DataFrame
    stg: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_region: DataFrame
    fact: DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a written table in the session's checkpoint folder."""
    return write_once(df)


def star_from_staging(spark: SparkSession, stg: DataFrame, holidays: DataFrame, territories: DataFrame,
                      now: dt.datetime, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                      raw: DataFrame | None = None) -> ClassicStar:
    dd = dim_date(spark, start, end, holidays)
    dc = dim_customer(stg, now)
    dp = dim_product(stg, now)
    dr = dim_region(territories, now)
    fact = fact_sales(stg, dc, dp, dr, start, end)
    return ClassicStar(raw, stg, dd, dc, dp, dr, fact)


def classic_star(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                 start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, keep_staging: bool = True) -> ClassicStar:
    """Build the classic star from the landed tables in ``data_dir``.

    Staging feeds the three dimensions and the fact, so it is materialized once.
    """
    now = now or clock()
    raw = load_raw(read_table(spark, data_dir, "order_feed"))
    stg = stage_sales(raw, now)
    if keep_staging:
        stg = materialize(stg)
    return star_from_staging(spark, stg, read_table(spark, data_dir, "holiday_calendar"),
                             read_table(spark, data_dir, "region_territories"), now, start, end, raw)


def staging(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return stage_sales(load_raw(read_table(spark, data_dir, "order_feed")), now or clock())
