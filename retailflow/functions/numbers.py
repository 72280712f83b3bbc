"""Numeric parsing expressions.

Money is held as ``decimal(18,2)`` (classic) or ``decimal(12,2)`` (medallion) so sums
do not depend on the order rows are added in. A string-to-decimal cast rounds half-up
and accepts a sign and an exponent; anything else (``abc``, ``NaN``, ``$4``) is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

MONEY = "decimal(18,2)"
WIDE = "decimal(38,18)"


def parse_money(c: Column | str, dtype: str = MONEY) -> Column:
    """Decimal text rounded half-up to cents; unparsable or missing text gives 0."""
    return F.coalesce(col_of(c).try_cast(dtype), F.lit(0).cast(dtype))


def parse_whole(c: Column | str) -> Column:
    """A number rounded half away from zero to a whole ``bigint``; otherwise 0."""
    rounded = F.round(col_of(c).try_cast(WIDE), 0)
    return F.coalesce(rounded.try_cast("bigint"), F.lit(0).cast("bigint"))


def pct_of(num: Column, den: Column) -> Column:
    """round(100 * num / den, 2) as double, for amounts in cents; NULL when den is NULL or 0.

    Rounded once, half away from zero, from whole cents: a decimal division would round to six places first.
    """
    part, whole = (F.abs(c * 100).cast("decimal(30,0)") for c in (num, F.when(den != 0, den)))
    doubled, total = 2 * whole, 20000 * part + whole
    hundredths = (total - total % doubled) / doubled
    return (F.when((num < 0) != (den < 0), -hundredths).otherwise(hundredths) / 100).cast("double")


def round2(c: Column) -> Column:
    return F.round(c, 2).cast("double")
