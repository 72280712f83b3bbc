"""Date and time expressions.

Spark's ``monthname`` and ``dayname`` give three-letter English names (``Jan``, ``Mon``),
which is the form every calendar column here uses. ``dayofweek`` counts Sunday as 1,
so ``day_of_week`` (Sunday 0 .. Saturday 6) is ``dayofweek - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# A classic order date: four-digit year, one- or two-digit month and day, dash separated.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd(c: Column | str) -> Column:
    """A real calendar date written Y-M-D, else NULL (``2024-02-30`` and ``03/07/2024`` are NULL)."""
    c = col_of(c)
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def parse_any_date(c: Column | str) -> Column:
    """A date written ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``MM/dd/yyyy``, else NULL."""
    c = col_of(c)
    return F.coalesce(
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")),
        F.when(c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(c, "yyyy/MM/dd")),
        F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "MM/dd/yyyy")),
    )


def parse_event_ts(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ISO ``yyyy-MM-ddTHH:mm:ss[.ffffff]``, else NULL."""
    c = col_of(c)
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ ][0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)$"
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` integer key of a date."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week0(d: Column | str) -> Column:
    """Sunday 0 .. Saturday 6."""
    return (F.dayofweek(col_of(d)) - 1).cast("int")


def quarter_year_label(d: Column | str) -> Column:
    """``Q1-2024``."""
    d = col_of(d)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("-"), F.year(d).cast("string"))


def boundaries_crossed(unit: str, start: Column, end: Column) -> Column:
    """Number of ``unit`` boundaries crossed from ``start`` to ``end`` (both truncated first)."""
    return F.timestamp_diff(unit, F.date_trunc(unit, start), F.date_trunc(unit, end))


def seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds with fractions between two timestamps."""
    return (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / F.lit(1_000_000.0)


def months_between_starts(a: Column, b: Column) -> Column:
    """Whole months from the month of ``a`` to the month of ``b``."""
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")
