"""Calendar buckets used by the monthly and weekly reports.

All times are zone-less (timestamp_ntz), so bucketing goes through
``to_date`` and stays independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(calendar_date(ts), "yyyy-MM")


def month_start(ts: Column | str) -> Column:
    """First day of the month, a date; sorts chronologically."""
    return F.trunc(calendar_date(ts), "month")


def month_name(ts: Column | str) -> Column:
    """English month name, ``January`` to ``December``."""
    return F.date_format(calendar_date(ts), "MMMM")


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the date."""
    d = calendar_date(ts)
    return F.date_sub(d, F.weekday(d))


def monday_week_number(ts: Column | str) -> Column:
    """Monday-based week of the year, 0 to 53, never spilling into another year.

    Week 1 is the first week with four or more days in the year; days before
    it are week 0.  With w the weekday of 1 January (Monday 0), the week of a
    date is floor((day_of_year + (w + 3) mod 7 + 3) / 7).
    """
    d = calendar_date(ts)
    jan1_weekday = F.weekday(F.trunc(d, "year"))
    return F.floor((F.dayofyear(d) + F.pmod(jan1_weekday + 3, F.lit(7)) + 3) / 7).cast("int")
