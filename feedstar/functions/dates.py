"""UTC calendar days and the date dimension's attributes.

A day is always the UTC day of an instant, computed from epoch microseconds
so that the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    us = F.unix_micros(ts)
    # (us - pmod(us, D)) is an exact multiple of D below 2^53, so the double
    # quotient is an exact integer; pmod keeps days before 1970 right.
    days = (us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))

def date_key(day: Column) -> Column:
    """``yyyymmdd`` of a date as an integer."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def iso_day_of_week(day: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(day) + 1).cast("short")


def calendar_columns(day: Column) -> dict[str, Column]:
    """The attributes of one ``dim_date`` row, keyed by column name."""
    dow = iso_day_of_week(day)
    return {
        "date_key": date_key(day),
        "full_date": day,
        "day_number": F.dayofmonth(day).cast("short"),
        "month_number": F.month(day).cast("short"),
        "month_name": F.date_format(day, "MMMM"),
        "quarter_number": F.quarter(day).cast("short"),
        "year_number": F.year(day).cast("short"),
        "day_of_week_number": dow,
        "day_name": F.date_format(day, "EEEE"),
        "is_weekend": dow >= F.lit(6),
    }
