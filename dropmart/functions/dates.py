"""Date expressions and calendar attributes for the date dimension."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropmart.functions.columns import ColumnOrName, as_column, to_flag

_SATURDAY = 6


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timezone-naive timestamp."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timezone-naive timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def date_key(timestamp: ColumnOrName) -> Column:
    """Convert a date or timestamp to an integer yyyymmdd date key."""
    day = day_of(timestamp)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO 8601 week-numbering year, e.g. 2025 for 30 December 2024."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day_of(timestamp)) + 1


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return to_flag(day_of_week(timestamp) >= _SATURDAY)


def calendar_attributes(day: ColumnOrName) -> list[Column]:
    """Return the twelve columns of the date dimension."""
    return [
        date_key(day).alias("date_key"),
        as_column(day).alias("full_date"),
        iso_year(day).alias("iso_year"),
        F.weekofyear(day).alias("iso_week"),
        F.year(day).alias("year_num"),
        F.quarter(day).alias("quarter_num"),
        F.month(day).alias("month_num"),
        F.monthname(day).alias("month_name"),
        F.dayofmonth(day).alias("day_of_month"),
        day_of_week(day).alias("day_of_week"),
        F.dayname(day).alias("day_name"),
        is_weekend(day).alias("is_weekend"),
    ]
