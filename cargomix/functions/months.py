"""Calendar expressions. A month is represented by the date of its first day."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, month, quarter, trunc, year

# Upper bound on the size of any table with one row per month (years 1 to 9999).
MAX_MONTHS = 12 * 9999
# A month closes when this many days of the next one have passed.
DAYS_UNTIL_CLOSE = 10


def date_literal(day: dt.date | None) -> Column:
    """Return a date literal, or a null of type date for ``None``."""
    return lit(day.isoformat() if day else None).cast("date")


def month_start(date: Column | str = "date") -> Column:
    return trunc(date, "month")


def month_number(date: Column | str = "date") -> Column:
    """Return a month index that increases by one with each calendar month."""
    return year(date) * 12 + month(date)


def format_month(date: Column | str = "date") -> Column:
    return date_format(date, "yyyy-MM")


def calendar_features(
    first_year: Column | int, date: Column | str = "date"
) -> dict[str, Column]:
    """Return ``month``, ``quarter`` and the time index ``t`` (1 in January of ``first_year``)."""
    return {
        "month": month(date),
        "quarter": quarter(date),
        "t": month_number(date) - 12 * first_year,
    }
