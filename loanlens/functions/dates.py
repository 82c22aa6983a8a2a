"""Date helpers. Filters compare the date column directly to allow predicate pushdown."""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def in_year(column: str, year: int) -> Column:
    """Check whether a date falls in the given calendar year."""
    return F.col(column).between(date(year, 1, 1), date(year, 12, 31))


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the start of its month, a cheaper grouping key than a formatted string."""
    return F.trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, offset: int = 0) -> date:
    """Return the last day of the month ``offset`` months after ``day``."""
    first_day = month_start(day, offset)
    return first_day.replace(
        day=calendar.monthrange(first_day.year, first_day.month)[1]
    )


def month_range(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month in the date range, including the start and end months."""
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    if num_months < 1:
        raise ValueError(
            f"the last month, {end_date:%Y-%m}, precedes the first, {start_date:%Y-%m}"
        )
    return [month_start(start_date, offset) for offset in range(num_months)]
