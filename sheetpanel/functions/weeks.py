"""ISO week helpers and timezone-naive timestamp arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    lit,
    lpad,
    make_date,
    trunc,
    weekofyear,
    when,
)

DAYS_PER_YEAR = 365.25


def iso_monday(year: Column, week: Column) -> Column:
    """Return the Monday of an ISO week, or null if the year has no such week."""
    january_4 = make_date(year.try_cast("int"), lit(1), lit(4))
    is_valid_week = week.between(1, 52) | ((week == 53) & (weeks_in_year(year) == 53))
    return when(is_valid_week, date_add(trunc(january_4, "week"), 7 * (week - 1)))


def weeks_in_year(year: Column) -> Column:
    """Return the number of weeks in an ISO year (52 or 53)."""
    return weekofyear(make_date(year.try_cast("int"), lit(12), lit(28)))


def year_to_string(year: Column) -> Column:
    """Format a year as the tables' four-digit string. Aggregations use the number, as strings would force a sort."""
    return lpad(year.cast("string"), 4, "0")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two timezone-naive timestamps, regardless of the session time zone."""
    return (end - start).cast("decimal(18, 6)")
