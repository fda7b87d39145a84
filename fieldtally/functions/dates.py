"""Date arithmetic that does not depend on the session's time zone or parser settings."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    dayofyear,
    explode,
    floor,
    lit,
    make_date,
    regexp_replace,
    sequence,
    trunc,
    unix_seconds,
    when,
)

from fieldtally.functions.logic import ColumnOrName, as_column
from fieldtally.rules import CALENDAR_END, CALENDAR_START, YearRange

_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def date_literal(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def parse_us_date(text: ColumnOrName) -> Column:
    """Parse an M/d/yyyy date, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(
        text.rlike(_US_DATE_PATTERN),
        regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def is_in_calendar(date_col: ColumnOrName) -> Column:
    """Check whether the date is within the warehouse calendar's range."""
    return as_column(date_col).between(
        date_literal(CALENDAR_START), date_literal(CALENDAR_END)
    )


def to_date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def us_week_of_year(date_col: ColumnOrName) -> Column:
    """Return the US week number: week 1 starts on 1 January and later weeks on Sunday, unlike ISO ``weekofyear``."""
    jan1_weekday_offset = dayofweek(trunc(date_col, "year")) - 1
    return ceil((dayofyear(date_col) + jan1_weekday_offset) / 7).cast("int")


def year_quarter(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Build a label such as ``2023-Q1`` that sorts chronologically."""
    return concat(
        as_column(year).cast("string"), lit("-Q"), as_column(quarter).cast("string")
    )


def month_index(
    year: ColumnOrName = "payment_year", month: ColumnOrName = "payment_month"
) -> Column:
    """Return a sequential month index for window frames that span calendar months."""
    return as_column(year) * 12 + as_column(month) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    index = as_column(index)
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def month_index_range(years: YearRange) -> range:
    """Return the :func:`month_index` of every month in the inclusive year range."""
    return range(years[0] * 12, (years[1] + 1) * 12)


def calendar_month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates: 31 January to 1 February is 1."""
    return month_index(F.year(end), F.month(end)) - month_index(
        F.year(start), F.month(start)
    )


def explode_range(start: int, end: int) -> Column:
    """Explode into one row per period index from ``start`` to ``end`` inclusive, to fill gaps in a time series."""
    return explode(sequence(lit(start), lit(end), lit(1)))
