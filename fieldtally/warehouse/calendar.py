"""The date dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofweek,
    format_string,
    month,
    quarter,
    weekday,
    year,
)

from fieldtally.functions.dates import date_literal, us_week_of_year, to_date_key
from fieldtally.rules import CALENDAR_END, CALENDAR_START


def day_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension's column expressions for ``day``, keyed by column name."""
    return {
        "date_key": to_date_key(day),
        "full_date": day,
        "year": year(day),
        "quarter": quarter(day),
        "quarter_name": format_string("Q%s %s", quarter(day), year(day)),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "month_short": date_format(day, "MMM"),
        "week_of_year": us_week_of_year(day),
        "day_of_week": dayofweek(day),
        "is_weekday": weekday(day) < 5,
    }


def calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension with one row per day from ``start_date`` to ``end_date``, inclusive."""
    day = date_add(date_literal(start_date), col("id").cast("int"))
    day_offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return day_offsets.select(
        *(expr.alias(name) for name, expr in day_attributes(day).items())
    )
