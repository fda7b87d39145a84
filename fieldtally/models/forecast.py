"""Forecast next year's monthly payments from trend and seasonality, as a check on a flat growth quota."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, greatest, lit, make_date

from fieldtally.functions.dates import explode_range
from fieldtally.functions.measures import totals_by_month
from fieldtally.functions.money import sum_amount_or_zero
from fieldtally.rules import REPORT_YEARS, YearRange
from fieldtally.warehouse.star import filter_years, with_market


def forecast_districts(
    facts: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Forecast twelve months of payments for each company and district, floored at zero.

    Each series is fitted by least squares with an intercept per calendar month and a shared slope, treating
    missing months as zero. Every month occurs once a year, so the fit has a closed form using only sums:
    the slope weights each payment solely by its year's offset from the midpoint of the range.
    """
    first_year, last_year = years
    if last_year <= first_year:
        raise ValueError("A trend needs at least two years")
    year_count = last_year - first_year + 1

    def months_from_midpoint(year):
        return year * 12 - (first_year + last_year) * 6

    sum_squares = 12 * sum(
        months_from_midpoint(year) ** 2 for year in range(first_year, last_year + 1)
    )
    slope = (
        sum_amount_or_zero(col("usd") * months_from_midpoint(col("payment_year"))).cast(
            "double"
        )
        / sum_squares
    )
    series = (
        with_market(filter_years(facts, first_year, last_year), companies, geography)
        .groupBy("company_name", "sales_district", "payment_year", "payment_month")
        .agg(sum_amount_or_zero().alias("usd"))
        .groupBy("company_name", "sales_district")
        .agg(slope.alias("monthly_slope"), totals_by_month("usd").alias("month_sums"))
    )
    month_mean = element_at("month_sums", col("month")).cast("double") / year_count
    forecast = month_mean + col("monthly_slope") * months_from_midpoint(last_year + 1)
    return series.withColumn("month", explode_range(1, 12)).select(
        "company_name",
        "sales_district",
        make_date(lit(last_year + 1), "month", lit(1)).alias("month_start"),
        "monthly_slope",
        greatest(forecast, lit(0.0)).alias("forecast_usd"),
    )
