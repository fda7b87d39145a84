"""All dashboard measures with configurable grain and filters, for ad hoc analysis."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    lag,
    lit,
    rank,
    try_divide,
    when,
    year,
    zeroifnull,
)

from fieldtally.functions import measures
from fieldtally.functions.dates import explode_range, month_index, month_start
from fieldtally.functions.money import null_to_zero, sum_amount, sum_amount_or_zero
from fieldtally.rules import DEFAULT_QUOTA_PLAN, REPORT_YEARS, QuotaPlan, YearRange
from fieldtally.tables import TOTAL
from fieldtally.warehouse.star import filter_years, with_market

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def sliced_measures(
    facts: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    by: Sequence[str] = ("sales_district",),
    period: Literal["month", "quarter", "year"] = "quarter",
    years: YearRange = REPORT_YEARS,
    company: str | None = None,
    region: str | None = None,
    plan: QuotaPlan = DEFAULT_QUOTA_PLAN,
) -> DataFrame:
    """Return one row per period and territory, even without payments. ``by`` lists geography columns to group by.

    ``years``, ``company`` and ``region`` behave like the dashboard filters. Lookback measures include
    data from before the year range, and the focal company's market share ignores the company filter.
    """
    months_per_period = MONTHS_PER_PERIOD[period]
    periods_per_year = 12 // months_per_period
    start_year, end_year = years
    territories = (
        geography if region is None else geography.filter(col("region") == region)
    )
    company_filter = lit(True) if company is None else col("company_name") == company

    period_totals = (
        with_market(
            filter_years(facts, start_year - 1, end_year), companies, territories
        )
        .groupBy(
            *by, floor(month_index() / months_per_period).cast("int").alias("period")
        )
        .agg(
            sum_amount(where=company_filter).alias("usd"),
            count_if(company_filter).alias("records"),
            count_distinct(when(company_filter, col("surgeon_key"))).alias("surgeons"),
            measures.count_active_months(where=company_filter).alias("active_months"),
            measures.percent(
                sum_amount_or_zero(where=col("is_focal")), sum_amount()
            ).alias("focal_share_pct"),
        )
    )
    spine = territories.select(
        *by,
        explode_range(
            (start_year - 1) * periods_per_year, (end_year + 1) * periods_per_year - 1
        ).alias("period"),
    )
    time_series = (
        spine.distinct()
        .join(period_totals, [*by, "period"], "left")
        .withColumns(
            {
                "payment_year": floor(col("period") / periods_per_year),
                "total_usd": null_to_zero("usd"),
            }
        )
        .withColumn(
            "prior_year_usd",
            lag("usd", periods_per_year).over(
                Window.partitionBy(*by).orderBy("period")
            ),
        )
    )

    rolling_window = measures.trailing_window(by, "period", periods_per_year)
    rolling_mean = try_divide(
        F.sum("usd").over(rolling_window).cast("double"),
        F.sum("active_months").over(rolling_window),
    )
    quota = measures.compute_quota("prior_year_usd", plan)
    return time_series.select(
        *by,
        month_start(col("period") * months_per_period).alias("period_start"),
        "total_usd",
        zeroifnull("records").alias("payment_records"),
        zeroifnull("surgeons").alias("unique_surgeons"),
        measures.year_to_date("total_usd", by, "period").alias("ytd_usd"),
        "prior_year_usd",
        (col("total_usd") - col("prior_year_usd")).cast(TOTAL).alias("yoy_growth_usd"),
        measures.growth_pct("total_usd", "prior_year_usd").alias("yoy_growth_pct"),
        rolling_mean.alias("rolling_12mo_avg"),
        quota.alias("quota_usd"),
        measures.percent("total_usd", quota).alias("attainment_pct"),
        measures.gap_to_quota("total_usd", quota).alias("gap_usd"),
        "focal_share_pct",
        rank()
        .over(Window.partitionBy("period").orderBy(desc("total_usd")))
        .alias("territory_rank"),
    ).filter(year("period_start") >= start_year)
