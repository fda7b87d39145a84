"""Growth and quota attainment reports for states and sales districts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, try_divide, when

from fieldtally.functions import measures
from fieldtally.functions.dates import explode_range
from fieldtally.functions.money import sum_amount, sum_amount_or_zero
from fieldtally.operators.frames import union_by_name
from fieldtally.rules import (
    DEFAULT_QUOTA_PLAN,
    REPORT_YEAR,
    REPORT_YEARS,
    QuotaPlan,
    YearRange,
)
from fieldtally.warehouse.star import (
    focal_company,
    filter_years,
    with_company,
    with_geography,
    with_market,
)


def territory_scorecard(
    facts: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return the focal company's annual total and growth per state and per sales district."""
    payments = with_company(facts, focal_company(companies))
    state_totals = payments.groupBy("geo_key", "payment_year").agg(
        sum_amount().alias("usd")
    )
    return (
        with_geography(state_totals, geography)
        .withColumnRenamed("sales_district", "district")
        .unpivot(["payment_year", "usd"], ["state", "district"], "level", "territory")
        .groupBy("level", "territory", "payment_year")
        .agg(sum_amount("usd").alias("total_usd"))
        .withColumn(
            "prior_year_usd",
            measures.prior_year_value("total_usd", ["level", "territory"]),
        )
        .withColumn(
            "growth_pct", measures.growth_pct_to_tenth("total_usd", "prior_year_usd")
        )
    )


def district_rank(
    facts: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Rank districts by total payments within each company and year, and include the prior-year rank."""
    rank_window = Window.partitionBy("company_name", "payment_year").orderBy(
        desc("total_usd")
    )
    return (
        with_market(facts, companies, geography)
        .groupBy("company_name", "payment_year", "sales_district")
        .agg(sum_amount().alias("total_usd"))
        .withColumn("district_rank", rank().over(rank_window))
        .withColumn(
            "prior_year_rank",
            measures.prior_year_value(
                "district_rank", ["company_name", "sales_district"]
            ),
        )
    )


def quota_attainment(
    facts: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    years: YearRange = REPORT_YEARS,
    plan: QuotaPlan = DEFAULT_QUOTA_PLAN,
) -> DataFrame:
    """Return quota attainment per district and year.

    Every district gets a row, so one whose payments drop to zero is reported as missing its quota rather than omitted.
    """
    start_year, end_year = years
    payments = with_market(
        filter_years(facts, start_year - 1, end_year),
        focal_company(companies),
        geography,
    )
    spine = geography.select(
        "sales_district", explode_range(start_year - 1, end_year).alias("payment_year")
    )
    return (
        union_by_name(
            [payments.select("sales_district", "payment_year", "payment_usd"), spine]
        )
        .groupBy("sales_district", "payment_year")
        .agg(sum_amount_or_zero().alias("actual_usd"))
        .withColumn(
            "prior_year_usd",
            measures.prior_year_value("actual_usd", ["sales_district"]),
        )
        .filter(col("payment_year") >= start_year)
        .withColumn("quota_usd", measures.compute_quota("prior_year_usd", plan))
        .withColumns(
            {
                "attainment_pct": measures.percent("actual_usd", "quota_usd"),
                "gap_usd": measures.gap_to_quota("actual_usd", "quota_usd"),
                "tier": measures.quota_tier("actual_usd", "quota_usd", plan),
            }
        )
    )


def quota_pacing(
    facts: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    year: int = REPORT_YEAR,
    plan: QuotaPlan = DEFAULT_QUOTA_PLAN,
) -> DataFrame:
    """Return YTD quota pacing per district and month, with the amount required in each remaining month.

    The quota is phased by prior-year seasonality, so a district that peaks late in the year is not flagged early on.
    """
    payments = with_market(
        filter_years(facts, year - 1, year), focal_company(companies), geography
    )
    spine = geography.select(
        "sales_district", explode_range(1, 12).alias("payment_month")
    )
    monthly_df = (
        union_by_name(
            [
                payments.select(
                    "sales_district", "payment_month", "payment_year", "payment_usd"
                ),
                spine,
            ]
        )
        .groupBy("sales_district", "payment_month")
        .agg(
            sum_amount_or_zero(where=col("payment_year") == year).alias("current"),
            sum_amount_or_zero(where=col("payment_year") < year).alias("prior"),
        )
        .withColumn("payment_year", lit(year))
    )
    partition_cols = ["sales_district"]
    ytd_actual = measures.year_to_date("current", partition_cols)
    ytd_quota = measures.compute_quota(
        measures.year_to_date("prior", partition_cols), plan
    )
    prior_total = F.sum("prior").over(
        Window.partitionBy(*partition_cols, "payment_year")
    )
    shortfall = -measures.gap_to_quota(
        ytd_actual, measures.compute_quota(prior_total, plan)
    )
    remaining_quota = when(shortfall < 0, 0).otherwise(shortfall).cast("double")
    return monthly_df.select(
        "sales_district",
        "payment_month",
        ytd_actual.alias("ytd_usd"),
        ytd_quota.alias("ytd_quota_usd"),
        measures.percent(ytd_actual, ytd_quota).alias("pace_pct"),
        try_divide(remaining_quota, 12 - col("payment_month")).alias(
            "needed_per_month_usd"
        ),
    )
