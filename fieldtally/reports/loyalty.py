"""Surgeon loyalty reports: wallet share, account growth and churn, and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from fieldtally.functions.dates import year_quarter
from fieldtally.functions.measures import percent, prior_year_value
from fieldtally.functions.money import sum_amount, sum_amount_or_zero
from fieldtally.reports.market import largest_payer
from fieldtally.rules import REPORT_YEAR
from fieldtally.warehouse.star import filter_years, with_company, with_market


def wallet_share(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the focal company's wallet share and the current and prior-year top payer per surgeon and year."""
    by_company = facts.groupBy("surgeon_key", "payment_year", "company_key").agg(
        sum_amount().alias("usd")
    )
    focal_usd = sum_amount_or_zero("usd", where=col("is_focal"))
    return (
        with_company(by_company, companies)
        # Each surgeon has at most one row per year and company, so the aggregation and window can share a shuffle.
        .repartition("surgeon_key")
        .groupBy("surgeon_key", "payment_year")
        .agg(
            sum_amount("usd").alias("total_usd"),
            count("*").cast("int").alias("companies"),
            focal_usd.alias("focal_usd"),
            percent(focal_usd, sum_amount("usd")).alias("focal_share_pct"),
            largest_payer("usd").alias("lead_company"),
        )
        .withColumn(
            "prior_lead_company", prior_year_value("lead_company", ["surgeon_key"])
        )
    )


def growth_bridge(
    facts: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Break down the year-over-year change per company and district into new, growing, lost and declining accounts."""
    accounts = (
        with_market(filter_years(facts, year - 1, year), companies, geography)
        .groupBy("company_name", "sales_district", "surgeon_key")
        .agg(
            sum_amount(where=col("payment_year") < year).alias("prior"),
            sum_amount(where=col("payment_year") == year).alias("current"),
        )
    )
    prior, current = col("prior"), col("current")
    return accounts.groupBy("company_name", "sales_district").agg(
        sum_amount_or_zero(prior).alias("prior_usd"),
        sum_amount_or_zero(current, where=prior.isNull()).alias("new_usd"),
        sum_amount_or_zero(current - prior, where=current > prior).alias("growth_usd"),
        sum_amount_or_zero(prior, where=current.isNull()).alias("lost_usd"),
        sum_amount_or_zero(prior - current, where=current < prior).alias("decline_usd"),
        sum_amount_or_zero(current).alias("current_usd"),
        count_if(prior.isNull()).alias("new_accounts"),
        count_if(current.isNull()).alias("lost_accounts"),
    )


def cohort_retention(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute quarterly surgeon retention, with cohorts defined by company and quarter of first payment."""
    quarter_index = (col("payment_year") * 4 + col("payment_quarter") - 1).alias(
        "quarter"
    )
    cohort_quarter = col("first_quarter")
    activity = (
        facts.groupBy("company_key", "surgeon_key", quarter_index)
        .agg(sum_amount().alias("usd"))
        .withColumn(
            "first_quarter",
            F.min("quarter").over(Window.partitionBy("company_key", "surgeon_key")),
        )
        .groupBy(
            "company_key",
            cohort_quarter,
            (col("quarter") - cohort_quarter).alias("quarters_since"),
        )
        .agg(count("*").alias("active_surgeons"), sum_amount("usd").alias("total_usd"))
    )
    # Every member is active in the cohort's first quarter, so the maximum active count is the cohort size.
    cohort_size = F.max("active_surgeons").over(
        Window.partitionBy("company_key", cohort_quarter)
    )
    return with_company(
        activity.withColumn("cohort_size", cohort_size), companies
    ).select(
        "company_name",
        year_quarter(floor(cohort_quarter / 4), cohort_quarter % 4 + 1).alias("cohort"),
        "quarters_since",
        "cohort_size",
        "active_surgeons",
        "total_usd",
        percent("active_surgeons", "cohort_size").alias("retention_pct"),
    )
