"""Denormalized tables for dashboards and analysts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lpad, quarter, year

from fieldtally.functions.dates import year_quarter
from fieldtally.functions.text import fold
from fieldtally.operators.joins import broadcast_if_small, lookup_join
from fieldtally.rules import REPORT_YEARS, YearRange
from fieldtally.tables import STAR_SLICE
from fieldtally.warehouse.star import (
    focal_company,
    filter_years,
    with_calendar,
    with_market,
)


def gold_payments(staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Filter staged payments to the focal company and add a ``year_quarter`` label."""
    focal_names = broadcast_if_small(
        focal_company(companies).select(fold("company_name").alias("focal_name"))
    )
    payments = staged.join(
        focal_names, fold("company_name") == col("focal_name"), "left_semi"
    )
    label = year_quarter(
        lpad(year("payment_date").cast("string"), 4, "0"), quarter("payment_date")
    )
    return payments.withColumn("year_quarter", label)


def build_star_slice(
    facts: DataFrame,
    surgeons: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Return the focal company's positive payments in ``years``, joined to all four dimensions.

    ``state`` comes from the payment's geography, not from the surgeon dimension.
    """
    filtered_facts = filter_years(facts, *years).filter(col("payment_usd") > 0)
    payments = with_calendar(
        with_market(filtered_facts, focal_company(companies), geography)
    )
    projected = payments.select(
        "surgeon_key",
        *(name for name in STAR_SLICE.columns if name in payments.columns)
    )
    return lookup_join(projected, surgeons.drop("state"), ["surgeon_key"]).select(
        *STAR_SLICE.columns
    )
