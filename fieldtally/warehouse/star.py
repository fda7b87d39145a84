"""Inner joins from the fact table to its dimensions. Rows with unmatched keys are dropped.

Each join also works on data pre-aggregated by the join key. Reports use this to avoid skew in the surgeon
join: even a surgeon with a third of all payments is reduced to a few rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldtally.operators.joins import broadcast_if_small
from fieldtally.warehouse.calendar import calendar


def filter_years(
    facts: DataFrame, start_year: int, end_year: int | None = None
) -> DataFrame:
    """Filter payments to one year or an inclusive range, enabling partition pruning on the stored fact table."""
    return facts.filter(
        col("payment_year").between(
            start_year, start_year if end_year is None else end_year
        )
    )


def focal_company(companies: DataFrame) -> DataFrame:
    return companies.filter("is_focal")


def with_company(df: DataFrame, companies: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(companies), "company_key")


def with_geography(df: DataFrame, geography: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(geography), "geo_key")


def with_market(df: DataFrame, companies: DataFrame, geography: DataFrame) -> DataFrame:
    """Join the company and geography dimensions."""
    return with_geography(with_company(df, companies), geography)


def with_calendar(df: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(calendar(df.sparkSession)), "date_key")
