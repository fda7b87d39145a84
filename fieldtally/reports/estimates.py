"""Approximate distinct counts and quantiles computed from bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from fieldtally.functions.sketches import distinct_sketch
from fieldtally.warehouse.star import with_company, with_market

PERCENTILES = (50, 90, 99)
# The rank error of an approximate percentile is at most the group's row count divided by this value.
PERCENTILE_ACCURACY = 2_000


def build_surgeon_sketches(
    facts: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Compute a record count and a HyperLogLog sketch of surgeon keys for each company, district and month."""
    return (
        with_market(facts, companies, geography)
        .groupBy("company_name", "sales_district", "payment_year", "payment_month")
        .agg(
            count("*").alias("payment_records"),
            distinct_sketch("surgeon_key").alias("surgeon_sketch"),
        )
    )


def unique_surgeons(sketches: DataFrame) -> DataFrame:
    """Estimate distinct surgeon counts by merging the sketches from :func:`build_surgeon_sketches`.

    The result is a cube over company, district and year; null means unfiltered.
    """
    return sketches.cube("company_name", "sales_district", "payment_year").agg(
        F.sum("payment_records").alias("payment_records"),
        hll_sketch_estimate(hll_union_agg("surgeon_sketch")).alias("approx_surgeons"),
    )


def payment_quantiles(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment by company, year and payment type."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = facts.groupBy("company_key", "payment_year", "payment_type").agg(
        count("*").alias("payment_records"),
        percentile_approx("payment_usd", probabilities, PERCENTILE_ACCURACY).alias(
            "amounts"
        ),
    )
    return with_company(quantiles, companies).select(
        "company_name",
        "payment_year",
        "payment_type",
        "payment_records",
        *(
            col("amounts")[index].alias(f"p{percentile}_usd")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )
