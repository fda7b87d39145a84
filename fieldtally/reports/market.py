"""Market share reports comparing the focal company with its competitors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from fieldtally.functions.measures import percent, prior_year_value
from fieldtally.functions.money import null_to_zero, sum_amount, sum_amount_or_zero
from fieldtally.functions.text import fold, has_text
from fieldtally.operators.distinct import aggregate_with_distinct_count
from fieldtally.operators.ranking import rank_by_amount
from fieldtally.warehouse.star import with_company, with_market


def largest_payer(amount_col: str, where: Column | None = None) -> Column:
    """Aggregate per-company totals to the name of the top-paying company, breaking ties by ascending name."""
    sort_key = struct(-col(amount_col), "company_name")
    return F.min(sort_key if where is None else when(where, sort_key))["company_name"]


def company_totals(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's all-time record count, USD total and distinct surgeon key count, largest total first."""
    aggregations = {"records": count("*"), "total_usd": sum_amount()}
    totals = aggregate_with_distinct_count(
        facts, ["company_key"], aggregations, "surgeon_key", "unique_surgeons"
    )
    return (
        with_company(totals, companies)
        .select("company_name", "records", "total_usd", "unique_surgeons")
        .orderBy(desc("total_usd"), "company_name")
    )


def payment_mix(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each payment type's USD total, record count and share per company and year."""
    totals = facts.groupBy("company_key", "payment_year", "payment_type").agg(
        sum_amount().alias("total_usd"), count("*").alias("payment_records")
    )
    annual_usd = F.sum("total_usd").over(
        Window.partitionBy("company_key", "payment_year")
    )
    return with_company(totals, companies).select(
        "company_name",
        "payment_year",
        "payment_type",
        "total_usd",
        "payment_records",
        percent("total_usd", annual_usd).alias("share_pct"),
    )


def market_share_trend(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return every company's market share and its YoY change in percentage points, for each year with any payments."""
    totals = facts.groupBy("company_key", "payment_year").agg(sum_amount().alias("usd"))
    usd_by_company = map_from_entries(collect_list(struct("company_name", "usd")))
    shares = (
        with_company(totals, companies)
        .groupBy("payment_year")
        .agg(usd_by_company.alias("by_company"), F.sum("usd").alias("market_usd"))
        .withColumn("names", companies.agg(collect_set("company_name")).scalar())
        .withColumn("company_name", explode("names"))
        .withColumn(
            "total_usd", null_to_zero(try_element_at("by_company", "company_name"))
        )
        .select(
            "company_name",
            "payment_year",
            "total_usd",
            percent("total_usd", "market_usd").alias("share_pct"),
        )
    )
    return shares.withColumn(
        "share_change_points",
        col("share_pct") - prior_year_value("share_pct", ["company_name"]),
    )


def focal_share_by_state(
    facts: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return the focal company's market share and top competitor per state and year."""
    totals = facts.groupBy("geo_key", "payment_year", "company_key").agg(
        sum_amount().alias("usd")
    )
    is_focal = col("is_focal")
    focal_usd = sum_amount_or_zero("usd", where=is_focal)
    return (
        with_market(totals, companies, geography)
        .groupBy("state", "payment_year")
        .agg(
            sum_amount("usd").alias("market_usd"),
            focal_usd.alias("focal_usd"),
            percent(focal_usd, sum_amount("usd")).alias("focal_share_pct"),
            largest_payer("usd", where=~is_focal).alias("top_competitor"),
            F.max(when(~is_focal, col("usd"))).alias("top_competitor_usd"),
        )
    )


def device_ranking(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each named device's USD total, distinct surgeon count, rank and share per company and year."""
    payments = with_company(
        facts.filter(has_text("device_name")), companies
    ).withColumn("device", fold("device_name"))
    group_cols = ["company_name", "payment_year", "device"]
    totals = aggregate_with_distinct_count(
        payments, group_cols, {"total_usd": sum_amount()}, "surgeon_key", "surgeons"
    )
    return rank_by_amount(totals, "total_usd", ["company_name", "payment_year"]).select(
        *totals.columns,
        col("rank").alias("device_rank"),
        percent("total_usd", "overall_amount").alias("share_pct")
    )
