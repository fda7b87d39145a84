"""Rankings and summaries of surgeon and hospital accounts by payment amount."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    struct,
    try_divide,
    zeroifnull,
)

from fieldtally.functions.dates import calendar_month_diff
from fieldtally.functions.measures import percent, percent_to_tenth
from fieldtally.functions.money import (
    sum_amount,
    sum_amount_or_zero,
    format_whole_dollars,
)
from fieldtally.functions.text import fold, normalized_key, has_text
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ranking import rank_by_amount, top_by_amount, top_n_per_group
from fieldtally.operators.skew import split_for_skewed_rollup
from fieldtally.rules import REPORT_YEAR, TOP_ACCOUNTS
from fieldtally.sources.scratch import materialize
from fieldtally.warehouse.facts import deduplicate_facts
from fieldtally.warehouse.identity import resolve_person_keys
from fieldtally.warehouse.star import (
    focal_company,
    filter_years,
    with_calendar,
    with_company,
    with_market,
)

# Columns that identify a leaderboard account. Rows that differ only in NPI belong to the same account.
ACCOUNT_SURGEON_ATTRIBUTES = (
    "surgeon_name",
    "specialty",
    "state",
    "city",
    "hospital_name",
)
TERRITORY_ATTRIBUTES = ("region", "sales_district")
ACCOUNT_ATTRIBUTES = ACCOUNT_SURGEON_ATTRIBUTES + TERRITORY_ATTRIBUTES


def surgeon_leaderboard(
    facts: DataFrame,
    surgeons: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    year: int = REPORT_YEAR,
    top: int = TOP_ACCOUNTS,
) -> DataFrame:
    """Return the focal company's top accounts for a year in rank order, including ties.

    ``pct_rank`` is the percentage of the company's other accounts that received less. All accounts are ranked
    on total amount alone; display values and the remaining measures are computed only for the top accounts.
    """
    holder_key = normalized_key(ACCOUNT_SURGEON_ATTRIBUTES).alias("holder")
    territory_key = normalized_key(TERRITORY_ATTRIBUTES).alias("territory")
    account_holders = surgeons.select(
        "surgeon_key", holder_key, *ACCOUNT_SURGEON_ATTRIBUTES
    )
    territories = geography.select("geo_key", territory_key, *TERRITORY_ATTRIBUTES)
    payments = with_calendar(
        with_market(filter_years(facts, year), focal_company(companies), territories)
    )
    totals = (
        payments.groupBy("surgeon_key", "territory")
        .agg(sum_amount().alias("usd"))
        .join(account_holders, "surgeon_key")
        .groupBy("holder", "territory")
        .agg(sum_amount("usd").alias("usd"))
    )
    top_accounts = materialize(
        top_by_amount(totals, "usd", top).drop("usd").join(account_holders, "holder"),
        "winners",
    )
    group_cols = ["holder", "territory", "company_name", "rank", "below", "others"]
    return (
        _aggregate_by_payment_type(
            lookup_join(payments, top_accounts, ["surgeon_key", "territory"]),
            [*group_cols, *ACCOUNT_ATTRIBUTES],
        )
        .groupBy(*group_cols)
        .agg(
            F.min(struct(*ACCOUNT_ATTRIBUTES)).alias("shown"), *_relationship_measures()
        )
        .orderBy("rank", "shown")
        .select(
            col("rank").cast("int").alias("national_rank"),
            *(f"shown.{name}" for name in ACCOUNT_ATTRIBUTES if name != "region"),
            "company_name",
            format_whole_dollars("total_paid").alias("total_paid_fmt"),
            "payment_count",
            "payment_type_count",
            format_whole_dollars("largest_single_payment").alias("largest_payment_fmt"),
            "relationship_months",
            zeroifnull(percent_to_tenth("below", "others")).alias("pct_rank"),
        )
    )


def person_leaderboard(
    facts: DataFrame,
    surgeons: DataFrame,
    companies: DataFrame,
    year: int = REPORT_YEAR,
    top: int = TOP_ACCOUNTS,
) -> DataFrame:
    """Rank the focal company's highest-paid people after deduplicating payments and resolving surgeon identities."""
    payments = facts.select(
        "payment_key",
        "record_id",
        "company_key",
        "surgeon_key",
        "payment_year",
        "payment_usd",
    )
    totals = (
        with_company(
            filter_years(deduplicate_facts(payments), year), focal_company(companies)
        )
        .groupBy("surgeon_key")
        .agg(sum_amount().alias("total_usd"), count("*").alias("payment_count"))
        .join(resolve_person_keys(surgeons), "surgeon_key")
        .groupBy("person_key")
        .agg(
            sum_amount("total_usd").alias("total_usd"),
            F.sum("payment_count").alias("payment_count"),
            count("*").alias("surgeon_keys"),
        )
    )
    names = surgeons.select(col("surgeon_key").alias("person_key"), "surgeon_name")
    return (
        top_by_amount(totals, "total_usd", top)
        .join(names, "person_key")
        .withColumn("national_rank", col("rank").cast("int"))
        .select(
            "person_key",
            "surgeon_name",
            "national_rank",
            "total_usd",
            "payment_count",
            "surgeon_keys",
        )
    )


def account_concentration(
    facts: DataFrame,
    surgeons: DataFrame,
    companies: DataFrame,
    year: int = REPORT_YEAR,
    top: int = TOP_ACCOUNTS,
) -> DataFrame:
    """Compute each top surgeon's individual and cumulative share of the focal company's payments (Pareto analysis)."""
    totals = (
        with_company(filter_years(facts, year), focal_company(companies))
        .groupBy("surgeon_key")
        .agg(sum_amount().alias("total_usd"))
        .join(surgeons.select("surgeon_key", "surgeon_name"), "surgeon_key")
    )
    return top_by_amount(totals, "total_usd", top).select(
        "surgeon_key",
        "surgeon_name",
        col("rank").cast("int").alias("account_rank"),
        "total_usd",
        percent("total_usd", "overall_amount").alias("share_pct"),
        percent("cumulative_amount", "overall_amount").alias("cumulative_share_pct"),
    )


def relationship_summary(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the total paid, relationship duration, rank and percentile for each company and surgeon key."""
    group_cols = ["company_name", "surgeon_key"]
    # Each relationship is pre-aggregated to one row per payment type, so a distinct count is unnecessary.
    measures = _relationship_measures(count_types=count)
    relationships = union_by_name(
        _aggregate_by_payment_type(
            with_calendar(with_company(subset, companies)), group_cols
        )
        .groupBy(*group_cols)
        .agg(*measures)
        for subset in split_for_skewed_rollup(
            facts, "surgeon_key", "company_key", "payment_type"
        )
    )
    return rank_by_amount(relationships, "total_paid", ["company_name"]).select(
        *relationships.columns,
        col("rank").alias("national_rank"),
        zeroifnull(try_divide("below", "others")).alias("percentile_score"),
    )


def target_accounts(
    facts: DataFrame,
    surgeons: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    year: int = REPORT_YEAR,
    top: int = TOP_ACCOUNTS,
) -> DataFrame:
    """Return each district's highest-paid surgeons, excluding those the focal company paid anywhere that year."""
    by_district = (
        with_market(filter_years(facts, year), companies, geography)
        .groupBy("surgeon_key", "sales_district", "company_key", "is_focal")
        .agg(sum_amount().alias("usd"))
        # Each surgeon now has at most one row per district and company, so the next three steps can share a shuffle.
        .repartition("surgeon_key")
        .groupBy("surgeon_key", "sales_district")
        .agg(
            sum_amount("usd").alias("competitor_usd"),
            count("*").cast("int").alias("competitors"),
            bool_or("is_focal").alias("paid_here"),
        )
    )
    targets = (
        by_district.withColumn(
            "paid_anywhere",
            bool_or("paid_here").over(Window.partitionBy("surgeon_key")),
        )
        .filter(~col("paid_anywhere"))
        .join(surgeons.select("surgeon_key", "surgeon_name"), "surgeon_key")
        .select(
            "sales_district",
            "surgeon_key",
            "surgeon_name",
            "competitor_usd",
            "competitors",
        )
    )
    ranked = top_n_per_group(targets, "competitor_usd", ["sales_district"], top)
    return ranked.select(*targets.columns, col("rank").cast("int").alias("target_rank"))


def hospital_ranking(
    facts: DataFrame,
    surgeons: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Aggregate payments by hospital and the state on the payment, and rank the hospitals within each state."""
    hospitals = surgeons.filter(has_text("hospital_name")).select(
        "surgeon_key", fold("hospital_name").alias("hospital")
    )
    totals = (
        with_market(filter_years(facts, year), companies, geography)
        .groupBy("surgeon_key", "state")
        .agg(
            sum_amount().alias("total_usd"),
            sum_amount(where=col("is_focal")).alias("focal_usd"),
        )
        .join(hospitals, "surgeon_key")
        .groupBy("state", "hospital")
        .agg(
            sum_amount("total_usd").alias("total_usd"),
            sum_amount_or_zero("focal_usd").alias("focal_usd"),
            count("*").alias("surgeons"),
        )
    )
    ranked = rank_by_amount(totals, "total_usd", ["state"])
    return ranked.select(*totals.columns, col("rank").cast("int").alias("state_rank"))


def _aggregate_by_payment_type(
    dated_payments: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the partial aggregates per payment type that :func:`_relationship_measures` combines."""
    return dated_payments.groupBy(*group_cols, "payment_type").agg(
        sum_amount().alias("usd"),
        count("*").alias("payments"),
        F.max("payment_usd").alias("largest"),
        F.min("full_date").alias("first_day"),
        F.max("full_date").alias("last_day"),
    )


def _relationship_measures(
    count_types: Callable[[str], Column] = count_distinct,
) -> list[Column]:
    first_date = F.min("first_day")
    last_date = F.max("last_day")
    return [
        sum_amount("usd").alias("total_paid"),
        F.sum("payments").alias("payment_count"),
        count_types("payment_type").alias("payment_type_count"),
        F.max("largest").alias("largest_single_payment"),
        first_date.alias("first_payment_date"),
        last_date.alias("most_recent_payment"),
        calendar_month_diff(first_date, last_date).alias("relationship_months"),
    ]
