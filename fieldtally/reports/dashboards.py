"""Datasets for the dashboard pages and filters."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    isnull,
    lit,
    make_date,
    rtrim,
    stack,
    struct,
    upper,
    when,
)

from fieldtally.functions import measures
from fieldtally.functions.dates import month_start
from fieldtally.functions.money import sum_amount, sum_amount_or_zero
from fieldtally.operators.distinct import aggregate_with_distinct_count
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.joins import broadcast_if_small
from fieldtally.operators.ranking import rank_by_amount
from fieldtally.reports.territories import quota_attainment
from fieldtally.reports.trends import company_months
from fieldtally.rules import (
    DEFAULT_QUOTA_PLAN,
    REPORT_YEAR,
    REPORT_YEARS,
    QuotaPlan,
    YearRange,
)
from fieldtally.session import get_shuffle_partitions
from fieldtally.warehouse.star import filter_years, with_company, with_market


def executive_scorecard(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute KPIs by year and company, plus a total row per year with a null company.

    The total row reports the focal company's market share.
    """
    group_cols = ["payment_year", "company_name"]
    aggs = {
        "total_usd": sum_amount(),
        "focal_usd": sum_amount_or_zero(where=col("is_focal")),
    }
    totals = aggregate_with_distinct_count(
        with_company(facts, companies),
        group_cols,
        aggs,
        "surgeon_key",
        "unique_surgeons",
        groupings=[group_cols, ["payment_year"]],
    )
    is_total_row = isnull("company_name")
    market_usd = F.max(when(is_total_row, col("total_usd"))).over(
        Window.partitionBy("payment_year")
    )
    company_usd = when(is_total_row, col("focal_usd")).otherwise(col("total_usd"))
    return totals.select(
        "payment_year",
        "company_name",
        "total_usd",
        "unique_surgeons",
        measures.growth_pct(
            "total_usd", measures.prior_year_value("total_usd", ["company_name"])
        ).alias("yoy_growth_pct"),
        measures.percent(company_usd, market_usd).alias("market_share_pct"),
    )


def territory_map(
    facts: DataFrame,
    geography: DataFrame,
    year: int = REPORT_YEAR,
    plan: QuotaPlan = DEFAULT_QUOTA_PLAN,
) -> DataFrame:
    """Compute market-wide growth and quota attainment for each state and for each district within a region."""
    by_state = (
        filter_years(facts, year - 1, year)
        .groupBy("geo_key")
        .agg(
            sum_amount(where=col("payment_year") == year).alias("current"),
            sum_amount(where=col("payment_year") < year).alias("prior"),
        )
    )
    district_cols = ["region", "sales_district"]
    state_cols = ["region", "sales_district", "state"]
    return (
        geography.join(by_state, "geo_key", "left")
        .groupingSets([state_cols, district_cols], *state_cols)
        .agg(
            sum_amount_or_zero("current").alias("total_usd"),
            sum_amount_or_zero("prior").alias("prior_year_usd"),
        )
        .select(
            when(isnull("state"), "district").otherwise("state").alias("level"),
            "*",
            measures.growth_pct("total_usd", "prior_year_usd").alias("yoy_growth_pct"),
            measures.percent(
                "total_usd", measures.compute_quota("prior_year_usd", plan)
            ).alias("attainment_pct"),
        )
    )


def surgeon_page(
    facts: DataFrame,
    surgeons: DataFrame,
    year: int = REPORT_YEAR,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Rank a year's payment totals by surgeon (visual ``surgeon``) and by type (visual ``payment_type``).

    If ``companies`` is given, only their payments are included.
    """
    payments = filter_years(
        facts if companies is None else with_company(facts, companies), year
    )
    subtotals = payments.groupBy("surgeon_key", "payment_type").agg(
        sum_amount().alias("usd")
    )
    items = (
        _explode_by_visual(subtotals, surgeons)
        .groupBy(
            "visual",
            when(col("visual") == "surgeon", col("surgeon_key")).alias("surgeon_key"),
            "label",
        )
        .agg(sum_amount("usd").alias("total_usd"))
    )
    return _rank_visual_items(items)


def sliced_surgeon_pages(
    facts: DataFrame, surgeons: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute the surgeon page for every combination of the company and year filters; null means unfiltered.

    Payments with an unmatched company key are included only when no company filter applies.
    """
    subtotals = (
        facts.groupBy("surgeon_key", "payment_type", "company_key", "payment_year")
        .agg(sum_amount().alias("usd"))
        # Each surgeon now has few rows, so the name join and the per-selection aggregation can share a shuffle.
        # Each task then holds both partial and final aggregates, so double the partitions to halve its surgeon count.
        .repartition(2 * get_shuffle_partitions(facts.sparkSession), "surgeon_key")
        .join(broadcast_if_small(companies), "company_key", "left")
    )
    slicer_cols = ["company_name", "payment_year"]
    value_null_pairs = (
        (col(name), when(lit(False), col(name)).alias(name)) for name in slicer_cols
    )
    selections = array_distinct(
        array(*(struct(*cols) for cols in product(*value_null_pairs)))
    )
    exploded = _explode_by_visual(subtotals, surgeons).withColumn(
        "selection", explode(selections)
    )
    by_surgeon = exploded.filter(col("visual") == "surgeon").groupBy(
        "selection", "visual", "surgeon_key", "label"
    )
    by_type = exploded.filter(col("visual") == "payment_type").groupBy(
        "selection", "visual", "label"
    )
    items = union_by_name(
        grouped.agg(sum_amount("usd").alias("total_usd"))
        for grouped in (by_surgeon, by_type)
    )
    return (
        _rank_visual_items(items, "selection")
        .select("selection.*", "*")
        .drop("selection")
    )


def trend_page(
    facts: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    years: YearRange = REPORT_YEARS,
    plan: QuotaPlan = DEFAULT_QUOTA_PLAN,
) -> DataFrame:
    """Return two time series: gap-filled ``monthly`` totals by company and yearly quota ``attainment`` by district."""
    monthly = company_months(facts, companies, years).select(
        lit("monthly").alias("series"),
        col("company_name").alias("label"),
        month_start("month_index").alias("period_start"),
        "total_usd",
    )
    attainment = quota_attainment(facts, companies, geography, years, plan).select(
        lit("attainment").alias("series"),
        col("sales_district").alias("label"),
        make_date("payment_year", lit(1), lit(1)).alias("period_start"),
        col("actual_usd").alias("total_usd"),
        "attainment_pct",
        (col("gap_usd") >= 0).alias("meets_quota"),
    )
    return union_by_name([monthly, attainment])


def gold_by_state(gold: DataFrame) -> DataFrame:
    """Return the gold table's total amount and record count by state, including US territories and unknown codes."""
    return gold.groupBy(upper(rtrim("state")).alias("state")).agg(
        sum_amount().alias("total_usd"), count("*").alias("payment_records")
    )


def slicer_cube(
    facts: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Cube amounts, record counts and exact distinct surgeons by year, company and region; null means unfiltered."""
    slicer_cols = ["payment_year", "company_name", "region"]
    grouping_sets = [
        cols
        for size in range(len(slicer_cols) + 1)
        for cols in combinations(slicer_cols, size)
    ]
    aggs = {"total_usd": sum_amount(), "payment_records": count("*")}
    payments = with_market(facts, companies, geography)
    return aggregate_with_distinct_count(
        payments,
        slicer_cols,
        aggs,
        "surgeon_key",
        "unique_surgeons",
        groupings=grouping_sets,
    )


def _explode_by_visual(subtotals: DataFrame, surgeons: DataFrame) -> DataFrame:
    """Inner join surgeon names and explode each subtotal into one row per ``visual``, with its ``label``."""
    # Unlike unpivot, stack lets the planner see that the rows are still partitioned by surgeon.
    labels = stack(
        lit(2), lit("surgeon"), "surgeon_name", lit("payment_type"), "payment_type"
    )
    joined = subtotals.join(
        surgeons.select("surgeon_key", "surgeon_name"), "surgeon_key"
    )
    return joined.select(*subtotals.columns, labels.alias("visual", "label"))


def _rank_visual_items(items: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each item's rank and share of ``total_usd``, partitioned by ``partition_cols`` and ``visual``."""
    share = measures.percent("total_usd", "overall_amount")
    ranked = rank_by_amount(items, "total_usd", [*partition_cols, "visual"])
    return ranked.select(
        *items.columns, col("rank").alias("item_rank"), share.alias("share_pct")
    )
