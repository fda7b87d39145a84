"""Report jobs that query the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldtally.functions.text import fold
from fieldtally.plans.warehouse import STAR_TABLES, publish_gold_table
from fieldtally.reports import (
    accounts,
    dashboards,
    estimates,
    loyalty,
    market,
    publishing,
    slices,
    territories,
    trends,
)
from fieldtally.sources.store import Store, read_tables
from fieldtally.tables import (
    DIM_COMPANY,
    DIM_GEOGRAPHY,
    DIM_SURGEON,
    FACT_PAYMENTS,
    GOLD_PAYMENTS,
    SURGEON_SKETCHES,
)

ACCOUNT_TABLES = (FACT_PAYMENTS, DIM_SURGEON, DIM_COMPANY)
MARKET_TABLES = (FACT_PAYMENTS, DIM_COMPANY, DIM_GEOGRAPHY)


def surgeon_leaderboard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the focal company's top surgeon accounts by total payments for a year."""
    return accounts.surgeon_leaderboard(
        *read_tables(spark, data_dir, *STAR_TABLES), **options
    )


def person_leaderboard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the focal company's highest-paid people after deduplicating payments."""
    return accounts.person_leaderboard(
        *read_tables(spark, data_dir, *ACCOUNT_TABLES), **options
    )


def account_concentration(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the share of the focal company's payments that goes to its top surgeons."""
    return accounts.account_concentration(
        *read_tables(spark, data_dir, *ACCOUNT_TABLES), **options
    )


def surgeon_relationship_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total paid, duration, rank and percentile of each company-surgeon relationship."""
    return accounts.relationship_summary(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY)
    )


def district_target_accounts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """List each district's top surgeons who are paid by competitors but not by the focal company."""
    return accounts.target_accounts(
        *read_tables(spark, data_dir, *STAR_TABLES), **options
    )


def hospital_account_ranking(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Aggregate surgeon payments by hospital and rank the hospitals within each state."""
    return accounts.hospital_ranking(
        *read_tables(spark, data_dir, *STAR_TABLES), **options
    )


def surgeon_wallet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focal company's wallet share and the top-paying company per surgeon and year."""
    return loyalty.wallet_share(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY)
    )


def account_growth_bridge(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Break down growth per company and district into new, lost, growing and declining accounts."""
    return loyalty.growth_bridge(
        *read_tables(spark, data_dir, *MARKET_TABLES), **options
    )


def surgeon_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly surgeon cohort retention for each company."""
    return loyalty.cohort_retention(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY)
    )


def company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, total amount and distinct surgeon count by company."""
    return market.company_totals(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY)
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's yearly payments by payment type."""
    return market.payment_mix(*read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY))


def market_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's year-over-year change in market share."""
    return market.market_share_trend(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY)
    )


def focal_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focal company's market share and top competitor by state and year."""
    return market.focal_share_by_state(*read_tables(spark, data_dir, *MARKET_TABLES))


def device_payment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices by associated payments within each company and year."""
    return market.device_ranking(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY)
    )


def territory_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the focal company's growth or decline by state and sales district."""
    return territories.territory_scorecard(
        *read_tables(spark, data_dir, *MARKET_TABLES)
    )


def district_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sales districts within each company and year, including the change in rank."""
    return territories.district_rank(*read_tables(spark, data_dir, *MARKET_TABLES))


def quota_attainment(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each sales district's growth quota attainment, gap to quota and performance tier."""
    return territories.quota_attainment(
        *read_tables(spark, data_dir, *MARKET_TABLES), **options
    )


def quota_pacing(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report each district's monthly pacing against quota and the amount remaining."""
    return territories.quota_pacing(
        *read_tables(spark, data_dir, *MARKET_TABLES), **options
    )


def monthly_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each company's monthly payments with a rolling mean and month-over-month and year-over-year growth."""
    return trends.monthly_trend(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY), **options
    )


def competitor_gap_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report whether the focal company's lead over each competitor is widening or narrowing."""
    return trends.competitor_gap(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY), **options
    )


def ytd_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date payments by company and state, compared with the same period of the prior year."""
    return trends.ytd_payments(*read_tables(spark, data_dir, *MARKET_TABLES))


def prior_year_growth(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare each month of a year with the same month of the prior year, by company and district."""
    return trends.prior_year_growth(
        *read_tables(spark, data_dir, *MARKET_TABLES), **options
    )


def rolling_12_month_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each surgeon's rolling average over twelve calendar months."""
    return trends.rolling_average(Store(spark, data_dir).read(FACT_PAYMENTS))


def rolling_active_surgeons(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count each company's distinct surgeons over the trailing twelve months."""
    return trends.rolling_active_surgeons(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY), **options
    )


def dashboard_executive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive page dataset: payments, growth, distinct surgeons and market share by year and company."""
    return dashboards.executive_scorecard(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY)
    )


def dashboard_territory_map(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the territory page dataset: state totals for the map, plus district growth and quota attainment."""
    return dashboards.territory_map(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_GEOGRAPHY), **options
    )


def dashboard_surgeon_page(
    spark: SparkSession, data_dir: str, company: str | None = None, **options
) -> DataFrame:
    """Build the surgeon page dataset: surgeon ranks and a payment type breakdown, optionally filtered by company."""
    if company is not None:
        companies = Store(spark, data_dir).read(DIM_COMPANY)
        options["companies"] = companies.filter(
            fold("company_name") == fold(lit(company))
        )
    return dashboards.surgeon_page(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_SURGEON), **options
    )


def sliced_surgeon_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the surgeon page for every combination of the company and year filters."""
    return dashboards.sliced_surgeon_pages(
        *read_tables(spark, data_dir, *ACCOUNT_TABLES)
    )


def dashboard_trend_page(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the trend page dataset: monthly payments by company and quota attainment by district."""
    return dashboards.trend_page(
        *read_tables(spark, data_dir, *MARKET_TABLES), **options
    )


def dashboard_gold_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold page dataset: the focal company's payments by state, read from the gold table.

    If ``data_dir`` has no gold table yet, one is published to a scratch directory first.
    """
    source = Store(spark, data_dir)
    gold = (
        source.read(GOLD_PAYMENTS)
        if source.exists(GOLD_PAYMENTS)
        else publish_gold_table(spark, data_dir)
    )
    return dashboards.gold_by_state(gold)


def publish_report_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish five reports and four dashboard pages together, and return each table's row count and control total."""
    reports_dir = f"{Store.for_output(spark, target).folder}/reports"
    return publishing.publish_reports(
        *read_tables(spark, data_dir, *STAR_TABLES), reports_dir
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPIs for every combination of the year, company and region filters."""
    return dashboards.slicer_cube(*read_tables(spark, data_dir, *MARKET_TABLES))


def sliced_measures(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute all dashboard measures by territory and period, with optional year, company and region filters."""
    return slices.sliced_measures(
        *read_tables(spark, data_dir, *MARKET_TABLES), **options
    )


def approx_unique_surgeons(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches and use them to estimate distinct surgeons at every aggregation level."""
    sketches = estimates.build_surgeon_sketches(
        *read_tables(spark, data_dir, *MARKET_TABLES)
    )
    return estimates.unique_surgeons(
        Store.for_output(spark, target).replace(SURGEON_SKETCHES, sketches)
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment by company, year and payment type."""
    return estimates.payment_quantiles(
        *read_tables(spark, data_dir, FACT_PAYMENTS, DIM_COMPANY)
    )
