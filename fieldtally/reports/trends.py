"""Monthly payment trend reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    explode,
    lag,
    lead,
    least,
    sequence,
    when,
)

from fieldtally.functions import measures
from fieldtally.functions.dates import (
    explode_range,
    month_index,
    month_index_range,
    month_start,
)
from fieldtally.functions.money import null_to_zero, sum_amount, sum_amount_or_zero
from fieldtally.operators.distinct import aggregate_with_distinct_count
from fieldtally.operators.frames import union_by_name
from fieldtally.rules import REPORT_YEAR, REPORT_YEARS, YearRange
from fieldtally.tables import TOTAL
from fieldtally.warehouse.calendar import day_attributes
from fieldtally.warehouse.star import (
    filter_years,
    with_calendar,
    with_company,
    with_market,
)


def monthly_trend(
    facts: DataFrame, companies: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return each company's monthly total, active surgeon count, rolling average, and MoM and YoY growth.

    Months are derived from ``date_key``, which may disagree with ``payment_year``. The average and growth
    rates use row-based windows, so a month without payments shifts them; :func:`prior_year_growth` and
    :func:`rolling_average` use calendar months instead.
    """
    filtered_df = facts.filter(
        col("date_key").between(years[0] * 10_000, years[1] * 10_000 + 1231)
    )
    payments = with_calendar(filtered_df).withColumn(
        "month_index", month_index("year", "month")
    )
    aggregations = {"monthly_total": sum_amount()}
    monthly_df = aggregate_with_distinct_count(
        payments,
        ["company_key", "month_index"],
        aggregations,
        "surgeon_key",
        "active_surgeons",
    )
    date_attrs = day_attributes(col("month_start"))
    company_window = Window.partitionBy("company_key").orderBy("month_index")
    rolling_window = company_window.rowsBetween(-11, 0)
    amount = col("monthly_total")
    return (
        with_company(monthly_df, companies)
        .withColumn("month_start", month_start("month_index"))
        .select(
            *(
                date_attrs[name].alias(name)
                for name in (
                    "year",
                    "month",
                    "month_name",
                    "month_short",
                    "quarter_name",
                )
            ),
            "month_start",
            "company_name",
            "is_focal",
            amount,
            measures.window_mean(amount, rolling_window).alias("rolling_12mo_avg"),
            "active_surgeons",
            measures.growth_pct_to_tenth(
                amount, lag(amount).over(company_window)
            ).alias("mom_growth_pct"),
            measures.growth_pct_to_tenth(
                amount, lag(amount, 12).over(company_window)
            ).alias("yoy_growth_pct"),
        )
        .orderBy("company_name", "month_start")
    )


def company_months(
    facts: DataFrame, companies: DataFrame, years: YearRange
) -> DataFrame:
    """Return ``total_usd`` for every company and month in ``years``, zero-filling months without payments."""
    month_range = month_index_range(years)
    payments = filter_years(facts, *years).select(
        "company_key", month_index().alias("month_index"), "payment_usd"
    )
    spine = companies.select(
        "company_key",
        explode_range(month_range[0], month_range[-1]).alias("month_index"),
    )
    monthly_df = (
        union_by_name([payments, spine])
        .groupBy("company_key", "month_index")
        .agg(sum_amount_or_zero().alias("total_usd"))
    )
    return with_company(monthly_df, companies)


def competitor_gap(
    facts: DataFrame,
    companies: DataFrame,
    years: YearRange = REPORT_YEARS,
    complete_from: int | None = None,
) -> DataFrame:
    """Return the focal company's lead over each competitor by month, and the change in that lead.

    Trailing twelve-month totals remove seasonality. ``lead_change_usd`` is the year-over-year change. Data is assumed
    complete from the year ``complete_from`` (default: the first report year), limited to the range between the first
    and last months with any payments. A metric whose window extends outside that range is null.
    """
    start_year = complete_from or years[0]
    month = col("month_index")
    active_month = when(F.sum("total_usd").over(Window.partitionBy(month)) != 0, month)
    company_window = Window.partitionBy("company_key")
    has_full_window = month.between(
        F.min("market_paid").over(company_window) + 11,
        F.max("market_paid").over(company_window),
    )
    trailing_usd = (
        F.sum("total_usd")
        .over(measures.trailing_window(["company_key"], month))
        .cast(TOTAL)
    )
    focal_usd = F.max(when(col("is_focal"), col("competitor_12m_usd"))).over(
        Window.partitionBy("month_index")
    )
    lead_usd = col("lead_usd")
    prior_year_lead_usd = lag(lead_usd, 12).over(
        Window.partitionBy("company_key").orderBy("month_index")
    )
    return (
        company_months(
            filter_years(facts, start_year, years[1]),
            companies,
            (min(start_year, years[0]), years[1]),
        )
        .withColumn("market_paid", active_month)
        .withColumn("competitor_12m_usd", when(has_full_window, trailing_usd))
        .withColumn("focal_12m_usd", focal_usd)
        .filter(~col("is_focal"))
        .withColumn(
            "lead_usd", (col("focal_12m_usd") - col("competitor_12m_usd")).cast(TOTAL)
        )
        .select(
            col("company_name").alias("competitor"),
            month_start("month_index").alias("month_start"),
            "focal_12m_usd",
            "competitor_12m_usd",
            lead_usd,
            (lead_usd - prior_year_lead_usd).cast(TOTAL).alias("lead_change_usd"),
        )
        .filter(F.year("month_start") >= years[0])
    )


def ytd_payments(
    facts: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return monthly, YTD and prior-year YTD totals, with twelve rows per company, state and year."""
    partition_cols = ["company_key", "geo_key"]
    # Each company and state has at most one row per month, so gap filling and both windows can share one shuffle.
    yearly_df = (
        facts.groupBy(*partition_cols, "payment_year", "payment_month")
        .agg(sum_amount().alias("usd"))
        .repartition(*partition_cols)
        .groupBy(*partition_cols, "payment_year")
        .agg(measures.totals_by_month("usd").alias("months"))
    )
    monthly_df = (
        yearly_df.withColumn("payment_month", explode_range(1, 12))
        .withColumn("month_usd", element_at("months", col("payment_month")))
        .withColumn("ytd_usd", measures.year_to_date("month_usd", partition_cols))
        .withColumn(
            "prior_ytd_usd",
            null_to_zero(
                measures.prior_year_value("ytd_usd", [*partition_cols, "payment_month"])
            ),
        )
    )
    return with_market(monthly_df, companies, geography).select(
        "company_name",
        "state",
        "payment_year",
        "payment_month",
        "month_usd",
        "ytd_usd",
        "prior_ytd_usd",
    )


def prior_year_growth(
    facts: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return year-over-year growth for each calendar month of ``year``, by company and district."""
    current_usd = sum_amount_or_zero(where=col("payment_year") == year)
    prior_usd = sum_amount(where=col("payment_year") < year)
    return (
        with_market(filter_years(facts, year - 1, year), companies, geography)
        .groupBy("company_name", "sales_district", "payment_month")
        .agg(
            current_usd.alias("total_usd"),
            prior_usd.alias("prior_year_usd"),
            (current_usd - prior_usd).cast(TOTAL).alias("yoy_growth_usd"),
            measures.growth_pct(current_usd, prior_usd).alias("yoy_growth_pct"),
        )
    )


def rolling_average(facts: DataFrame) -> DataFrame:
    """Return each surgeon's rolling monthly average over twelve calendar months, skipping months without payments."""
    rolling_window = measures.trailing_window(["surgeon_key"], "month_index")
    monthly_df = facts.groupBy("surgeon_key", month_index().alias("month_index")).agg(
        sum_amount().alias("monthly_total")
    )
    return monthly_df.select(
        "surgeon_key",
        month_start("month_index").alias("month_start"),
        "monthly_total",
        count("monthly_total").over(rolling_window).cast("int").alias("active_months"),
        measures.window_mean("monthly_total", rolling_window).alias("rolling_12mo_avg"),
    )


def rolling_active_surgeons(
    facts: DataFrame, companies: DataFrame, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return exact monthly and trailing twelve-month distinct surgeon counts per company.

    Each month with a payment starts an activity interval that ends before the surgeon's next payment month,
    capped at twelve months. The intervals do not overlap, so counting them counts each surgeon once.
    """
    month_range = month_index_range(years)
    paid_month = col("paid_month")
    next_paid_month = lead(paid_month).over(
        Window.partitionBy("company_key", "surgeon_key").orderBy(paid_month)
    )
    intervals = (
        filter_years(facts, years[0] - 1, years[1])
        .select("company_key", "surgeon_key", month_index().alias("paid_month"))
        .distinct()
        .withColumn("last_month", least(next_paid_month - 1, paid_month + 11))
        .groupBy("company_key", paid_month, "last_month")
        .count()
    )
    interval_months = intervals.withColumn(
        "month_index", explode(sequence(paid_month, "last_month"))
    )
    spine = companies.select(
        "company_key",
        explode_range(month_range[0], month_range[-1]).alias("month_index"),
    )
    counts = (
        union_by_name(
            [
                interval_months.filter(
                    col("month_index").between(month_range[0], month_range[-1])
                ),
                spine,
            ]
        )
        .groupBy("company_key", month_start("month_index").alias("month_start"))
        .agg(
            measures.sum_counts("count", where=col("month_index") == paid_month).alias(
                "active_surgeons"
            ),
            measures.sum_counts("count").alias("active_surgeons_12m"),
        )
    )
    return with_company(counts, companies).select(
        "company_name", "month_start", "active_surgeons", "active_surgeons_12m"
    )
