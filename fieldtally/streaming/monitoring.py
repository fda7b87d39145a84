"""Streaming queries for running aggregates and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from fieldtally.functions import measures
from fieldtally.functions.dates import month_index, month_start, to_utc_date
from fieldtally.functions.money import sum_amount, sum_amount_or_zero
from fieldtally.ingest import cleaning
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.joins import broadcast_if_small
from fieldtally.rules import (
    ALERT_THRESHOLD_PCT,
    DEFAULT_QUOTA_PLAN,
    DEFAULT_RULES,
    REPORT_YEAR,
    CleaningRules,
    QuotaPlan,
)
from fieldtally.sources.literals import create_literal_df
from fieldtally.sources.store import Store
from fieldtally.streaming.distinct import deduplicate_stream
from fieldtally.streaming.feed import Feed
from fieldtally.tables import (
    COMPETITOR_ALERTS,
    DAILY_QUALITY,
    FACT_PAYMENTS,
    GENERAL_PAYMENTS,
    MONTHLY_TOTALS,
    QUOTA_PROGRESS,
    RAW_PAYMENTS,
)
from fieldtally.warehouse.facts import get_loadable_payments
from fieldtally.warehouse.star import focal_company, with_company

ALERT_THRESHOLD_USD = 10_000
# Staged rows that match on these columns are duplicates of the same payment.
PAYMENT_DEDUP_KEYS = ["record_id", "state", "payment_date", "payment_usd"]


def quality_monitor(
    feed: Feed, store: Store, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Count disclosures by UTC date received and flag days when the rejection rate of tracked rows is too high."""
    disclosures = cleaning.rename_to_short_names(
        feed.read(store.spark, GENERAL_PAYMENTS)
    )
    tracked_count = count_if("tracked")
    rejected_count = count_if(col("tracked") & isnotnull("reason"))
    daily_metrics = (
        cleaning.validate(
            disclosures.withColumn("tracked", cleaning.is_tracked(rules)), rules
        )
        .groupBy(to_utc_date("received_at").alias("received_day"))
        .agg(
            count("*").alias("rows_received"),
            tracked_count.alias("rows_tracked"),
            rejected_count.alias("rows_rejected"),
            count_if(isnull("record_id")).alias("rows_without_id"),
            (rejected_count * 100 > tracked_count * ALERT_THRESHOLD_PCT).alias("alarm"),
        )
    )
    store.create_if_absent(DAILY_QUALITY)
    return feed.start(
        daily_metrics,
        store,
        "quality_monitor",
        lambda df, _: store.replace(DAILY_QUALITY, df),
        "complete",
    )


def monthly_totals(feed: Feed, store: Store, companies: DataFrame) -> StreamingQuery:
    """Maintain each company's monthly payment total, record count and exact distinct surgeon count.

    Streaming queries do not support distinct aggregations, so one deduplicated row per company, month
    and surgeon is unioned with the payments and counted in the same aggregation.
    """
    payments = with_company(
        feed.read(store.spark, FACT_PAYMENTS), companies
    ).withColumn("month_index", month_index())
    group_keys = ["company_name", "month_index"]
    totals = (
        union_by_name(
            [
                payments.select(*group_keys, "payment_usd"),
                deduplicate_stream(payments.select(*group_keys, "surgeon_key")),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            sum_amount().alias("monthly_total"),
            count("payment_usd").alias("payment_records"),
            count("surgeon_key").alias("active_surgeons"),
        )
        .withColumn("month_start", month_start("month_index"))
    )
    store.create_if_absent(MONTHLY_TOTALS)
    return feed.start(
        totals,
        store,
        "monthly_totals",
        lambda df, _: store.replace(MONTHLY_TOTALS, df),
        "complete",
    )


def quota_progress(
    feed: Feed,
    store: Store,
    companies: DataFrame,
    geography: DataFrame,
    year: int = REPORT_YEAR,
    plan: QuotaPlan = DEFAULT_QUOTA_PLAN,
) -> StreamingQuery:
    """Maintain each district's quota attainment, deduplicating payments that have a record id.

    The quota is derived from the prior year's total, so a late-arriving payment for that year raises it.
    """
    payment_year = F.year("payment_date")
    staged = feed.read(store.spark, RAW_PAYMENTS).filter(
        payment_year.between(year - 1, year)
    )
    payments = get_loadable_payments(
        staged, focal_company(companies), geography
    ).select(*PAYMENT_DEDUP_KEYS, "geo_key")
    has_id = isnotnull("record_id")
    district_totals = (
        union_by_name(
            [deduplicate_stream(payments.filter(has_id)), payments.filter(~has_id)]
        )
        .join(
            broadcast_if_small(geography.select("geo_key", "sales_district")), "geo_key"
        )
        .groupBy("sales_district")
        .agg(
            sum_amount(where=payment_year == year).alias("current"),
            sum_amount(where=payment_year < year).alias("prior"),
        )
    )

    def write_batch(totals: DataFrame, _: str) -> None:
        progress = (
            union_by_name([totals, geography.select("sales_district")])
            .groupBy("sales_district")
            .agg(
                sum_amount_or_zero("current").alias("actual_usd"),
                measures.compute_quota(sum_amount("prior"), plan).alias("quota_usd"),
            )
            .withColumn("attainment_pct", measures.percent("actual_usd", "quota_usd"))
        )
        store.replace(QUOTA_PROGRESS, progress)

    if not store.exists(QUOTA_PROGRESS):
        write_batch(create_literal_df(store.spark, [], district_totals.schema), "")
    return feed.start(district_totals, store, "quota_progress", write_batch, "complete")


def competitor_alerts(
    feed: Feed, store: Store, companies: DataFrame, threshold: int = ALERT_THRESHOLD_USD
) -> StreamingQuery:
    """Store one alert when a competitor's payments to a surgeon first reach ``threshold`` dollars in a year."""
    alert_keys = ["company_name", "surgeon_key", "payment_year"]
    alert_candidates = (
        with_company(
            feed.read(store.spark, FACT_PAYMENTS), companies.filter("is_competitor")
        )
        .groupBy(*alert_keys)
        .agg(sum_amount().alias("total_at_alert"))
        .filter(col("total_at_alert") >= threshold)
    )

    def write_batch(updated_totals: DataFrame, _: str) -> None:
        store.change(
            COMPETITOR_ALERTS,
            add=updated_totals.join(
                store.read(COMPETITOR_ALERTS), alert_keys, "left_anti"
            ),
        )

    store.create_if_absent(COMPETITOR_ALERTS)
    return feed.start(
        alert_candidates, store, "competitor_alerts", write_batch, "update"
    )
