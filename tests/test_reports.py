"""Test report behaviour not covered by unordered row comparisons with default options."""

from collections import Counter
from datetime import date

import pytest

from fieldtally.plans import ingest, reports, staging
from fieldtally.reports import accounts, dashboards, slices, trends
from fieldtally.tables import FACT_PAYMENTS
from tests.support import fact, create_df, collect_rows, create_table_df


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (reports.surgeon_leaderboard, lambda row: row.national_rank),
        (reports.monthly_trend, lambda row: (row.company_name, row.month_start)),
        (reports.company_totals, lambda row: -row.total_usd),
        (staging.verify_raw_table, lambda row: -row.total_usd),
        (staging.top_companies, lambda row: row.position),
        (ingest.audit_null_pct, lambda row: (-row.null_pct, row.column)),
        (ingest.audit_cleaning_counts, lambda row: (row.dimension, -row.records)),
    ],
)
def test_report_rows_are_sorted(spark, sample_dir, job, order):
    rows = job(spark, sample_dir).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=order)


@pytest.fixture
def series_with_gap(spark):
    """Return facts for 15 months from January 2021, where month n totals $100 * n and month 6 is missing."""
    months = {
        number: date(2021 + (number - 1) // 12, (number - 1) % 12 + 1, 1)
        for number in range(1, 16)
        if number != 6
    }
    return create_table_df(
        spark,
        FACT_PAYMENTS,
        [fact(number, str(100 * number), day) for number, day in months.items()],
    )


def test_missing_month_shifts_row_based_windows_in_monthly_trend(
    series_with_gap, companies
):
    *_, january, february, _ = trends.monthly_trend(
        series_with_gap, companies
    ).collect()
    assert (january.yoy_growth_pct, february.yoy_growth_pct) == (None, 1300.0)
    assert february.rolling_12mo_avg == pytest.approx(9800 / 12)


def test_measures_use_calendar_windows_that_ignore_year_filter(
    series_with_gap, companies, geography
):
    measures = slices.sliced_measures(
        series_with_gap, companies, geography, by=[], period="month", years=(2022, 2022)
    )
    january, february, *_, december = measures.orderBy("period_start").collect()
    assert (january.prior_year_usd, february.prior_year_usd, february.ytd_usd) == (
        100,
        200,
        2700,
    )
    assert february.rolling_12mo_avg == pytest.approx(9600 / 11)
    assert (december.total_usd, december.ytd_usd, december.gap_usd) == (0, 4200, -1296)


def test_market_share_ignores_company_filter_but_applies_region_filter(
    spark, companies, geography
):
    rows = [
        fact(1, "25"),
        fact(2, "75", company_key=5, surgeon_key=2),
        fact(3, "900", geo_key=2),
    ]
    filters = {"years": (2023, 2023), "company": "Axomere", "region": "West"}
    facts = create_table_df(spark, FACT_PAYMENTS, rows)
    measures = slices.sliced_measures(
        facts, companies, geography, by=["region"], period="year", **filters
    )
    assert collect_rows(
        measures.select("region", "total_usd", "unique_surgeons", "focal_share_pct")
    ) == [("West", 75, 1, 25.0)]


def test_sliced_pages_count_duplicate_keys_and_keep_null_labels(spark, companies):
    rows = [
        fact(1, "10"),
        fact(1, "10"),
        fact(2, "30", surgeon_key=2, payment_type=None),
        fact(3, "5", company_key=None, payment_year=None),
        fact(4, "70", surgeon_key=None),
        fact(5, "70", surgeon_key=99),
        fact(6, surgeon_key=3, payment_usd=None),
    ]
    surgeons = create_df(
        spark,
        [(1, "Ann"), (2, "Bo"), (2, None), (3, "Cy")],
        "surgeon_key long, surgeon_name string",
    )
    pages = dashboards.sliced_surgeon_pages(
        create_table_df(spark, FACT_PAYMENTS, rows), surgeons, companies
    )
    ann_usd_by_slice = {
        ("Veltrana", 2023): 20,
        ("Veltrana", None): 20,
        (None, 2023): 20,
        (None, None): 25,
    }
    assert Counter(collect_rows(pages.drop("share_pct"))) == Counter(
        (*slice_key, *item)
        for slice_key, usd in ann_usd_by_slice.items()
        for item in [
            ("surgeon", 2, "Bo", 30, 1),
            ("surgeon", 2, None, 30, 1),
            ("surgeon", 1, "Ann", usd, 3),
            ("payment_type", None, None, 60, 1),
            ("payment_type", None, "Travel", usd, 2),
        ]
    )


def test_relationship_summary_handles_skewed_null_and_duplicate_keys(spark):
    first_date = date(2023, 1, 31)
    last_date = date(2023, 2, 1)
    rows = [
        *(
            fact(key, "1", first_date, payment_type=f"Type {key // 2}")
            for key in range(2_000)
        ),
        fact(1, "10", first_date, surgeon_key=None),
        fact(1, "10", first_date, surgeon_key=None),
        fact(2, "5", last_date, surgeon_key=None, payment_type=None),
        fact(3, "25", last_date, surgeon_key=2, company_key=50),
        fact(4, day=last_date, surgeon_key=2, payment_usd=None),
        fact(5, surgeon_key=3, payment_usd=None),
        fact(6, surgeon_key=4, date_key=None),
        fact(7, surgeon_key=4, company_key=None),
    ]
    same_name_companies = create_df(
        spark,
        [(1, "Veltrana"), (50, "Veltrana")],
        "company_key long, company_name string",
    )
    summary = accounts.relationship_summary(
        create_table_df(spark, FACT_PAYMENTS, rows), same_name_companies
    )
    assert Counter(collect_rows(summary)) == {
        ("Veltrana", 1, 2_000, 2_000, 1_000, 1, first_date, first_date, 0, 1, 1.0): 1,
        ("Veltrana", None, 25, 3, 1, 10, first_date, last_date, 1, 2, 1 / 3): 1,
        ("Veltrana", 2, 25, 2, 1, 25, last_date, last_date, 0, 2, 1 / 3): 1,
    }


@pytest.mark.parametrize(
    "rows", [[], [fact(1, date_key=None)], [fact(1, date_key=20230230)]]
)
def test_relationship_summary_is_empty_without_valid_payment_dates(
    spark, companies, rows
):
    assert accounts.relationship_summary(
        create_table_df(spark, FACT_PAYMENTS, rows), companies
    ).isEmpty()
