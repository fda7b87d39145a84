"""Test reports and data quality checks against hand-calculated results on a small synthetic dataset."""

from datetime import UTC, date, datetime

import pytest

from fieldtally.cli import JOBS
from fieldtally.ingest.cleaning import rename_to_short_names
from fieldtally.ingest.versions import compute_reporting_lag
from fieldtally.reports import market, publishing, trends
from fieldtally.sources.store import Store
from fieldtally.tables import (
    DIM_COMPANY,
    DIM_GEOGRAPHY,
    DIM_SURGEON,
    FACT_PAYMENTS,
    GENERAL_PAYMENTS,
    RAW_PAYMENTS,
)
from fieldtally.warehouse import anomalies, constraints, identity
from fieldtally.warehouse.seeds import company_seed, geography_seed
from tests.support import fact, collect_rows, staged_payment, create_table_df

V, A = "Veltrana", "Axomere"
ALASKA, ALABAMA, CALIFORNIA = 1, 2, 5
SURGEONS = [
    (1, "Ann", "1111111111"),
    (2, "Bo", ""),
    (3, "Ann Ray", "1111111111"),
    (4, "Cy", ""),
]
FACTS = [
    fact(1, "100", date(2022, 3, 1), surgeon_key=1, geo_key=ALASKA),
    fact(2, "200", date(2022, 3, 1), surgeon_key=2, geo_key=ALABAMA),
    fact(3, "150", date(2023, 2, 1), surgeon_key=1, geo_key=ALASKA, device_name="Hip"),
    fact(
        4,
        "90",
        date(2023, 5, 1),
        surgeon_key=3,
        geo_key=CALIFORNIA,
        device_name="hip ",
        payment_type="Royalty",
    ),
    fact(
        5,
        "160",
        date(2023, 5, 1),
        surgeon_key=2,
        geo_key=ALABAMA,
        device_name="Knee",
        payment_type="Royalty",
    ),
    fact(6, "300", date(2022, 6, 1), surgeon_key=1, geo_key=ALASKA, company_key=5),
    fact(7, "100", date(2023, 6, 1), surgeon_key=4, geo_key=ALASKA, company_key=5),
]
WHOLE_MARKET_PAGE = [
    ("surgeon", 2, "Bo", 160, 1, 32),
    ("surgeon", 1, "Ann", 150, 2, 30),
    ("surgeon", 4, "Cy", 100, 3, 20),
    ("surgeon", 3, "Ann Ray", 90, 4, 18),
    ("payment_type", None, "Travel", 250, 1, 50),
    ("payment_type", None, "Royalty", 250, 1, 50),
]
FOCAL_PAGE = [
    ("surgeon", 2, "Bo", 160, 1, 40),
    ("surgeon", 1, "Ann", 150, 2, 37.5),
    ("surgeon", 3, "Ann Ray", 90, 3, 22.5),
    ("payment_type", None, "Royalty", 250, 1, 62.5),
    ("payment_type", None, "Travel", 150, 2, 37.5),
]
# Maps each job name to a SQL filter followed by all result rows expected to match it.
EXPECTED = {
    "territory_scorecard": (
        "payment_year = 2023",
        ("state", "AK", 2023, 150, 100, 50),
        ("state", "AL", 2023, 160, 200, -20),
        ("state", "CA", 2023, 90, None, None),
        ("district", "Pacific", 2023, 240, 100, 140),
        ("district", "Southeast", 2023, 160, 200, -20),
    ),
    "payment_mix": (
        "payment_year = 2023",
        (V, 2023, "Travel", 150, 1, 37.5),
        (V, 2023, "Royalty", 250, 2, 62.5),
        (A, 2023, "Travel", 100, 1, 100),
    ),
    "market_share_trend": (
        "company_name IN ('Veltrana', 'Jaskell Group')",
        (V, 2022, 300, 50, None),
        (V, 2023, 400, 80, 30),
        ("Jaskell Group", 2022, 0, 0, None),
        ("Jaskell Group", 2023, 0, 0, 0),
    ),
    "account_concentration": (
        "true",
        (2, "Bo", 1, 160, 40, 40),
        (1, "Ann", 2, 150, 37.5, 77.5),
        (3, "Ann Ray", 3, 90, 22.5, 100),
    ),
    "person_leaderboard": ("true", (1, "Ann", 1, 240, 2, 2), (2, "Bo", 2, 160, 1, 1)),
    "district_target_accounts": ("true", ("Pacific", 4, "Cy", 100, 1, 1)),
    "district_rank": (
        "payment_year = 2023",
        (V, 2023, "Pacific", 240, 1, 2),
        (V, 2023, "Southeast", 160, 2, 1),
        (A, 2023, "Pacific", 100, 1, 1),
    ),
    "ytd_payments": (
        "company_name = 'Veltrana' AND state = 'AK' AND payment_year = 2023 AND payment_month IN (1, 2, 12)",
        (V, "AK", 2023, 1, 0, 0, 0),
        (V, "AK", 2023, 2, 150, 150, 0),
        (V, "AK", 2023, 12, 0, 150, 100),
    ),
    "quota_pacing": (
        "sales_district = 'Southeast' AND payment_month IN (2, 5, 12)",
        ("Southeast", 2, 0, None, None, 21.6),
        ("Southeast", 5, 160, 216, 74.07, 8),
        ("Southeast", 12, 160, 216, 74.07, None),
    ),
    "device_payment_ranking": (
        "true",
        (V, 2023, "hip", 240, 2, 1, 60),
        (V, 2023, "knee", 160, 1, 2, 40),
    ),
    "dashboard_executive_scorecard": (
        "payment_year = 2023",
        (2023, None, 500, 4, -16.67, 80),
        (2023, V, 400, 3, 33.33, 80),
        (2023, A, 100, 1, -66.67, 20),
    ),
    "dashboard_territory_map": (
        "sales_district = 'Pacific' AND total_usd > 0",
        ("state", "West", "Pacific", "AK", 250, 400, -37.5, 57.87),
        ("state", "West", "Pacific", "CA", 90, 0, None, None),
        ("district", "West", "Pacific", None, 340, 400, -15, 78.7),
    ),
    "dashboard_trend_page": (
        "year(period_start) = 2023 AND total_usd > 0",
        ("monthly", V, date(2023, 2, 1), 150, None, None),
        ("monthly", V, date(2023, 5, 1), 250, None, None),
        ("monthly", A, date(2023, 6, 1), 100, None, None),
        ("attainment", "Pacific", date(2023, 1, 1), 240, 222.22, True),
        ("attainment", "Southeast", date(2023, 1, 1), 160, 74.07, False),
    ),
    "dashboard_surgeon_page": ("true", *WHOLE_MARKET_PAGE),
    "sliced_surgeon_ranks": (
        "payment_year = 2023 AND company_name IS DISTINCT FROM 'Axomere' OR payment_year IS NULL AND surgeon_key = 1",
        *((None, 2023, *row) for row in WHOLE_MARKET_PAGE),
        *((V, 2023, *row) for row in FOCAL_PAGE),
        (None, None, "surgeon", 1, "Ann", 550, 1, 50),
        (V, None, "surgeon", 1, "Ann", 250, 2, 35.71),
        (A, None, "surgeon", 1, "Ann", 300, 1, 75),
    ),
    "surgeon_wallet_share": (
        "surgeon_key = 1",
        (1, 2022, 400, 2, 100, 25, A, None),
        (1, 2023, 150, 1, 150, 100, V, A),
    ),
    "account_growth_bridge": (
        "true",
        (V, "Pacific", 100, 90, 50, 0, 0, 240, 1, 0),
        (V, "Southeast", 200, 0, 0, 0, 40, 160, 0, 0),
        (A, "Pacific", 300, 100, 0, 300, 0, 100, 1, 1),
    ),
    "surgeon_cohort_retention": (
        "company_name = 'Veltrana'",
        (V, "2022-Q1", 0, 2, 2, 300, 100),
        (V, "2022-Q1", 4, 2, 1, 150, 50),
        (V, "2022-Q1", 5, 2, 1, 160, 50),
        (V, "2023-Q2", 0, 1, 1, 90, 100),
    ),
}


def assert_rounded_rows_equal(df, expected) -> None:
    """Assert that the DataFrame's rows match the expected rows in any order, rounding doubles to two decimals."""
    actual = [
        tuple(round(value, 2) if isinstance(value, float) else value for value in row)
        for row in collect_rows(df)
    ]
    assert set(actual) == set(expected) and len(actual) == len(expected)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    store = Store(spark, str(tmp_path_factory.mktemp("worked")))
    surgeons = [
        {"surgeon_key": key, "surgeon_name": name, "npi": npi, "state": "AK"}
        for key, name, npi in SURGEONS
    ]
    store.replace(DIM_SURGEON, create_table_df(spark, DIM_SURGEON, surgeons))
    store.replace(FACT_PAYMENTS, create_table_df(spark, FACT_PAYMENTS, FACTS))
    store.replace(DIM_COMPANY, company_seed(spark))
    store.replace(DIM_GEOGRAPHY, geography_seed(spark))
    return store.folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    condition, *expected = EXPECTED[name]
    assert_rounded_rows_equal(JOBS[name](spark, folder).filter(condition), expected)


def test_company_filter_changes_ranks_and_shares(spark, folder):
    assert_rounded_rows_equal(
        JOBS["dashboard_surgeon_page"](spark, folder, company=V), FOCAL_PAGE
    )


def test_reports_are_published_atomically(spark, folder, tmp_path, monkeypatch):
    def read_published_totals() -> list:
        report_dfs = (
            publishing.read_report(spark, target_dir, name)
            for name in ("payment_mix", "dashboard_surgeon_page")
        )
        return [df.groupBy().sum("total_usd").first()[0] for df in report_dfs]

    target_dir = str(tmp_path)
    facts_df, *dimensions = map(
        Store(spark, folder).read,
        [FACT_PAYMENTS, DIM_SURGEON, DIM_COMPANY, DIM_GEOGRAPHY],
    )
    publishing.publish_reports(facts_df, *dimensions, target_dir)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        failing_df = facts_df.selectExpr("string(raise_error('stopped on purpose'))")
        patch.setattr(publishing.dashboards, "trend_page", lambda *_: failing_df)
        publishing.publish_reports(
            facts_df.filter("payment_key = 3"), *dimensions, target_dir
        )
    assert read_published_totals() == [1_100, 1_000]
    publishing.publish_reports(
        facts_df.filter("payment_key = 3"), *dimensions, target_dir
    )
    assert read_published_totals() == [150, 300]


def test_market_share_includes_years_outside_calendar_range(spark, companies):
    facts_df = create_table_df(
        spark,
        FACT_PAYMENTS,
        [fact(year, day=date(year, 1, 1)) for year in (2017, 2023, 2026)],
    )
    shares_df = market.market_share_trend(facts_df, companies)
    assert_rounded_rows_equal(
        shares_df.groupBy("payment_year").sum("share_pct"),
        [(2017, 100), (2023, 100), (2026, 100)],
    )


@pytest.mark.parametrize(("months", "comparable"), [(range(36), 13), (range(4, 30), 3)])
def test_competitor_gap_reports_no_change_for_constant_lead(
    spark, companies, months, comparable
):
    dates = [
        date(2020, 12, 1),
        *(date(2021 + month // 12, month % 12 + 1, 1) for month in months),
    ]
    rows = [
        fact(1, usd, day, company_key=company_key)
        for day in dates
        for usd, company_key in (("30", 1), ("20", 5))
    ]
    gap_df = trends.competitor_gap(
        create_table_df(spark, FACT_PAYMENTS, rows), companies
    ).filter("competitor = 'Axomere'")
    assert_rounded_rows_equal(
        gap_df.groupBy("lead_usd", "lead_change_usd").count(),
        [(120, 0, comparable), (120, None, 12), (None, None, 24 - comparable)],
    )


def test_reporting_lag_deduplicates_republished_records(spark):
    def make_disclosure(record_id: str | None, received_at: datetime) -> dict:
        return {
            "record_id": record_id,
            "applicable_manufacturer_or_applicable_gpo_making_payment_name": V,
            "covered_recipient_specialty_1": "Spine",
            "recipient_state": "NV",
            "date_of_payment": "1/1/2021",
            "total_amount_of_payment_usdollars": "100",
            "received_at": received_at.replace(tzinfo=UTC),
        }

    rows = [
        make_disclosure("1", datetime(2023, 1, 9)),
        make_disclosure("1", datetime(2021, 1, 9)),
    ]
    rows += [make_disclosure(None, datetime(2021, 4, 1))] * 3
    lag_df = compute_reporting_lag(
        rename_to_short_names(create_table_df(spark, GENERAL_PAYMENTS, rows))
    )
    assert_rounded_rows_equal(lag_df, [(V, 0, 1, 100, 25), (V, 3, 3, 300, 100)])


def test_audit_flags_fact_rows_with_inconsistent_dates(spark):
    overrides = [
        {},
        {"date_key": 20230532},
        {"payment_year": 2022},
        {"payment_month": 6},
        {"payment_quarter": 1},
    ]
    facts_df = create_table_df(
        spark,
        FACT_PAYMENTS,
        [fact(key, **override) for key, override in enumerate(overrides)],
    )
    assert sorted(collect_rows(constraints.audit_fact_dates(facts_df))) == [
        (1, 20230532, 2023, 5, 2, 10, "day"),
        (2, 20230505, 2022, 5, 2, 10, "year"),
        (3, 20230505, 2023, 6, 2, 10, "month"),
        (4, 20230505, 2023, 5, 1, 10, "quarter"),
    ]


def test_practice_history_starts_new_period_on_return_to_previous_location(spark):
    locations = [
        (1, "Reno"),
        (3, "RENO "),
        (3, "Reno"),
        (3, "Elko"),
        (4, "Elko"),
        (9, "Reno"),
    ]
    rows = [
        staged_payment("1", day=date(2023, month, 9), city=city, npi="1111111111")
        for month, city in locations
    ]
    assert sorted(
        collect_rows(
            identity.build_practice_history(
                create_table_df(spark, RAW_PAYMENTS, rows)
            ).drop("npi")
        )
    ) == [
        (1, "nv", "reno", date(2023, 1, 1), date(2023, 4, 1)),
        (2, "nv", "elko", date(2023, 4, 1), date(2023, 9, 1)),
        (3, "nv", "reno", date(2023, 9, 1), None),
    ]


def test_flags_matching_payments_within_one_day_as_duplicates(spark):
    payments = [
        ("a", "10", 1),
        ("a", "10", 4),
        ("b", "10", 2),
        ("c", "10", 2),
        ("d", "10", 4),
        ("e", "11", 2),
    ]
    rows = [
        staged_payment(record_id, usd, date(2023, 5, day))
        for record_id, usd, day in payments
    ]
    duplicates_df = anomalies.find_duplicate_payments(
        create_table_df(spark, RAW_PAYMENTS, rows)
    )
    assert_rounded_rows_equal(
        duplicates_df.select("record_id", "previous_record_id"),
        [("b", "a"), ("c", "b")],
    )


def test_transitive_npi_and_address_matches_resolve_to_one_person_over_multiple_passes(
    spark,
):
    surgeons = [
        staged_payment(
            None,
            surgeon_key=key,
            npi=f"{key // 2:010}",
            surgeon_name=f"N{(key + 1) // 2}",
        )
        for key in [*range(60), 100]
    ]
    person_keys_df = identity.resolve_person_keys(
        create_table_df(spark, DIM_SURGEON, surgeons), edges_per_task=10
    )
    assert_rounded_rows_equal(
        person_keys_df, [*((key, 0, 60) for key in range(60)), (100, 100, 1)]
    )
