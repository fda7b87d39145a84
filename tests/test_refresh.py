"""End-to-end pipeline tests on a small synthetic extract with manually calculated expected results."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from fieldtally import cli
from fieldtally.plans import quality, reports, staging
from fieldtally.refresh import refresh
from fieldtally.sources.store import SESSION_CATALOG, Store
from fieldtally.tables import (
    DIM_SURGEON,
    FACT_PAYMENTS,
    GOLD_PAYMENTS,
    INGEST_COUNTS,
    LOAD_VALIDATION,
    RAW_PAYMENTS,
)
from tests.support import assert_results_equal, collect_rows

HEADERS = [
    "Record_ID",
    "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name",
    "Covered_Recipient_First_Name",
    "Covered_Recipient_Last_Name",
    "Covered_Recipient_Specialty_1",
    "Recipient_City",
    "Recipient_State",
    "Date_of_Payment",
    "Total_Amount_of_Payment_USDollars",
    "Nature_of_Payment_or_Transfer_of_Value",
]
# Records 1-5 load; Bo Ray's two cities duplicate 3 and 4. The load drops 6-7, validation 8-11, and the filter 12-13.
LINES = """\
1,Veltrana Corporation,Ann,Lée,Orthopaedics,O'FALLON,mo,01/31/2023,"$1,000.50",Royalty or License
2,Kornadyne Ossivar,Ann,Lée,Orthopaedics,O'FALLON,MO,2/1/2023,500,Consulting Fee
3,Veltrana Sales,Bo,Ray,Hand Surgery,AUSTIN,TX,03/15/2023,150,Travel and Lodging
4,Veltrana Sales,Bo,Ray,Hand Surgery,DALLAS,TX,06/15/2023,50,Food and Beverage
5,Quorrel Holdings,Cy,Fox,Spine,WINSTON-SALEM,NC,12/31/2022,300,Education
6,Thrale & Fennow,Di,Orr,Orthopedic,SAN JUAN,PR,05/05/2023,80,Research
7,Medravo USA,,,Physical Medicine,RENO,NV,05/05/2023,20,Gift
8,Axomere,Ed,Poe,Spine,RENO,NV,05/05/2023,0,Gift
9,Druvane Sylthor,Ed,Poe,Spine,RENO,NV,02/30/2023,10,Gift
10,Pellorin Medical,Ed,Poe,Spine,RENO,Nevada,05/05/2023,10,Gift
11,Exuvant,Ed,Poe,Spine,RENO,NV,01/01/2025,10,Gift
12,Jaskell & Jaskell,Ed,Poe,Spine,RENO,NV,05/05/2023,10,Gift
13,Veltrana Corporation,Ed,Poe,orthopaedic surgery,RENO,NV,05/05/2023,10,Gift
"""
LEADERBOARD = [
    (
        1,
        "Ann Lée",
        "Orthopaedics",
        "MO",
        "O'Fallon",
        "",
        "Plains",
        "Veltrana",
        "$1,501",
        2,
        2,
        "$1,001",
        1,
        100.0,
    ),
    (
        2,
        "Bo Ray",
        "Hand Surgery",
        "TX",
        "Austin",
        "",
        "South Central",
        "Veltrana",
        "$200",
        2,
        2,
        "$150",
        3,
        0.0,
    ),
    (
        2,
        "Bo Ray",
        "Hand Surgery",
        "TX",
        "Dallas",
        "",
        "South Central",
        "Veltrana",
        "$200",
        2,
        2,
        "$150",
        3,
        0.0,
    ),
]
YEARS = (2023, 2023)


@pytest.fixture(scope="module")
def extracts(tmp_path_factory) -> str:
    extracts_dir = tmp_path_factory.mktemp("extracts")
    (extracts_dir / "general_2023.csv").write_text(
        ",".join(HEADERS) + "\n" + LINES, encoding="latin-1"
    )
    return str(extracts_dir)


@pytest.fixture(scope="module")
def store(spark, extracts, tmp_path_factory) -> Store:
    target = Store(spark, str(tmp_path_factory.mktemp("warehouse")), SESSION_CATALOG)
    assert collect_rows(refresh(extracts, YEARS, target)) == LEADERBOARD
    return target


def test_ingest_reports_row_counts(store):
    counts = {
        (measure, category): records
        for measure, category, records in collect_rows(store.read(INGEST_COUNTS))
    }
    assert (
        counts["rows_read", "2023"],
        counts["rows_kept", "2023"],
        counts["rows_stored", "all"],
    ) == (13, 11, 7)
    assert [
        counts["rows_rejected", reason]
        for reason in ("amount", "date", "state", "year")
    ] == [1, 1, 1, 1]
    assert (
        counts["kept_by_company", "Veltrana"],
        counts["kept_by_payment_type", "Other"],
    ) == (4, 5)


@pytest.mark.parametrize(
    ("option", "cities", "skipped"),
    [([], [], 2), (["--multiline"], [("New\nYork",)], 0)],
)
def test_multiline_record_is_loaded_or_counted_as_skipped(
    spark, tmp_path, option, cities, skipped
):
    record = '1,Veltrana,Ann,Lee,Spine,"New\nYork",NY,1/1/2023,5,Gift'
    lines = [",".join(HEADERS), record, "", "2" + ",surplus" * 10, "3,Unknown Maker"]
    (tmp_path / "general_2023.csv").write_text("\n".join(lines))
    target = Store(spark, str(tmp_path / "staging"))
    cli.main(
        [
            "ingest",
            "--extracts",
            str(tmp_path),
            "--years",
            "2023",
            "2023",
            "--target",
            target.folder,
            *option,
        ]
    )
    assert collect_rows(target.read(RAW_PAYMENTS).select("city")) == cities
    counts = {
        (measure, category): records
        for measure, category, records in collect_rows(target.read(INGEST_COUNTS))
    }
    assert [
        counts["rows_skipped", reason]
        for reason in ("empty", "open_quote", "too_many_fields")
    ] == [1, skipped, 1]
    assert (counts["rows_untracked", "all"], counts["rows_in_files", "all"]) == (
        1,
        3 + skipped + len(cities),
    )


def test_clean_payments_summary_rounds_total_half_to_even(spark, store):
    summary = staging.summarize_clean_payments(spark, store.folder)
    assert collect_rows(summary) == [
        (7, 4, 5, 5, date(2022, 12, 31), date(2023, 6, 15), 2100)
    ]


def test_validation_detects_dropped_and_duplicated_rows_when_counts_match(spark, store):
    assert collect_rows(store.read(LOAD_VALIDATION)) == [
        (7, 7, 4, 7, 50, 2922, 2, 28.6, True, 2)
    ]
    assert_results_equal(
        quality.validate_star_load(spark, store.folder), store.read(LOAD_VALIDATION)
    )
    assert collect_rows(quality.check_fact_grain(spark, store.folder)) == [
        (7, 0, 2, 2, Decimal(200))
    ]
    assert {
        row.violations
        for row in quality.check_foreign_keys(spark, store.folder).collect()
    } == {0}


def test_reports_read_refreshed_warehouse(spark, store):
    trend = reports.monthly_trend(spark, store.folder).filter("is_focal")
    assert collect_rows(
        trend.select(
            "month",
            "monthly_total",
            "rolling_12mo_avg",
            "active_surgeons",
            "mom_growth_pct",
        )
    ) == [
        (1, Decimal("1000.50"), 1000.5, 1, None),
        (2, Decimal(500), 750.25, 1, -50.0),
        (3, Decimal(300), 1800.5 / 3, 2, -40.0),
        (6, Decimal(100), 475.125, 2, -66.7),
    ]
    by_state = reports.dashboard_gold_by_state(spark, store.folder)
    assert sorted(collect_rows(by_state)) == [
        ("MO", Decimal("1500.50"), 2),
        ("TX", Decimal(200), 2),
    ]


def test_tables_are_registered_in_catalog(spark, store):
    expected_counts = {
        "raw.raw_payments": 7,
        "dw.fact_payments": 7,
        "dw.dim_surgeon": 4,
        "dw.dim_date": 2922,
        "gold.gold_payments": 4,
    }
    assert {
        name: spark.table(name).count() for name in expected_counts
    } == expected_counts


def test_rerun_recovers_from_interrupted_refresh(
    spark, extracts, store, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    target = Store(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("fieldtally.refresh.gold_payments", raise_interrupted)
        refresh(extracts, YEARS, target)
    assert collect_rows(refresh(extracts, YEARS, target)) == LEADERBOARD
    for table in (
        RAW_PAYMENTS,
        DIM_SURGEON,
        FACT_PAYMENTS,
        LOAD_VALIDATION,
        GOLD_PAYMENTS,
    ):
        assert_results_equal(
            target.read(table).drop("payment_key"),
            store.read(table).drop("payment_key"),
        )


def test_cli_refreshes_with_one_row_per_payment_and_runs_job(
    spark, extracts, tmp_path, capsys
):
    target = str(tmp_path / "warehouse")
    output = str(tmp_path / "result")
    cli.main(
        [
            "refresh",
            "--extracts",
            extracts,
            "--years",
            "2023",
            "2023",
            "--target",
            target,
            "--one-row-per-payment",
        ]
    )
    assert "$1,501" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "surgeon_leaderboard",
            "--data",
            target,
            "--set",
            "top=2",
            "--output",
            output,
        ]
    )
    leaderboard = spark.read.parquet(output).select(
        "national_rank", "city", "total_paid_fmt"
    )
    assert sorted(collect_rows(leaderboard)) == [
        (1, "O'Fallon", "$1,501"),
        (2, "Austin", "$150"),
    ]


def test_cli_ingest_applies_rules_file(spark, extracts, tmp_path):
    rules_path = tmp_path / "rules.toml"
    target = str(tmp_path / "staging")
    rules_path.write_text('maker_patterns = ["JASKELL"]')
    cli.main(
        [
            "ingest",
            "--extracts",
            extracts,
            "--years",
            "2023",
            "2023",
            "--target",
            target,
            "--rules",
            str(rules_path),
        ]
    )
    staged = Store(spark, target).read(RAW_PAYMENTS)
    assert collect_rows(staged.select("record_id", "company_name")) == [
        ("12", "Jaskell Group")
    ]
