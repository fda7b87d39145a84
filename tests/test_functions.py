"""Tests for column expressions against hand-computed values. The malformed strings are synthetic test data."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import lit, upper

from fieldtally.functions import dates, measures, money, text
from fieldtally.ingest import cleaning
from fieldtally.rules import DEFAULT_QUOTA_PLAN, CleaningRules
from fieldtally.session import settings
from tests.support import create_df, collect_rows


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
):
    input_df = create_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert (
        dict(collect_rows(input_df.select("value", expression.alias("result"))))
        == cases
    )


def test_parse_amount_rounds_to_cents(spark):
    valid = {
        "$1,234.56": "1234.56",
        "\xa0$ 7\t": "7",
        "1e3": "1000",
        "0.004": "0",
        "-2.675": "-2.68",
        "+.5": "0.5",
    }
    edge_cases = {
        "0e99": "0",
        "1e-999999999": "0",
        "999999999999.994": "999999999999.99",
        "0" * 60 + "1": "1",
    }
    invalid = [
        "(5)",
        "5 USD",
        "1_000",
        "٥",
        "NaN",
        "Infinity",
        "1d",
        "1e12",
        "1e999999999",
        ".",
        "",
        None,
    ]
    cases = {
        raw: Decimal(value) for raw, value in (valid | edge_cases).items()
    } | dict.fromkeys(invalid)
    assert_expression_results(
        spark, money.parse_amount(money.clean_amount_text("value")), cases
    )


def test_date_parsing_is_strict_under_legacy_parser_policy(spark):
    invalid = [
        "2023-01-05",
        "01/05/23",
        "2/29/2023",
        "13/1/2023",
        "1/5/2023 ",
        "1/5/2023\n",
        "1/1/0000",
        None,
    ]
    cases = {
        "1/5/2023": date(2023, 1, 5),
        "02/29/2020": date(2020, 2, 29),
    } | dict.fromkeys(invalid)
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": "LEGACY"}):
        assert_expression_results(spark, dates.parse_us_date("value"), cases)


def test_title_case_treats_non_letters_as_word_boundaries(spark):
    cities = [
        "O'FALLON",
        "winston-salem",
        "ST.LOUIS",
        "29TH st",
        "CAÑON  CITY",
        "o'varn-île",
        "a\tb\nc",
        " x ",
        "",
    ]
    assert_expression_results(
        spark, text.title_case("value"), {city: city.title() for city in cities}
    )


def test_strip_trims_all_whitespace_and_fold_trims_only_trailing_spaces(spark):
    assert_expression_results(
        spark,
        text.strip("value"),
        {"\t\xa0 a\xa0b\N{EM SPACE}\n": "a\xa0b", " ": "", None: None},
    )
    assert_expression_results(
        spark, text.fold("value"), {" ANN LÉE  ": " ann lée", "Bo\t": "bo\t"}
    )


def test_first_matching_rule_determines_label(spark):
    manufacturer_cases = {
        "Quorrel Veltrana Venture": "Veltrana",
        "Fennow and Thrale": "Thrale+Fennow",
        "Thrale": "Other Makers",
    }
    assert_expression_results(
        spark, cleaning.company_label(upper("value")), manufacturer_cases
    )
    natures_df = create_df(
        spark,
        [("Speaker, other than consulting",), ("EDUCATION",), (None,)],
        "nature string",
    )
    payment_types_df = cleaning.with_payment_type(natures_df).select("payment_type")
    assert collect_rows(payment_types_df) == [
        ("Consulting",),
        ("Speaking / Education",),
        ("Other",),
    ]


def test_company_label_does_not_imply_tracked_manufacturer(spark):
    cases = {
        "jaskell": False,
        "Pellorin": False,
        "pellorin medical": True,
        "Thrale\rFennow": True,
        "Thrale\nFennow": False,
    }
    assert_expression_results(spark, cleaning.is_tracked_manufacturer("value"), cases)


def test_rules_load_from_toml(spark):
    rules = CleaningRules.from_toml("""
        maker_patterns = ["ACME"]
        other_company = "Rest"
        company_rules = [{label = "Acme Bone", terms = ["acme", "bone"], match_all = true}]
        """)
    assert rules.company_names == ["Acme Bone", "Rest"]
    assert_expression_results(
        spark,
        cleaning.company_label(upper("value"), rules),
        {"Bone by Acme": "Acme Bone", "Acme": "Rest"},
    )


def test_format_whole_dollars_rounds_half_up(spark):
    cases = {Decimal("2.50"): "$3", Decimal("1500.50"): "$1,501", Decimal("0.49"): "$0"}
    assert_expression_results(
        spark, money.format_whole_dollars("value"), cases, "decimal(14,2)"
    )


def test_weeks_start_on_january_first_and_sundays(spark):
    cases = {
        date(2021, 1, 2): 1,
        date(2021, 1, 3): 2,
        date(2023, 1, 1): 1,
        date(2024, 12, 31): 53,
    }
    assert_expression_results(spark, dates.us_week_of_year("value"), cases, "date")


def test_percent_to_tenth_rounds_exact_ties_away_from_zero(spark):
    ratios = [
        (part, whole)
        for whole in (16, 80, 400, 2000, 6000)
        for part in range(-120, 121)
    ]
    result_df = create_df(spark, ratios, "part long, whole long").select(
        "*", measures.percent_to_tenth("part", "whole")
    )
    for part, whole, percent in collect_rows(result_df):
        tenths = int(Fraction(abs(part) * 1000, whole) + Fraction(1, 2))
        assert percent == (tenths if part >= 0 else -tenths) / 10


def test_quota_tier_lower_bounds_are_inclusive(spark):
    quota = measures.compute_quota(lit(Decimal("1000.00")), DEFAULT_QUOTA_PLAN)
    tiers = {
        "1188": "President's Club",
        "1187.99": "At Quota",
        "1080": "At Quota",
        "972": "Near Quota",
        "0": "Below Quota",
    }
    cases = {Decimal(amount): tier for amount, tier in tiers.items()}
    assert_expression_results(
        spark,
        measures.quota_tier("value", quota, DEFAULT_QUOTA_PLAN),
        cases,
        "decimal(24,2)",
    )
