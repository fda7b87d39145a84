"""Tests that sketch estimates match exact results within their error bounds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, length, lit, sqrt, when

from fieldtally.ingest.profiles import MAX_COUNTERS, find_frequent_recipients
from fieldtally.plans import ingest, reports
from fieldtally.reports import estimates
from fieldtally.sources.store import Store
from fieldtally.tables import SURGEON_SKETCHES
from tests.support import query_duckdb, collect_rows


def assert_counts_approx_equal(estimated: list[tuple], exact: list[tuple]):
    """Assert that rows match exactly except for the last column, which may differ by up to 5% or 2."""
    assert len(estimated) == len(exact)
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(
        {row[:-1]: row[-1] for row in exact}, rel=0.05, abs=2
    )


def test_approx_unique_surgeons_uses_stored_sketches(spark, data_dir, tmp_path):
    exact_sql = """
        SELECT company_name, sales_district, payment_year, count(*), count(DISTINCT surgeon_key)
        FROM {{market_facts}} GROUP BY CUBE (company_name, sales_district, payment_year) HAVING count(*) > 0
    """
    estimates_df = reports.approx_unique_surgeons(spark, data_dir, str(tmp_path))
    assert all(
        Store(spark, str(tmp_path)).path(SURGEON_SKETCHES) in path
        for path in estimates_df.inputFiles()
    )
    assert_counts_approx_equal(
        collect_rows(estimates_df), collect_rows(query_duckdb(data_dir, exact_sql))
    )


def test_sketch_stays_small_and_accurate_at_high_cardinality(
    spark, companies, geography
):
    key_columns = {
        "company_key": lit(1),
        "geo_key": lit(1),
        "payment_year": lit(2023),
        "payment_month": col("id") % 2 + 1,
    }
    facts_df = spark.range(600_000).withColumns(
        {**key_columns, "surgeon_key": col("id") % 250_001}
    )
    sketches_df = estimates.build_surgeon_sketches(facts_df, companies, geography)
    assert sketches_df.agg(F.max(length("surgeon_sketch"))).first()[0] < 17_000
    assert estimates.unique_surgeons(
        sketches_df
    ).first().approx_surgeons == pytest.approx(250_001, rel=0.05)


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT company_name, payment_year, payment_type, list(payment_usd)
        FROM fact_payments JOIN dim_company USING (company_key) GROUP BY ALL
    """
    amounts_by_group = {
        row[:3]: row[3] for row in collect_rows(query_duckdb(data_dir, exact_sql))
    }
    estimated = collect_rows(reports.approx_payment_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in estimated) == Counter(list(amounts_by_group))
    for row in estimated:
        amounts = amounts_by_group[row[:3]]
        assert row[3] == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in amounts
            assert (
                sum(usd < estimate for usd in amounts) / len(amounts)
                <= quantile + 0.002
            )
            assert (
                sum(usd <= estimate for usd in amounts) / len(amounts)
                >= quantile - 0.002
            )


def test_column_profile(spark, data_dir):
    exact_sql = """
        SELECT program_year, name, count(*) - count(value), max(length(value)), count(DISTINCT value)
        FROM general_payments UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (program_year, received_at))))
        GROUP BY ALL
    """
    assert_counts_approx_equal(
        collect_rows(ingest.approx_column_profile(spark, data_dir)),
        collect_rows(query_duckdb(data_dir, exact_sql)),
    )


def assert_frequency_estimates(estimated: list[tuple], exact_counts: dict[str, int]):
    row_count = sum(exact_counts.values())
    reported_npis = [npi for npi, _, _ in estimated]
    assert len(set(reported_npis)) == len(reported_npis)
    assert set(reported_npis) >= {
        npi for npi, count in exact_counts.items() if count >= 0.002 * row_count
    }
    for npi, estimate, total_records in estimated:
        assert (
            exact_counts[npi] >= 0.001 * row_count
            and abs(estimate - exact_counts[npi]) <= 0.0005 * row_count
            and total_records == row_count
        )


def test_frequent_recipients(spark, data_dir):
    exact_sql = "SELECT physician_npi, count(*) FROM general_payments WHERE physician_npi ~ '^[0-9]{10}$' GROUP BY ALL"
    assert_frequency_estimates(
        collect_rows(ingest.approx_frequent_recipients(spark, data_dir)),
        dict(collect_rows(query_duckdb(data_dir, exact_sql))),
    )


def test_frequent_recipients_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    recipient = (
        when(row_id % 3 == 0, 1)
        .when(row_id % 10 == 1, floor(sqrt(row_id % 2_000)))
        .otherwise(row_id + 100)
    )
    disclosures_df = spark.range(40 * MAX_COUNTERS).select(
        format_string("%010d", recipient).alias("physician_npi")
    )
    estimated = collect_rows(find_frequent_recipients(disclosures_df))
    assert len(estimated) > 10
    assert_frequency_estimates(
        estimated, dict(collect_rows(disclosures_df.groupBy("physician_npi").count()))
    )
