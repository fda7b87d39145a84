"""Check physical plans and storage layout for scalability regressions."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from fieldtally.plans import ingest, reports
from fieldtally.plans.warehouse import (
    STAR_TABLES,
    load_star_schema,
    partition_fact_by_year,
)
from fieldtally.reports.accounts import relationship_summary
from fieldtally.reports.territories import quota_attainment
from fieldtally.session import settings
from fieldtally.sources.store import Store, read_tables
from fieldtally.tables import EXTRACT_FILES, EXTRACT_LINES, FACT_PAYMENTS
from fieldtally.warehouse.serving import build_star_slice
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    fact,
    physical_plan,
    collect_rows,
    create_table_df,
)


@pytest.fixture(autouse=True)
def full_plans(spark):
    with settings(
        spark, {**CLUSTER_LIKE_SETTINGS, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


def test_cleaning_avoids_shuffle_and_parses_each_date_once(spark, sample_dir):
    plan = physical_plan(ingest.clean_payments(spark, sample_dir))
    assert "Exchange" not in plan and "contextual_information" not in plan
    assert plan.count("$3-$1-$2") == 1


def test_each_extract_line_is_parsed_once(spark, sample_dir):
    assert (
        physical_plan(
            ingest.audit_filter_yield(spark, sample_dir, years=(2023, 2023))
        ).count("from_csv")
        == 1
    )


def test_report_prunes_partitions_and_columns(spark, tmp_path, companies, geography):
    facts = Store(spark, str(tmp_path)).replace(
        FACT_PAYMENTS, create_table_df(spark, FACT_PAYMENTS, [fact(1)])
    )
    plan = physical_plan(quota_attainment(facts, companies, geography))
    assert re.search(r"PartitionFilters: \[[^\]]*payment_year#\d+ >= 2020", plan)
    assert (
        "ReadSchema: struct<company_key:bigint,geo_key:bigint,payment_usd:decimal(14,2)>"
        in plan
    )


def test_only_fixed_size_dimensions_are_broadcast(spark, sample_dir):
    plan = physical_plan(
        build_star_slice(*read_tables(spark, sample_dir, *STAR_TABLES))
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == {
        "company_key",
        "geo_key",
        "date_key",
    }


def test_leaderboard_ranking_avoids_sort_aggregate_and_prunes_payment_type(
    spark, sample_dir, written_plans
):
    reports.surgeon_leaderboard(spark, sample_dir)
    assert not re.search("SortAggregate|payment_type", "".join(written_plans))


def test_target_accounts_apply_partial_window_group_limit(
    spark, sample_dir, written_plans
):
    reports.district_target_accounts(spark, sample_dir)
    assert re.search(r"WindowGroupLimit .*, 25, Partial", written_plans[-1])


def test_surgeon_slices_are_aggregated_without_extra_shuffle(
    spark, sample_dir, written_plans
):
    # Disable AQE so that reused exchanges appear in the plan before execution.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        reports.sliced_surgeon_ranks(spark, sample_dir)
    assert not re.search(
        r"Exchange hashpartitioning\(selection[^)]*surgeon_key", written_plans[0]
    )
    assert len(re.findall(r"FileScan .*fact_payments", written_plans[0])) == 1


def test_relationship_summary_aggregates_unclustered_payments_in_one_shuffle(
    spark, companies, written_plans
):
    facts = create_table_df(
        spark, FACT_PAYMENTS, [fact(key, surgeon_key=key) for key in range(100)]
    )
    relationship_summary(facts, companies)
    assert written_plans[0].count("Exchange hashpartitioning") == 1


def test_star_schema_load_writes_each_table_once_without_sampling(
    spark, sample_dir, written_plans, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "sample", None)
    load_star_schema(spark, sample_dir)
    assert len(written_plans) == 2


def test_fact_files_are_range_partitioned_and_sorted_by_company_and_date(
    spark, sample_dir, tmp_path
):
    partition_fact_by_year(spark, sample_dir, str(tmp_path))
    paths = tmp_path.glob("fact_payments.parquet/payment_year=2023/*.parquet")
    rows_by_file = sorted(
        collect_rows(pq.read_table(path, columns=["company_key", "date_key"]))
        for path in paths
    )
    assert len(rows_by_file) > 1
    assert all(
        previous <= current
        for previous, current in pairwise(row for rows in rows_by_file for row in rows)
    )
