"""Tests that each deterministic job matches its reference SQL query on sample, edge-case and empty tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, rank, when

from fieldtally.cli import JOBS
from fieldtally.plans import sql, warehouse
from tests.support import (
    assert_results_equal,
    physical_plan,
    query_duckdb,
    collect_rows,
)

JOBS_WITH_SQL = [name for name in JOBS if (sql.SQL_DIR / f"{name}.sql").exists()]
# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition sorts or windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|(Sort|Window) .*\n.*Exchange SinglePartition"


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, written_plans, name):
    result_df = JOBS[name](spark, data_dir)
    for plan in [*written_plans, physical_plan(result_df)]:
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
    assert_results_equal(result_df, query_duckdb(data_dir, sql.load_query(name)))


def test_plan_check_detects_unscalable_operators(spark):
    df = spark.range(100)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(rank().over(Window.orderBy("id"))),
    ):
        assert re.search(UNSCALABLE_PLAN_PATTERN, physical_plan(unscalable_df))


def assert_unique_payment_keys(facts_df):
    keys = collect_rows(facts_df.select("payment_key"))
    assert len(set(keys)) == len(keys) and (None,) not in keys


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (warehouse.load_star_schema, "facts_by_name_and_state"),
        (warehouse.load_fact_one_per_payment, "facts_by_all_attributes"),
        (warehouse.propagate_corrections, "corrected_facts"),
    ],
)
def test_loaded_facts_match_sql_ignoring_payment_keys(spark, data_dir, job, statement):
    facts_df = job(spark, data_dir)
    assert_unique_payment_keys(facts_df)
    assert_results_equal(
        facts_df.drop("payment_key"), query_duckdb(data_dir, sql.load_query(statement))
    )


def test_upserted_facts_match_sql_ignoring_new_payment_keys(spark, data_dir):
    facts_df = warehouse.upsert_fact_payments(spark, data_dir)
    assert_unique_payment_keys(facts_df)
    masked_keys_df = facts_df.withColumn(
        "payment_key", when(col("origin") == "stored", col("payment_key"))
    )
    assert_results_equal(
        masked_keys_df, query_duckdb(data_dir, sql.load_query("upserted_facts"))
    )
