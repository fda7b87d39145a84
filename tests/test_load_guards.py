"""Tests that warehouse loads write and log the expected rows, and fail rather than write incorrect facts."""

import logging

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from fieldtally.sources.store import SESSION_CATALOG, Store
from fieldtally.tables import DIM_SURGEON, FACT_PAYMENTS, RAW_PAYMENTS
from fieldtally.warehouse import surgeons
from fieldtally.warehouse.load import (
    create_dimensions,
    load_star,
    assert_totals_reconcile,
)
from fieldtally.warehouse.seeds import company_seed
from tests.support import collect_rows, staged_payment, create_table_df


def test_new_warehouse_creates_empty_typed_tables_and_logs_row_counts(
    spark, tmp_path, companies, geography, caplog
):
    caplog.set_level(logging.INFO, "fieldtally")
    store = Store(spark, str(tmp_path), SESSION_CATALOG)
    create_dimensions(store, companies, geography)
    for table in (DIM_SURGEON, FACT_PAYMENTS):
        stored_df = spark.table(f"dw.{table.name}")
        assert (stored_df.select(*table.columns).schema, stored_df.count()) == (
            table.schema,
            0,
        )
    load_star(
        store,
        create_table_df(spark, RAW_PAYMENTS, map(staged_payment, "ab")),
        companies,
        geography,
    )
    assert caplog.messages == [
        "Stored dimension rows: {'dim_company': 7, 'dim_geography': 50, 'dim_date': 2922}",
        "Loaded rows: {'dim_surgeon': 1, 'fact_payments': 2}",
    ]


@pytest.mark.parametrize("loaded_amounts", [["10", "0"], ["10.01"], []])
def test_load_must_reconcile_row_counts_and_amounts(spark, loaded_amounts):
    def create_payments_df(*amounts: str):
        return create_table_df(
            spark, RAW_PAYMENTS, [staged_payment("1", usd) for usd in amounts]
        )

    assert_totals_reconcile(
        create_payments_df("10", "-3"),
        create_payments_df("10"),
        create_payments_df("-3"),
    )
    with pytest.raises(RuntimeError, match="does not balance"):
        assert_totals_reconcile(
            create_payments_df("10", "-3"),
            create_payments_df(*loaded_amounts),
            create_payments_df("-3"),
        )


@pytest.fixture
def look_alikes(spark):
    """Return surgeon rows whose attributes differ only in the placement of nulls, empty strings and characters."""
    attributes = [("ab", None), (None, "ab"), ("ab", ""), ("a", "b")]
    rows = [
        {"surgeon_key": key, "npi": npi, "specialty": specialty}
        for key, (npi, specialty) in enumerate(attributes)
    ]
    return create_table_df(spark, DIM_SURGEON, rows)


def test_similar_attributes_map_to_distinct_surgeon_keys(look_alikes):
    keys_df = surgeons.build_fingerprint_lookup(look_alikes).select("surgeon_key")
    assert sorted(collect_rows(keys_df)) == [(0,), (1,), (2,), (3,)]


def test_fingerprint_collision_fails_load(look_alikes, monkeypatch):
    constant_fingerprint = dict.fromkeys(surgeons.FINGERPRINT_COLUMNS, lit(0))
    monkeypatch.setattr(
        surgeons, "with_fingerprint", lambda df: df.withColumns(constant_fingerprint)
    )
    with pytest.raises(SparkRuntimeException, match="share a fingerprint"):
        surgeons.build_fingerprint_lookup(look_alikes).collect()


def test_focal_company_must_be_known_label(spark):
    assert collect_rows(
        company_seed(spark, focal="Axomere").filter("is_focal").select("company_key")
    ) == [(5,)]
    with pytest.raises(ValueError, match="Acme"):
        company_seed(spark, focal="Acme")
