"""Data quality jobs for the staging table, the load and the stored warehouse. None of them modifies a table."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.plans.warehouse import LOAD_INPUTS, STAR_TABLES, upsert_fact_payments
from fieldtally.sources.store import Store, read_tables
from fieldtally.tables import FACT_PAYMENTS, RAW_PAYMENTS
from fieldtally.warehouse import anomalies, constraints, facts, reconciliation


def validate_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the load that joins on name and state, reporting row counts, dropped rows and join fan-out."""
    return reconciliation.preview_load(*read_tables(spark, data_dir, *LOAD_INPUTS))


def validate_stored_warehouse(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, **options
) -> DataFrame:
    """Check that the stored fact table contains every record of the staged batch unchanged, ignoring other rows.

    If no ``warehouse`` directory is given, the batch is first upserted in a dry run and that result is checked.
    """
    fact_df = (
        Store(spark, warehouse).read(FACT_PAYMENTS)
        if warehouse
        else upsert_fact_payments(spark, data_dir)
    )
    staged_df, companies_df, geography_df = read_tables(spark, data_dir, *LOAD_INPUTS)
    return reconciliation.validate_delivery(
        staged_df, fact_df, companies_df, geography_df, **options
    )


def explain_unloaded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged payments that the load drops, with the check that each one fails."""
    return facts.get_dropped_payments(*read_tables(spark, data_dir, *LOAD_INPUTS))


def audit_surgeon_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (name, state) join keys that cause fan-out in the load, and the rows and dollars each adds."""
    return reconciliation.surgeon_fanout(*read_tables(spark, data_dir, *LOAD_INPUTS))


def reconcile_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile company totals between the staging and fact tables, separating dropped rows from join fan-out."""
    return reconciliation.company_reconciliation(
        *read_tables(spark, data_dir, *LOAD_INPUTS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows with an orphaned company, surgeon, geography or date key."""
    return constraints.audit_foreign_keys(*read_tables(spark, data_dir, *STAR_TABLES))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse's primary and natural keys for nulls and duplicates."""
    return constraints.audit_unique_keys(*read_tables(spark, data_dir, *STAR_TABLES))


def check_column_rules(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Validate the staging table against the warehouse's not-null and length constraints."""
    return constraints.audit_column_rules(
        Store(spark, data_dir).read(RAW_PAYMENTS), **options
    )


def check_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table has one row per payment, and measure how much duplicates inflate it."""
    return constraints.audit_fact_grain(Store(spark, data_dir).read(FACT_PAYMENTS))


def check_fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact rows whose date key is not a valid date or does not match their year, month or quarter."""
    return constraints.audit_fact_dates(Store(spark, data_dir).read(FACT_PAYMENTS))


def diff_staged_against_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the staged records that are missing from the fact table or have a different amount there."""
    return anomalies.find_staged_differences(
        *read_tables(spark, data_dir, RAW_PAYMENTS, FACT_PAYMENTS)
    )


def find_double_reported_payments(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Flag likely duplicate payments reported under different record IDs."""
    return anomalies.find_duplicate_payments(
        Store(spark, data_dir).read(RAW_PAYMENTS), **options
    )


def flag_outlier_payments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag amounts that are high outliers for their payment type, such as a meal entered in cents."""
    return anomalies.find_outliers(
        Store(spark, data_dir).read(FACT_PAYMENTS), **options
    )
