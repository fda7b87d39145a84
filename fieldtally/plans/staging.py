"""Jobs that summarize, export and correct the staging table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from fieldtally.functions.money import sum_amount_or_zero
from fieldtally.ingest import load, summaries
from fieldtally.plans.ingest import clean_payments
from fieldtally.rules import REPORT_YEAR
from fieldtally.sources.delimited import read_clean_csv, write_clean_csv
from fieldtally.sources.jdbc import Database
from fieldtally.sources.store import SESSION_CATALOG, Store, read_tables
from fieldtally.tables import PAYMENT_CHANGES, RAW_PAYMENTS
from fieldtally.warehouse import changes, upserts


def verify_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staging table before a load: record counts, amounts, years and nulls in key columns by company."""
    return summaries.verify_by_company(Store(spark, data_dir).read(RAW_PAYMENTS))


def summarize_clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingested payments: row, company, surgeon and state counts, date range and total amount."""
    return summaries.summarize_staged(Store(spark, data_dir).read(RAW_PAYMENTS))


def top_companies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the companies with the largest total payments in the staging table."""
    return summaries.top_companies(Store(spark, data_dir).read(RAW_PAYMENTS), **options)


def export_clean_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the staging table as CSV, then read back and return the exported data."""
    export_dir = f"{Store.for_output(spark, target).folder}/{load.CLEAN_CSV}"
    write_clean_csv(Store(spark, data_dir).read(RAW_PAYMENTS), export_dir)
    return read_clean_csv(spark, export_dir)


def replace_raw_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    catalog: str = SESSION_CATALOG,
    jdbc_url: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the clean payments as ``raw.raw_payments`` of a catalog or a database, and prove that all arrived."""
    database = jdbc_url and Database(spark, jdbc_url, jdbc_options or {})
    payments = Store(spark, data_dir).read(RAW_PAYMENTS)
    return load.replace_raw_table(
        payments, database or Store.for_output(spark, target, catalog)
    )


def merge_payment_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the correction notices into the staging table and return the updated table."""
    source = Store(spark, data_dir)
    store = Store.for_output(spark, target)
    store.start_from(RAW_PAYMENTS, source)
    upserts.apply_notices(
        store, changes.get_latest_notices(source.read(PAYMENT_CHANGES))
    )
    return store.read(RAW_PAYMENTS)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the correction notices would change each company's yearly totals."""
    return changes.restatement_impact(
        *read_tables(spark, data_dir, RAW_PAYMENTS, PAYMENT_CHANGES)
    )


def reload_one_year(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = REPORT_YEAR,
    **options,
) -> DataFrame:
    """Overwrite one year of the staging table with reprocessed disclosures and return the table's yearly totals."""
    store = Store.for_output(spark, target)
    store.start_from(RAW_PAYMENTS, Store(spark, data_dir))
    upserts.replace_year(store, year, clean_payments(spark, data_dir, **options))
    return (
        store.read(RAW_PAYMENTS)
        .groupBy("payment_year")
        .agg(
            count("*").alias("records"),
            count_distinct("record_id").alias("record_ids"),
            sum_amount_or_zero().alias("total_usd"),
        )
    )
