"""Ingestion jobs for the published extracts and disclosures."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.ingest import (
    cleaning,
    disclosure_audits,
    extract_audits,
    load,
    profiles,
    versions,
)
from fieldtally.rules import DEFAULT_RULES, REPORT_YEARS, CleaningRules, YearRange
from fieldtally.sources.extracts import (
    Extract,
    extracts_in_folder,
    extracts_in_tables,
    flawed_lines,
)
from fieldtally.sources.scratch import materialize
from fieldtally.sources.store import Store, read_disclosures, read_tables
from fieldtally.tables import (
    EXTRACT_FILES,
    EXTRACT_LINES,
    GENERAL_PAYMENTS,
    REJECTED_PAYMENTS,
    SKIPPED_LINES,
    SURGEON_ATTRIBUTES,
)


def _load_extracts(
    spark: SparkSession, data_dir: str, years: YearRange
) -> list[Extract]:
    """Load the yearly extracts from the two landing tables if present, otherwise from the raw published files."""
    if Store(spark, data_dir).exists(EXTRACT_FILES):
        return extracts_in_tables(
            *read_tables(spark, data_dir, EXTRACT_FILES, EXTRACT_LINES), years
        )
    return extracts_in_folder(spark, data_dir, years)


def quarantine_malformed_lines(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Report the malformed lines that the scan skips or pads, and quarantine the skipped ones with their raw bytes."""
    malformed_df = materialize(
        flawed_lines(_load_extracts(spark, data_dir, years)), "flawed-lines"
    )
    Store.for_output(spark, target).replace(
        SKIPPED_LINES, malformed_df.filter("skipped")
    )
    return malformed_df.drop("line_bytes")


def audit_header_drift(
    spark: SparkSession, data_dir: str, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Report each column's source header by year, to detect renamed or missing headers."""
    return extract_audits.header_drift(_load_extracts(spark, data_dir, years))


def audit_null_pct(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    years: YearRange = REPORT_YEARS,
    **options
) -> DataFrame:
    """Compute the null percentage of each extract column before cleaning, and write it to a single CSV file."""
    audit_df = extract_audits.null_audit(
        _load_extracts(spark, data_dir, years), **options
    )
    load.write_null_audit(audit_df, Store.for_output(spark, target))
    return audit_df


def audit_filter_yield(
    spark: SparkSession, data_dir: str, years: YearRange = REPORT_YEARS, **options
) -> DataFrame:
    """Report how much of each yearly extract passes the company and specialty filter."""
    return extract_audits.filter_yield(
        _load_extracts(spark, data_dir, years), **options
    )


def filter_tracked_payments(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter the disclosures to tracked manufacturers and relevant specialties, leaving the rows unchanged."""
    return read_disclosures(spark, data_dir).filter(cleaning.is_tracked(rules))


def standardize_company_names(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report the standardized company label and record count for each raw manufacturer name."""
    return disclosure_audits.audit_company_mapping(
        read_disclosures(spark, data_dir), **options
    )


def bucket_payment_types(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report the mapped payment type and record count for each raw nature-of-payment value."""
    return disclosure_audits.audit_payment_type_mapping(
        read_disclosures(spark, data_dir), **options
    )


def parse_dates_and_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each disclosure's date and amount strings into typed columns. Unparseable values become null."""
    parsed_df = cleaning.with_date_and_amount(read_disclosures(spark, data_dir))
    return parsed_df.select(
        "record_id",
        "payment_date",
        "payment_year",
        "payment_month",
        "payment_quarter",
        "payment_usd",
    )


def clean_recipient_fields(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Normalize the name, identifier, specialty, city, state, hospital and device of each disclosure."""
    cleaned_df = cleaning.with_recipient_fields(
        read_disclosures(spark, data_dir), **options
    )
    return cleaned_df.select("record_id", *SURGEON_ATTRIBUTES, "device_name")


def clean_payments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Filter, clean and validate the disclosures to produce the staging table rows."""
    return cleaning.clean_payments(read_disclosures(spark, data_dir), **options)


def quarantine_invalid_payments(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Quarantine tracked disclosures that fail validation, and return their raw values and rejection reason."""
    rejected_df = cleaning.rejected_payments(
        read_disclosures(spark, data_dir), **options
    )
    quarantined_df = Store.for_output(spark, target).replace(
        REJECTED_PAYMENTS, cleaning.rename_to_published_names(rejected_df)
    )
    return quarantined_df.select(
        "record_id",
        "total_amount_of_payment_usdollars",
        "date_of_payment",
        "recipient_state",
        "reason",
    )


def audit_cleaning_counts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count tracked records and validation failures by company and by payment type."""
    return disclosure_audits.summarize_cleaning(
        read_disclosures(spark, data_dir), **options
    )


def find_missed_maker_spellings(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find misspelled manufacturer names that the keyword filter fails to match."""
    return disclosure_audits.find_misspelled_manufacturers(
        read_disclosures(spark, data_dir), **options
    )


def latest_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate republished and repeated disclosures, keeping the latest version of each record."""
    return versions.get_latest_disclosures(read_disclosures(spark, data_dir))


def audit_reporting_lag(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Measure each company's reporting lag, which indicates how complete recent months are."""
    return versions.compute_reporting_lag(read_disclosures(spark, data_dir), **options)


def approx_column_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Profile every string column by program year: nulls, longest value and approximate distinct count."""
    return profiles.profile_columns(
        Store(spark, data_dir).read(GENERAL_PAYMENTS), **options
    )


def approx_frequent_recipients(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find the most frequent recipients (heavy hitters) without keeping a count for every recipient."""
    return profiles.find_frequent_recipients(
        read_disclosures(spark, data_dir), **options
    )
