"""Table definitions: names, schemas and storage layout."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
AMOUNT = DecimalType(14, 2)
TOTAL = DecimalType(24, 2)
QUOTA = DecimalType(28, 4)


@dataclass(frozen=True)
class Table:
    """A Parquet table. Catalog registration requires a ``namespace``. ``key`` names the surrogate key column."""

    name: str
    schema: StructType
    namespace: str | None = None
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def partitions(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the named ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Published data

EXTRACT_FILES = Table("extract_files", build_schema(file_name=TEXT, header_line=TEXT))
EXTRACT_LINES = Table(
    "extract_lines", build_schema(line_id=LONG, file_name=TEXT, line_bytes=BINARY)
)
GENERAL_PAYMENTS = Table(
    "general_payments",
    build_schema(
        record_id=TEXT,
        program_year=TEXT,
        covered_recipient_type=TEXT,
        physician_npi=TEXT,
        covered_recipient_first_name=TEXT,
        covered_recipient_last_name=TEXT,
        covered_recipient_specialty_1=TEXT,
        recipient_city=TEXT,
        recipient_state=TEXT,
        teaching_hospital_name=TEXT,
        applicable_manufacturer_or_applicable_gpo_making_payment_name=TEXT,
        total_amount_of_payment_usdollars=TEXT,
        date_of_payment=TEXT,
        form_of_payment_or_transfer_of_value=TEXT,
        nature_of_payment_or_transfer_of_value=TEXT,
        name_of_associated_device_or_medical_supply=TEXT,
        contextual_information=TEXT,
        received_at=TIMESTAMP,
    ),
)
DISCLOSURE_TEXT_COLUMNS = [
    field.name for field in GENERAL_PAYMENTS.schema if field.dataType == TEXT
]

# Short aliases for the longest published column names.
SHORT_NAMES = {
    "applicable_manufacturer_or_applicable_gpo_making_payment_name": "maker_name",
    "form_of_payment_or_transfer_of_value": "payment_form",
    "nature_of_payment_or_transfer_of_value": "nature",
    "name_of_associated_device_or_medical_supply": "device_name",
}

# Staging

SURGEON_SCHEMA = build_schema(
    surgeon_name=TEXT,
    npi=TEXT,
    specialty=TEXT,
    city=TEXT,
    state=TEXT,
    hospital_name=TEXT,
)
SURGEON_ATTRIBUTES = tuple(SURGEON_SCHEMA.fieldNames())

RAW_PAYMENTS = Table(
    "raw_payments",
    build_schema(
        *build_schema(company_name=TEXT),
        *SURGEON_SCHEMA,
        payment_date=DATE,
        payment_year=INT,
        payment_month=INT,
        payment_quarter=INT,
        payment_usd=AMOUNT,
        payment_type=TEXT,
        device_name=TEXT,
        record_id=TEXT,
    ),
    namespace="raw",
    partition_by="payment_year",
)
PAYMENT_CHANGES = Table(
    "payment_changes",
    build_schema(
        *build_schema(change_id=LONG, published_at=TIMESTAMP, change_type=TEXT),
        *RAW_PAYMENTS.schema,
    ),
)
REJECTED_PAYMENTS = Table(
    "rejected_payments", build_schema(*GENERAL_PAYMENTS.schema, reason=TEXT)
)
SKIPPED_LINES = Table(
    "skipped_lines", build_schema(*EXTRACT_LINES.schema, problem=TEXT)
)
INGEST_COUNTS = Table(
    "ingest_counts", build_schema(measure=TEXT, category=TEXT, records=LONG)
)
REVISION_CHANGES = Table(
    "revision_changes",
    build_schema(
        *build_schema(source_year=INT, change_type=TEXT), *RAW_PAYMENTS.schema
    ),
)
REVISION_COUNTS = Table(
    "revision_counts",
    build_schema(
        source_year=INT,
        added=LONG,
        changed=LONG,
        deleted=LONG,
        unchanged=LONG,
        rows_without_id=LONG,
    ),
)

# Star schema

DIM_COMPANY = Table(
    "dim_company",
    build_schema(
        company_key=LONG,
        company_name=TEXT,
        company_tier=TEXT,
        is_focal=BOOLEAN,
        is_competitor=BOOLEAN,
    ),
    namespace="dw",
)
DIM_GEOGRAPHY = Table(
    "dim_geography",
    build_schema(
        geo_key=LONG, state=TEXT, state_name=TEXT, region=TEXT, sales_district=TEXT
    ),
    namespace="dw",
)
DIM_DATE = Table(
    "dim_date",
    build_schema(
        date_key=INT,
        full_date=DATE,
        year=INT,
        quarter=INT,
        quarter_name=TEXT,
        month=INT,
        month_name=TEXT,
        month_short=TEXT,
        week_of_year=INT,
        day_of_week=INT,
        is_weekday=BOOLEAN,
    ),
    namespace="dw",
)
DIM_SURGEON = Table(
    "dim_surgeon",
    build_schema(*build_schema(surgeon_key=LONG), *SURGEON_SCHEMA),
    namespace="dw",
    key="surgeon_key",
)
SURGEON_KEYS = Table(
    "surgeon_keys",
    build_schema(fingerprint_high=LONG, fingerprint_low=LONG, surgeon_key=LONG),
    sort_by=("fingerprint_high",),
)
FACT_PAYMENTS = Table(
    "fact_payments",
    build_schema(
        payment_key=LONG,
        company_key=LONG,
        surgeon_key=LONG,
        geo_key=LONG,
        date_key=INT,
        payment_usd=AMOUNT,
        payment_type=TEXT,
        payment_year=INT,
        payment_month=INT,
        payment_quarter=INT,
        device_name=TEXT,
        record_id=TEXT,
    ),
    namespace="dw",
    partition_by="payment_year",
    sort_by=("company_key", "date_key"),
    key="payment_key",
)
LOAD_VALIDATION = Table(
    "load_validation",
    build_schema(
        raw_rows=LONG,
        fact_rows=LONG,
        surgeon_rows=LONG,
        company_rows=LONG,
        geography_rows=LONG,
        date_rows=LONG,
        unmatched_raw_rows=LONG,
        unmatched_pct=DOUBLE,
        alarm=BOOLEAN,
        excess_fact_rows=LONG,
    ),
)

# Serving layer for dashboards

GOLD_PAYMENTS = Table(
    "gold_payments",
    build_schema(*RAW_PAYMENTS.schema, year_quarter=TEXT),
    namespace="gold",
    partition_by="payment_year",
)
STAR_SLICE = Table(
    "star_slice",
    build_schema(
        payment_key=LONG,
        record_id=TEXT,
        company_name=TEXT,
        company_tier=TEXT,
        surgeon_name=TEXT,
        npi=TEXT,
        specialty=TEXT,
        city=TEXT,
        hospital_name=TEXT,
        state=TEXT,
        region=TEXT,
        sales_district=TEXT,
        full_date=DATE,
        quarter_name=TEXT,
        payment_usd=AMOUNT,
        payment_type=TEXT,
        device_name=TEXT,
    ),
)
SURGEON_SKETCHES = Table(
    "surgeon_sketches",
    build_schema(
        company_name=TEXT,
        sales_district=TEXT,
        payment_year=INT,
        payment_month=INT,
        payment_records=LONG,
        surgeon_sketch=BINARY,
    ),
)
DAILY_QUALITY = Table(
    "daily_quality",
    build_schema(
        received_day=DATE,
        rows_received=LONG,
        rows_tracked=LONG,
        rows_rejected=LONG,
        rows_without_id=LONG,
        alarm=BOOLEAN,
    ),
)
MONTHLY_TOTALS = Table(
    "monthly_totals",
    build_schema(
        company_name=TEXT,
        month_start=DATE,
        monthly_total=TOTAL,
        payment_records=LONG,
        active_surgeons=LONG,
    ),
)
QUOTA_PROGRESS = Table(
    "quota_progress",
    build_schema(
        sales_district=TEXT, actual_usd=TOTAL, quota_usd=QUOTA, attainment_pct=DOUBLE
    ),
)
COMPETITOR_ALERTS = Table(
    "competitor_alerts",
    build_schema(
        company_name=TEXT, surgeon_key=LONG, payment_year=INT, total_at_alert=TOTAL
    ),
)

# Tables updated in place by merge jobs and streaming queries.
CHANGING_TABLES = (
    RAW_PAYMENTS,
    REJECTED_PAYMENTS,
    DIM_SURGEON,
    SURGEON_KEYS,
    FACT_PAYMENTS,
    GOLD_PAYMENTS,
    COMPETITOR_ALERTS,
)
